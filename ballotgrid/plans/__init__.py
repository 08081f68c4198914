"""Batch jobs.

Every job is a function that takes a SparkSession and its input (`Data`) and returns a DataFrame. Jobs that
write output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
An `.sql` file next to a job is its DuckDB reference implementation; the tests compare the two results.
"""
