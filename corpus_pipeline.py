"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from ballotgrid.llm import stages

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_copy),
    ("decontamination", stages.keep_uncontaminated),
    ("personal_data", stages.remove_personal_data),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the `documents` table in `sf_dir` and return each chunk's token `ids` and position in the packed sequences.

    Each stage's output documents are written under `out_dir`, which defaults to a path in the shared folder.
    """
    return stages.run_stages(spark, STAGES, sf_dir, out_dir)
