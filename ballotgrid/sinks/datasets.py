"""Writers for partitioned Parquet and text datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """Repartition so that small output partitions produce one file and large ones are split across tasks.

    With `order`, rows are sorted within and across each partition's files, in file name order.
    """
    if order:
        return df.orderBy(*partition_cols, *order)
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def replacing(
    df: DataFrame, partition_cols: Sequence[str], keep_others: bool
) -> DataFrameWriter:
    """Return a writer that overwrites the whole dataset or, with `keep_others`, only the partitions it writes."""
    overwrite_mode = "dynamic" if keep_others else "static"
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_cols)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Write Parquet partitioned by `partition_cols` and return the table read back from storage.

    Each task writes a file to every partition it has rows for. With many partitions, call
    `repartition_for_write` first to avoid small files.
    """
    replacing(df, partition_cols, keep_others).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_lines(
    lines: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Write the `value` column as UTF-8 text lines, partitioned by `partition_cols`."""
    replacing(lines.select("value", *partition_cols), partition_cols, keep_others).text(
        path
    )
