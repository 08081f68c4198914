"""Consecutive row numbers across partitions, computed as an index within the partition plus an offset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ballotgrid.workspace import materialize_lookup, materialize


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition.

    Only use this directly after a file scan or a global sort, where row order is stable across task retries.
    """
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def add_line_numbers(
    scan_df: DataFrame,
    group_cols: Sequence[str],
    split_col: str,
    header: str | None = None,
) -> DataFrame:
    """Add a one-based `line_no` per group to rows read directly from the group's numbered splits.

    A split is a file, or part of one, that is read by a single task. The rows are materialized with
    their positions, because a second scan might assign the splits to tasks differently.

    If `header` names a column, rows before a split's first line have a value in it and a null `split_col`.
    These rows are dropped, and their value is copied to every line in the group.
    """
    indexed = materialize(scan_df.withColumn("position", row_index_in_partition()))
    split_key = [*group_cols, split_col, header] if header else [*group_cols, split_col]
    split_stats = indexed.groupBy(*split_key).agg(
        count(split_col).alias("size"), F.max("position").alias("last")
    )
    offset = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(split_col)
    ) - col("last")
    offsets = materialize_lookup(split_stats.select(*split_key, offset.alias("shift")))
    lines = indexed.join(
        offsets.select(*group_cols, split_col, "shift"), [*group_cols, split_col]
    )
    if header:
        lines = lines.drop(header).join(
            offsets.where(col(split_col).isNull()).select(*group_cols, header),
            list(group_cols),
        )
    return lines.selectExpr(*scan_df.columns, "position + shift AS line_no")
