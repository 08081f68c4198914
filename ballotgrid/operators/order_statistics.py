"""Exact medians and samples per group, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from ballotgrid.workspace import materialize_lookup

_SKETCH_ACCURACY = 10_000
_LARGE_GROUP_THRESHOLD = 100_000
_NUM_SALTS = 256


def find_large_groups(
    df: DataFrame, group_cols: Sequence[str], threshold: int = _LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return the keys of groups with more than `threshold` rows."""
    return materialize_lookup(
        df.groupBy(*group_cols)
        .count()
        .where(col("count") > threshold)
        .select(*group_cols)
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, large_groups: DataFrame
) -> DataFrame:
    """Return `row_count` and the exact `median` of `value_col` for each group. The column must not contain nulls.

    Spark's `median` keeps all distinct values of a group in memory. For `large_groups`, a quantile sketch
    therefore first finds lower and upper bounds on the median, with a margin of five times its rank error.
    Clamping to those bounds preserves the median and leaves only about 0.1% of the values to track.
    """
    margin = 5 / _SKETCH_ACCURACY
    bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    group_bounds = (
        df.join(large_groups, list(group_cols), "left_semi")
        .groupBy(*group_cols)
        .agg(bounds.alias("bracket"))
    )
    clamped = least(greatest(value_col, get("bracket", 0)), get("bracket", 1))
    return (
        df.join(materialize_lookup(group_bounds), list(group_cols), "left")
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), median(clamped).alias("median"))
    )


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per group. `key_col` must be unique within each group.

    Rows are ranked by a hash of their key, so the sample is independent of row order and partitioning.
    The top rows are selected per salt bucket first, and only those are ranked across the whole group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw", key_col)
        )
        return candidates.withColumn("place", rank).where(col("place") <= sample_size)

    salted = df.withColumn(
        "draw", xxhash64(lit(seed), *group_cols, key_col)
    ).withColumn("salt", pmod("draw", lit(_NUM_SALTS)))
    return take_top_n(take_top_n(salted, *group_cols, "salt"), *group_cols).drop(
        "draw", "salt", "place"
    )
