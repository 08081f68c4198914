"""DataFrame helpers shared by the operators: passthrough columns, staging, salted joins and row numbering."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from ballotgrid.functions.columns import ColumnOrName
from ballotgrid.workspace import materialize

ROWS_PER_SALT = 200
_MAX_SALTS = 4_096
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class PassthroughColumns:
    """Aliases all input columns except `used_cols` to avoid name collisions with an operator's own columns."""

    def __init__(self, df: DataFrame, *used_cols: str):
        self._names = {
            name if name in used_cols else f"carried_{position}": name
            for position, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the input columns under their original names, then `result_cols`, which replace any of the same name."""
        input_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        ]
        return df.select(*input_cols, *result_cols)


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of `df`, made nullable, followed by the fields declared in `extra_ddl`."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(extra_ddl)])


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so the plan is the same at any scale."""
    return df.hint("merge")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key, salting the hot keys.

    Rows with a hot key are distributed across salts by the hash of `spread_by`, and the matching lookup
    rows are replicated for each salt. `counts` optionally provides a precomputed row `count` per key.
    """
    counts = df.groupBy(key).count() if counts is None else counts
    hot_keys_df = (
        counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(_MAX_SALTS)).cast("int")
    hot_keys_df = broadcast(hot_keys_df.select(key, num_salts.alias("salts")))

    num_salts = coalesce("salts", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "salt", pmod(F.hash(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based global `row_number` following `order`, along with the total row count.

    Range partitions are sorted in parallel, and only per-partition statistics are collected. Ties are
    broken by storage position, so a large group of equal keys is also split across partitions.
    """
    staged_df = stage(df.withColumn("arrival", monotonically_increasing_id()))
    sorted_df = (
        staged_df.repartitionByRange(*order, "arrival")
        .sortWithinPartitions(*order, "arrival")
        .drop("arrival")
    )
    sorted_df = stage(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )

    partition_stats = sorted(
        sorted_df.groupBy("range")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .collect()
    )
    cumulative_counts = list(
        accumulate((partition.size for partition in partition_stats), initial=0)
    )
    offsets = [0] * (partition_stats[-1].range + 1 if partition_stats else 0)
    for partition, preceding_count in zip(partition_stats, cumulative_counts):
        offsets[partition.range] = preceding_count - partition.first
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "range")
    return (
        sorted_df.withColumn("row_number", col("serial") + offset).drop(
            "range", "serial"
        ),
        cumulative_counts[-1],
    )
