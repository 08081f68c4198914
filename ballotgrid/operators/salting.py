"""Salted many-to-one joins, for skewed data that cannot be pre-aggregated."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    desc,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ballotgrid.workspace import materialize, materialize_with_size_check

ROWS_PER_SALT = 20_000
_MAX_SALTS = 4_096
# Only the most frequent keys are salted. Any other key accounts for less than one row in 10,000.
_MAX_SALTED_KEYS = 10_000
# Each key sets bits in a single 64-bit word of the Bloom filter. Hitting _MAX_WORDS only raises the false positive rate.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20


class SaltedTable:
    """A materialized table with one row per `key`, whose `row_count` is the number of rows that will join to it.

    A small table is broadcast. In a larger one, the row for each hot key is replicated across several salts,
    and rows on the other side of the join are assigned a salt based on their partition ID.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        num_salts = expr(
            f"least(coalesce(row_count, 0) div {ROWS_PER_SALT} + 1, {_MAX_SALTS})"
        )
        materialized, is_small = materialize_with_size_check(
            table.withColumn("salts", num_salts).drop("row_count")
        )
        self.rows = (broadcast(materialized) if is_small else materialized).drop(
            "salts"
        )
        self.is_broadcast = is_small
        self._key = list(key)
        self.stored = materialized
        hot_keys = (
            materialized.where("salts > 1")
            .select(*key, "salts")
            .orderBy(desc("salts"), *key)
            .limit(_MAX_SALTED_KEYS)
        )
        self._crowded = None if is_small else broadcast(hot_keys)
        self._salted = materialized.selectExpr(
            "* EXCEPT (salts)", "explode(sequence(0, salts - 1)) AS salt"
        )

    def where(self, condition: Column) -> "SaltedTable":
        """Return a new table filtered by `condition`, preserving the number of salts for each key."""
        filtered = self.stored.where(condition)
        return SaltedTable(
            filtered.withColumn("row_count", (F.col("salts") - 1) * ROWS_PER_SALT),
            self._key,
        )

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to this table. `how` may be `inner`, `left`, `left_semi` or `left_anti`."""
        if self._crowded is None:
            return df.join(self.rows, self._key, how)
        salt_expr = "coalesce(spark_partition_id() % salts, 0) AS salt"
        salted_df = df.join(self._crowded, self._key, "left").selectExpr(
            "* EXCEPT (salts)", salt_expr
        )
        return salted_df.join(self._salted, [*self._key, "salt"], how).drop("salt")

    def screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df`, without shuffling it, into rows that may match a key in this table and rows that cannot.

        Rows with the same key end up in the same DataFrame. If the table is too large to broadcast, a Bloom
        filter of its keys is broadcast instead, so the first DataFrame may include a few false positives.
        """
        if self.is_broadcast:
            return self.join_to(df, "left_semi"), self.join_to(df, "left_anti")
        filter_df, word_index, bitmask = self._bloom_filter
        joined = df.join(filter_df, word_index == F.col("filter_word"), "left")
        may_match = coalesce(
            F.col("filter_bits").bitwiseAND(bitmask) == bitmask, lit(False)
        )
        return joined.where(may_match).drop(*filter_df.columns), joined.where(
            ~may_match
        ).drop(*filter_df.columns)

    @cached_property
    def _bloom_filter(self) -> tuple[DataFrame, Column, Column]:
        """The Bloom filter's words, plus expressions for the word index and bitmask of a row's key.

        As in a join, a key that contains a null never matches.
        """
        num_words = min(self.stored.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        # Cast to the table's key types, because equal numbers of different types hash differently.
        key_cols = [
            F.col(name).try_cast(self.stored.schema[name].dataType)
            for name in self._key
        ]
        key_hash = xxhash64(*key_cols)
        all_not_null = reduce(
            lambda left, right: left & right, (col.isNotNull() for col in key_cols)
        )
        word_index = when(
            all_not_null, shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
        )
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        single_bit_masks = (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        )
        bitmask = reduce(lambda left, right: left.bitwiseOR(right), single_bit_masks)
        filter_df = self.stored.groupBy(word_index.alias("filter_word")).agg(
            bit_or(bitmask).alias("filter_bits")
        )
        return broadcast(materialize(filter_df)), word_index, bitmask
