"""Deterministic shuffling into shards, using a Feistel permutation of the row numbers. Uses column expressions only."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from ballotgrid.functions.columns import evaluate_once
from ballotgrid.llm.expressions import let
from ballotgrid.llm.frames import PassthroughColumns, add_row_numbers
from ballotgrid.workspace import frees_scratch


class FeistelPermutation:
    """A pseudo-random permutation of the integers in [0, `size`), determined by `seed`.

    The Feistel network operates on two digits in base ceil(sqrt(size)). Out-of-range outputs are handled by
    cycle walking: the network is reapplied until the value is in range. The number of out-of-range values,
    which is small, bounds the number of iterations.
    """

    def __init__(self, size: int, seed: int = 0, steps: int = 8):
        self._size = max(size, 1)
        self._base = math.isqrt(self._size - 1) + 1
        self._seed = seed
        self._steps = steps

    def apply(self, index: Column) -> Column:
        def apply_round(value: Column, round_key: Column) -> Column:
            high, low = self._digits(value)
            return low * self._base + pmod(
                high + self._scramble(low, round_key), self._base
            )

        return self._walk(
            index,
            lambda value: aggregate(
                sequence(lit(1), lit(self._steps)), value, apply_round
            ),
        )

    def invert(self, index: Column) -> Column:
        def invert_round(value: Column, round_key: Column) -> Column:
            high, low = self._digits(value)
            return (
                pmod(low - self._scramble(high, round_key), self._base) * self._base
                + high
            )

        return self._walk(
            index,
            lambda value: aggregate(
                sequence(lit(self._steps), lit(1)), value, invert_round
            ),
        )

    def _digits(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._base), value % self._base

    def _scramble(self, digit: Column, round_key: Column) -> Column:
        return pmod(
            xxhash64(lit(self._seed).cast("long"), round_key, digit), self._base
        )

    def _walk(self, index: Column, network: Callable[[Column], Column]) -> Column:
        def cycle_walk(start: Column) -> Column:
            iterations = array_repeat(start, self._base**2 - self._size)
            return aggregate(
                iterations,
                start,
                lambda acc, _: when(acc < self._size, acc).otherwise(network(acc)),
            )

        return let(
            network(index.cast("long")),
            lambda value: when(value < self._size, value).otherwise(cycle_walk(value)),
        )


@frees_scratch
def assign_shards(
    rows: DataFrame, shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `row_number` (the row's position when sorted by `order`) and the `shard` and `slot` assigned by the shuffle.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The same rows and seed give the
    same assignment regardless of partitioning. Nulls sort first. Ties are broken by a hash of the whole
    row, and exact duplicates each get their own position. Text is not parsed, so its length does not
    matter. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughColumns(rows)
    column_mapping = dict(zip(rows.columns, passthrough.rows.columns))
    hashed_df = passthrough.rows.withColumn("content", xxhash64(to_json(struct("*"))))
    numbered_df, row_count = add_row_numbers(
        hashed_df, [*(column_mapping[name] for name in order), "content"]
    )
    shuffled_df = numbered_df.withColumn(
        "place",
        evaluate_once(FeistelPermutation(row_count, seed).apply(col("row_number"))),
    )
    position = col("place")
    assigned_df = shuffled_df.withColumns(
        {
            "shard": (position % shards).cast("int"),
            "slot": _integer_divide(position, shards),
        }
    )
    return passthrough.restore(assigned_df, "row_number", "shard", "slot")


def row_number_at(
    shard: Column, slot: Column, size: int, shards: int, seed: int = 0
) -> Column:
    """Return which of `size` rows is at a shard and slot, so that a reader can resume without a stored assignment."""
    return FeistelPermutation(size, seed).invert(slot * shards + shard)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
