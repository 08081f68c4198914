"""Bin packing of document pieces into as few training sequences as possible, without further splitting."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    expr,
    lit,
    struct,
    when,
)

from ballotgrid.functions.columns import collect_in_order
from ballotgrid.llm.frames import PassthroughColumns, add_row_numbers
from ballotgrid.llm.packing_plan import PackingLayout, plan_layouts
from ballotgrid.workspace import frees_scratch

_SLOT_COLUMNS = (
    "length",
    "first_row",
    "end_row",
    "first_sequence",
    "times",
    "first_offset",
)


@frees_scratch
def pack_pieces(
    pieces: DataFrame, capacity: int, small_share: float = 1 / 3, groups: int = 512
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it, leaving no gaps.

    Pieces get row numbers ordered by length. Only the length histogram is collected to the driver. The plan
    built from it (see `plan_layouts`) maps row number ranges to slots and does not grow with the corpus.
    Ties are broken by `doc_id` (nulls first) and `piece`, so the result is deterministic; duplicate rows are
    each packed. Raises `ValueError` if a length is null or not between 1 and `capacity`. Empty input produces
    empty output.
    """
    passthrough = PassthroughColumns(pieces, "doc_id", "piece", "length")
    numbered, _ = add_row_numbers(passthrough.rows, ["length", "doc_id", "piece"])
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(numbered.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slot_table = _build_slot_table(
        plan_layouts(histogram, capacity, small_share, groups), histogram
    )
    assigned = numbered.join(
        broadcast(pieces.sparkSession.createDataFrame(slot_table)), "length"
    )
    assigned = assigned.where(
        "row_number >= first_row AND row_number < end_row"
    ).withColumns(
        {
            "sequence_id": expr("first_sequence + (row_number - first_row) div times"),
            "offset": expr("first_offset + (row_number - first_row) % times * length"),
        }
    )
    return passthrough.restore(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths`, in offset order."""
    pieces = collect_in_order(struct("doc_id", "length", "ids"), "offset").alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.length").toDF(
        "sequence_id", "ids", "doc_ids", "lengths"
    )


def _build_slot_table(
    layouts: list[PackingLayout], histogram: Mapping[int, int]
) -> pa.Table:
    """Return one row per slot of each layout, with the range of row numbers assigned to it."""
    lengths = sorted(histogram)
    next_row = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    rows, first_sequence = [], 0
    for count, slots in layouts:
        offset = 0
        for length, repeats in slots:
            rows.append(
                (
                    length,
                    next_row[length],
                    next_row[length] + count * repeats,
                    first_sequence,
                    repeats,
                    offset,
                )
            )
            next_row[length] += count * repeats
            offset += length * repeats
        first_sequence += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
