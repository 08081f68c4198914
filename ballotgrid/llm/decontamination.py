"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    lit,
    sort_array,
)

from ballotgrid.llm.batches import (
    ALPHANUMERIC_BYTES,
    WORD_SPANS_TYPE,
    WordBatch,
    combine_hashes,
    interval_mask,
    to_list_array,
    splitmix64,
    ranges,
    rebatch_by_text_size,
    with_columns,
)
from ballotgrid.llm.frames import PassthroughColumns, stage
from ballotgrid.workspace import frees_scratch

# The search is vectorized across lanes of this many words each.
_LANE_WORDS = 128


@frees_scratch
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each `text` that match a passage from the benchmark (`item_id`, `text`).

    Matching ignores ASCII case and ASCII punctuation. A passage is any `window` consecutive words of a
    benchmark item, or the whole item if it is shorter. Adds `n_words`, `n_hit`, `hit_spans` (runs of
    matched words), `item_ids` (as sorted strings) and `contaminated`, which is true if at least one
    word matches and the matches make up at least `min_percent` of all words.

    The benchmark is sent to tasks in batches of `block_bytes`, with one pass over the documents per
    batch; documents are never shuffled. Null and empty texts have no words, and long texts are not
    truncated. Duplicate documents are evaluated independently. Item IDs are deduplicated, and an item
    with a null ID still matches words but is omitted from `item_ids`. An empty benchmark matches
    nothing, and empty input returns no rows.
    """
    passthrough = PassthroughColumns(docs, "text")
    df = passthrough.rows.withColumns(
        {
            "text": col("text").cast("string"),
            "n_words": lit(0).cast("long"),
            "n_hit": lit(0).cast("long"),
            "hit_spans": array().cast(WORD_SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
            "found_ids": array().cast("array<string>"),
        }
    )
    for batch_index, items in enumerate(_batch_benchmark_items(benchmark, block_bytes)):
        df = stage(df) if batch_index else df
        df = df.mapInArrow(
            _PassageMatcher(items, window).annotate, df.schema.toNullable()
        )
        df = df.withColumn(
            "item_ids", sort_array(array_union("item_ids", array_compact("found_ids")))
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    result_cols = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    return passthrough.restore(
        df.withColumn("contaminated", is_contaminated), *result_cols
    )


def _batch_benchmark_items(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield the benchmark items in one or more batches. Only a single-item batch can exceed `block_bytes`."""
    batch, batch_bytes = [], 0
    for item in benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).toLocalIterator():
        item_bytes = len(f"{item.item_id}{item.text}".encode())
        if batch and batch_bytes + item_bytes > block_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item_bytes
    yield batch


class _PassageMatcher:
    """Matches benchmark passages, with one index per passage length so short items do not reduce every shift."""

    def __init__(self, items: list[Row], window: int):
        self._item_ids = pa.array([item.item_id for item in items], pa.string())
        words = WordBatch(
            pa.array([item.text for item in items], pa.large_string()),
            ALPHANUMERIC_BYTES,
            lower=True,
        )
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._tables = [
            _WuManberIndex(
                words, hashes, np.flatnonzero(lengths == length), int(length)
            )
            for length in np.unique(lengths[lengths > 0])
        ]

    def annotate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_count = max(len(self._item_ids), 1)
        for batch in rebatch_by_text_size(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC_BYTES, lower=True)
            hashes = words.hashes()
            hit_mask = words.marked(batch["hit_spans"])
            pair_keys = [np.empty(0, np.int64)]
            for index in self._tables:
                text_indices, starts, pattern_ids = index.search(words, hashes)
                hit_mask |= interval_mask(starts, starts + index.length, len(words))
                text_indices, item_indices = index.items_of(text_indices, pattern_ids)
                pair_keys.append(text_indices * item_count + item_indices)
            text_indices, item_indices = np.divmod(
                np.unique(np.concatenate(pair_keys)), item_count
            )
            found_ids = to_list_array(
                np.searchsorted(text_indices, np.arange(len(batch) + 1)),
                self._item_ids.take(item_indices),
            )
            yield with_columns(
                batch,
                n_words=words.counts,
                n_hit=words.count(hit_mask),
                hit_spans=words.spans(hit_mask),
                found_ids=found_ids,
            )


class _WuManberIndex:
    """Shift table and hash buckets for all distinct `length`-word patterns in the given items."""

    def __init__(
        self,
        words: WordBatch,
        hashes: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        self.length = length
        self._words = words
        self._block = min(3, (length + 1) // 2)

        counts = words.counts[item_indices] - length + 1
        starts = ranges(words.bounds[item_indices], counts)
        widths = np.full(len(starts), length)
        pattern_ids = (
            words.joined(ranges(starts, widths), widths)
            .dictionary_encode()
            .indices.to_numpy()
        )
        sort_order = np.argsort(pattern_ids, kind="stable")
        self._items = np.repeat(item_indices, counts)[sort_order]
        self._item_bounds = np.searchsorted(
            pattern_ids[sort_order], np.arange(pattern_ids.max() + 2)
        )
        self._starts = starts[sort_order][self._item_bounds[:-1]]

        # A block's shift is its distance to the nearest pattern end. Smaller shifts are written last so they win.
        self._shifts = np.full(
            1 << (16 * len(starts)).bit_length(),
            min(length - self._block + 1, 255),
            np.uint8,
        )
        for end in range(self._block, length + 1):
            self._shifts[self._slots(hashes, self._starts + end)] = min(
                length - end, 255
            )
        keys = self._bucket_keys(hashes, self._starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(
        self, words: WordBatch, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word position and pattern ID of every match."""
        starts = self._unskippable_ends(hashes) - self.length
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        keys = self._bucket_keys(hashes, starts)
        bucket_pos = np.searchsorted(self._keys, keys)
        bucket_end = np.searchsorted(self._keys, keys, side="right")

        pattern_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(
            (bucket_pos < bucket_end)
            & (starts + self.length <= words.bounds[text_indices + 1])
        )
        while len(pending):
            candidates = self._bucketed[bucket_pos[pending]]
            is_match = self._spelled_alike(words, starts[pending], candidates)
            pattern_ids[pending[is_match]] = candidates[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        matched = pattern_ids >= 0
        return text_indices[matched], starts[matched], pattern_ids[matched]

    def items_of(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, item index) pairs where the item contains a pattern matched in the text."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices * len(self._starts) + pattern_ids), len(self._starts)
        )
        item_offsets = self._item_bounds[pattern_ids]
        counts = self._item_bounds[pattern_ids + 1] - item_offsets
        return (
            np.repeat(text_indices, counts),
            self._items[ranges(item_offsets, counts)],
        )

    def _unskippable_ends(self, hashes: np.ndarray) -> np.ndarray:
        ends = np.arange(self.length, len(hashes) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(hashes, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            active = ends < limits
            ends, limits = ends[active], limits[active]
        return np.concatenate(candidate_ends)

    def _spelled_alike(
        self, words: WordBatch, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(self.length)
        text_words = words.spelled((starts[:, None] + offsets).ravel())
        pattern_words = self._words.spelled(
            (self._starts[pattern_ids][:, None] + offsets).ravel()
        )
        return (
            pc.equal(text_words, pattern_words)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.length)
            .all(axis=1)
        )

    def _block_hashes(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return combine_hashes(
            hashes[ends - offset] for offset in range(1, self._block + 1)
        )

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(hashes, ends).view(np.int64) & (len(self._shifts) - 1)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of the last and first blocks, since many patterns can share a suffix."""
        return self._block_hashes(hashes, starts + self.length) ^ splitmix64(
            self._block_hashes(hashes, starts + self._block)
        )
