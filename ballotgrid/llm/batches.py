"""Vectorized tokenization and hashing of Arrow text batches using flat arrays. Runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# Lookup tables that flag word bytes: either all non-whitespace, or only letters, digits and non-ASCII.
NON_WHITESPACE_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_BYTES = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `CHUNK_BYTES` of text to bound a task's memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *split_indices, len(batch)])
            if end > start
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key`, ending each batch at the first key change after `target_rows` rows."""
    buffered_batches, buffered_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_rows += len(batch)
        while buffered_rows > target_rows:
            pending = (
                pa.concat_batches(buffered_batches)
                if len(buffered_batches) > 1
                else buffered_batches[0]
            )
            keys = pending[key].to_numpy()
            split_index = np.searchsorted(keys, keys[target_rows - 1], side="right")
            if split_index == buffered_rows:
                break
            yield pending.slice(0, split_index)
            buffered_batches = [pending.slice(split_index)]
            buffered_rows = buffered_rows - split_index
    if buffered_rows:
        yield pa.concat_batches(buffered_batches)


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with the given columns replaced or appended."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pad_values(values: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Add a prefix and a suffix to every value, treating nulls as empty."""
    before, after, empty = (
        pa.scalar(affix, pa.large_binary()) for affix in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        before, values.cast(pa.large_binary()).fill_null(empty), after, empty
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading 0."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from the previous element."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into one array of order-sensitive hashes."""
    first, *rest = hash_arrays
    result = first.copy()
    for hashes in rest:
        result *= _HASH_MULTIPLIER
        result += hashes
    return splitmix64(result)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end."""
    padded = np.concatenate((hashes, np.zeros(ngram_size, np.uint64)))
    return combine_hashes(
        padded[offset : offset + len(hashes)] for offset in range(ngram_size)
    )


class WordBatch:
    """Tokenized texts with batch-wide word indices. Text `i` has the words in `[bounds[i], bounds[i + 1])`."""

    def __init__(
        self,
        texts: pa.Array,
        alphabet: bytes = NON_WHITESPACE_BYTES,
        lower: bool = False,
    ):
        data, text_offsets = flatten_bytes(pad_values(texts, before=b" "))
        data = data.tobytes() + b" " * 8
        self._data = data.lower() if lower else data
        is_word_byte = np.frombuffer(self._data.translate(alphabet), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.bounds = np.searchsorted(self._edges[::2], text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorized for short words, eight bytes at a time."""
        starts, ends = self._edges[::2], self._edges[1::2]
        lengths = ends - starts
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        result = splitmix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            result[pending] = splitmix64(
                result[pending]
                ^ (
                    uint64_view[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            result[word_index] = xxhash.xxh3_64_intdigest(
                self._data[starts[word_index] : ends[word_index]]
            )
        return result

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        ).take(2 * indices)

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at the given indices with single spaces, in consecutive groups of `counts[i]` words."""
        return pc.binary_join(
            to_list_array(counts_to_offsets(counts), self.spelled(indices)),
            pa.scalar(b" ", pa.large_binary()),
        )

    def marked(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words covered by `spans`, given as `[start, end)` word positions within each text."""
        base_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        return interval_mask(base_offsets + starts, base_offsets + ends, len(self))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to spans of consecutive selected words in each text; the inverse of `marked`."""
        word_indices = np.flatnonzero(mask)
        text_indices = np.searchsorted(self.bounds, word_indices, side="right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(text_indices, word_indices - np.arange(len(word_indices)))
        )
        starts = word_indices[run_starts] - self.bounds[text_indices[run_starts]]
        runs = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_starts, append=len(word_indices))],
            ["start", "end"],
        )
        return to_list_array(
            np.searchsorted(text_indices[run_starts], np.arange(len(self.bounds))), runs
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


# Spark SQL type of the array returned by `WordBatch.spans`.
WORD_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
