"""Shingle sets and one-permutation MinHash signatures for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ballotgrid.llm.batches import (
    WordBatch,
    counts_to_offsets,
    combine_hashes,
    ngram_hashes,
    splitmix64,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
)

_HALF_HASH_BITS = np.uint64(32)
_PROBE_BATCH_SIZE = 1 << 15


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, plus the offsets of each set.

    A text with fewer than `shingle_words` words yields one shingle, and a text with no words yields none.
    """
    words = WordBatch(texts, lower=True)
    # Zero-pad between texts so that a short text still forms a full shingle.
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_words)[ranges(starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(offsets_to_parent_indices(offsets), shingles)
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of `bins` equal hash ranges, or zeros for an empty set.

    Empty bins are filled by optimal densification: each copies the first non-empty bin in a probe sequence
    that depends only on its index. Two sets then match in any bin with probability equal to their Jaccard
    similarity.
    """
    flat_bins = offsets_to_parent_indices(offsets) * bins + _bin_index(shingles, bins)
    is_min = run_start_mask(flat_bins)
    size = (len(offsets) - 1) * bins
    signatures = np.zeros(size, np.uint64)
    filled = np.zeros(size, bool)
    signatures[flat_bins[is_min]], filled[flat_bins[is_min]] = shingles[is_min], True

    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, bins))
    last_attempt = 0
    while len(empty):
        attempts = (
            last_attempt
            + 1
            + np.arange(min(max(1, _PROBE_BATCH_SIZE // len(empty)), bins))
        )
        probes = _bin_index(
            splitmix64((attempts * bins + np.arange(bins)[:, None]).astype(np.uint64)),
            bins,
        )
        bin_indices = empty % bins
        candidates = (empty - bin_indices)[:, None] + probes[bin_indices]
        sources = candidates[np.arange(len(empty)), filled[candidates].argmax(axis=1)]
        found = filled[sources]
        signatures[empty[found]] = signatures[sources[found]]
        empty, last_attempt = empty[~found], attempts[-1]
    return signatures.reshape(-1, bins)


def compute_lsh_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into `bands` equal bands and hash each to a bucket. Bands do not share buckets."""
    rows = signatures.reshape(len(signatures), bands, -1).transpose(2, 0, 1)
    return splitmix64(combine_hashes(rows) + np.arange(bands, dtype=np.uint64))


def _bin_index(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(bins) >> _HALF_HASH_BITS).view(
        np.int64
    )
