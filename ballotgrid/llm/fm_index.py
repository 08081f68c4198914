"""FM-index over one shard of word sequences, with vectorized search for batches of queries."""

import numpy as np

from ballotgrid.llm.batches import offsets_to_parent_indices


class RankBitVector:
    """Packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded_bits = np.concatenate((bits, np.zeros(32 - len(bits) % 32, bool)))
        self._words = np.packbits(padded_bits, bitorder="little").view("<u4")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.uint32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = (positions >> 5).astype(np.intp)
        low_mask = (np.uint32(1) << (positions & 31)) - np.uint32(1)
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_mask
        )


class WaveletTree:
    """Wavelet tree in the wavelet matrix layout, storing a sequence as one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            zero_symbols = symbols.compress(~is_set)
            self._levels.append((RankBitVector(is_set), np.uint32(len(zero_symbols))))
            symbols = np.concatenate((zero_symbols, symbols.compress(is_set)))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, return the count of smaller symbols plus its own occurrences before the given position."""
        for bit, (bit_vector, zero_count) in enumerate(self._levels):
            rank1 = bit_vector.rank(positions)
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (zero_count + rank1 - rank0)
        return positions


class FmIndex:
    """Burrows-Wheeler transform stored as a wavelet tree, with a longest common prefix (LCP) array to shorten matches.

    Sequence `i` is `symbols[offsets[i]:offsets[i + 1]]` and counts as two occurrences if `doubled[i]` is true.
    Neither the sequences nor the suffix array are retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doubled: np.ndarray):
        num_sequences = len(offsets) - 1
        text = np.insert(symbols.astype(np.uint32) + 1, offsets[1:], 0)
        ranks = text.astype(np.int32) + num_sequences
        ranks[text == 0] = np.arange(num_sequences)
        suffix_array, lcp = _build_suffix_array(ranks)

        self._size, self._alphabet = len(text), text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._doubled = RankBitVector(
            doubled[offsets_to_parent_indices(offsets + np.arange(num_sequences + 1))][
                suffix_array
            ]
        )
        self._shared = np.concatenate(([-1], lcp, [-1]), dtype=np.int32)
        self._wider_low = _previous_smaller(self._shared)
        self._wider_high = (
            self._size - _previous_smaller(self._shared[::-1].copy())[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        A match must appear in the index at least `occurrences` times (1 or 2). Uses backward search:
        the current match is a suffix array interval that each symbol narrows. If too few occurrences
        would remain, the match is first shortened to its parent LCP interval and the symbol is retried.
        """
        text = symbols.astype(np.uint32) + 1
        statistics = np.zeros(len(text), np.int32)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        positions = offsets[1:][non_empty] - 1
        intervals = np.array([[0], [self._size]], np.uint32).repeat(
            len(positions), axis=1
        )
        lengths = np.zeros(len(positions), np.int32)
        while len(positions):
            symbol = text[positions]
            next_intervals = self._transform.sorted_rank(symbol, intervals)
            weighted_ranks = next_intervals + self._doubled.rank(next_intervals)
            failed = np.flatnonzero(
                (weighted_ranks[1] - weighted_ranks[0] < occurrences)
                | (symbol > self._alphabet)
            )
            retrying = failed[lengths[failed] > 0]

            low, high = intervals[:, failed]
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            next_intervals[:, failed] = (
                self._wider_low[boundary],
                self._wider_high[boundary],
            )
            lengths += 1
            lengths[failed] = np.maximum(self._shared[boundary], 0)
            statistics[positions], intervals = lengths, next_intervals

            positions -= 1
            positions[retrying] += 1
            if not (active := positions >= starts).all():
                starts = starts[active]
                positions = positions[active]
                lengths = lengths[active]
                intervals = intervals.compress(active, axis=1)
        return statistics


def _build_suffix_array(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP length of each suffix with the next.

    The last rank must be unique. Each pass sorts only the suffixes that are still tied.
    """
    size, rank_history, prefix_len = len(ranks), [], 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = ranks
    while len(tied):
        order = np.argsort(keys)
        keys, suffix_array[tied] = keys[order], suffix_array[tied][order]
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        rank_history.append((prefix_len, ranks))
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[suffix_array[tied]].astype(np.int64) * size
            + ranks[suffix_array[tied] + prefix_len]
        )
        prefix_len *= 2

    lcp = np.zeros(size - 1, np.int64)
    for prefix_len, ranks in reversed(rank_history[:-1]):
        lcp += prefix_len * (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value. Both endpoints must be minima, and map to 0."""
    nearest = np.arange(-1, len(values) - 1)
    nearest[[0, -1]] = 0
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
