"""A compressed full-text index (FM-index) of one shard, with vectorized search over many positions."""

import numpy as np

from cratehouse.llm.arrays import lengths_to_offsets
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# Delimiter before and after every text. Matches never cross it.
SEPARATOR = 0
LOWER_BITS_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & LOWER_BITS_MASKS[positions & 63]
        )


class WaveletTree:
    """A sequence of small integers stored as one bit vector per bit, each level stably sorted by the bit above it.

    Ranges are two-row arrays: inclusive start positions and exclusive end positions.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((1 << bit, BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, ranges: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map each value's occurrences within its range to the corresponding range in that value's leaf."""
        for mask, level in self._levels:
            ones = level.rank(ranges)
            ranges = np.where(values & mask, level.n_zeros + ones, ranges - ones)
        return ranges

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. Ranges must be non-empty."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for mask, level in self._levels:
            ones = level.rank(ranges)
            zeros = ranges - ones
            is_set = zeros[0] == zeros[1]
            ranges = np.where(is_set, level.n_zeros + ones, zeros)
            min_values += mask * is_set
        return min_values


class FMIndex:
    """An FM-index that stores a shard's Burrows-Wheeler transform and document array as wavelet trees.

    Neither the text nor its suffix array is retained.
    """

    def __init__(self, symbols: np.ndarray, doc_indices: np.ndarray):
        """``symbols`` must start and end with the separator; ``doc_indices`` gives each symbol's 0-based document."""
        max_text_length = int(np.diff(np.flatnonzero(symbols == SEPARATOR)).max())
        suffix_array = _sort_suffixes(symbols, max_text_length)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._documents = WaveletTree(doc_indices[suffix_array])
        alphabet = np.arange(symbols.max() + 1)
        leaf_starts = self._transform.descend(np.zeros_like(alphabet), alphabet)
        self._leaf_to_suffixes = (
            lengths_to_offsets(np.bincount(symbols))[:-1] - leaf_starts
        )

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, doc_limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each end position in ``query``, among documents below ``doc_limits``.

        Backward search runs from all end positions in lockstep, one symbol at a time, until no match can be extended.
        The query must start with the separator and use the index's alphabet.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            symbols = query[ends[active] - lengths[active] - 1]
            next_ranges = (
                self._transform.descend(ranges, symbols)
                + self._leaf_to_suffixes[symbols]
            )
            n_matches = next_ranges[1] - next_ranges[0]
            can_extend = (symbols != SEPARATOR) & (n_matches > 0)
            # Only recheck ranges that shrank; the others still cover the same documents.
            if len(
                shrunk := np.flatnonzero(
                    can_extend & (n_matches < ranges[1] - ranges[0])
                )
            ):
                can_extend[shrunk] = (
                    self._documents.smallest(next_ranges.take(shrunk, axis=1))
                    < doc_limits[active[shrunk]]
                )
            active = active[can_extend]
            ranges = next_ranges.compress(can_extend, axis=1)
            lengths[active] += 1
        return lengths


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` symbols, which is sufficient for shorter patterns."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        n_packed = min(63 // bits, -(-depth // prefix_length))
        keys = ranks.copy()
        for shift in range(prefix_length, n_packed * prefix_length, prefix_length):
            keys <<= bits
            keys[:-shift] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length = prefix_length * n_packed
        if prefix_length >= depth:
            return order
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)
