"""Vectorised byte-pair merging of a batch of pieces, using an inverted index from each pair to its positions."""

import heapq
from itertools import pairwise

import numpy as np

from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# Sentinel for positions removed by a merge and for positions past either end of a piece.
NO_SYMBOL = -1
POSITIONS_PER_STEP = 1 << 17


class MergeTable:
    """A vocabulary's merge rules in rank order, as rows of (left, right, merged) token ids."""

    def __init__(self, merges: np.ndarray):
        self.merges = merges
        keys = self._keys(merges[:, 0], merges[:, 1])
        self._ranks = np.append(np.argsort(keys), -1).astype(np.int32)
        self._sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if the pair has no merge rule."""
        keys = self._keys(left, right)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(self._sorted_keys[indices] == keys, self._ranks[indices], -1)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class PairIndex:
    """Pieces stored as linked lists of symbols, with the positions of all mergeable pairs indexed by rank.

    Only ranks that occur are visited, and each is applied to all pieces in one step. A merge indexes the two new
    pairs that it creates; the entries it makes stale are skipped lazily when their rank is processed.
    """

    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        """Build the index. ``offsets`` must split ``symbols`` into non-empty pieces."""
        self._table, self._offsets = table, offsets
        self._symbols = np.append(symbols, np.int32(NO_SYMBOL))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        sentinel_position = positions[-1]
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets - 1] = sentinel_position
        self._previous[offsets] = sentinel_position
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel_position, POSITIONS_PER_STEP):
            self._list_pairs(positions[:-1][start : start + POSITIONS_PER_STEP])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in ascending rank order and return the pieces' token ids and offsets."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        token_positions = np.flatnonzero(self._symbols != NO_SYMBOL)
        return self._symbols[token_positions], np.searchsorted(
            token_positions, self._offsets
        )

    def _apply(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, NO_SYMBOL
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        self._list_pairs(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical symbols, keep every other pair, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list_pairs(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        group_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (start, end) in zip(
            ranks[group_starts].tolist(),
            pairwise([*group_starts.tolist(), len(positions)]),
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])
