"""Geometry for the subspace pigeonhole join: block rotation, grid partitioning and the per-cell range join.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``. Rotation preserves
this distance, and it is the sum over the coordinate blocks, so at least one block is within its proportional share of
the bound (the distance budget).

Rotated coordinates are quantized to integers small enough for exact addition and multiplication in double precision.
All tasks therefore agree on which blocks of a pair are within budget, so only the first such block emits the pair.
"""

import math
import random
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# The L2 norm of a rotated vector.
SCALE = 2.0**24
ROWS_PER_CHUNK = 32


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows. A fixed summation order keeps results bitwise identical across batches."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.cumsum(scaled * scaled, axis=1)[:, -1:])


class Subspaces:
    """Splits ``dimension`` coordinates into blocks of about ``block_size``, each with a squared distance budget."""

    def __init__(self, dimension: int, block_size: int, min_cosine: float):
        self._width = 1 << (dimension - 1).bit_length()
        self._block_size = min(1 << (block_size - 1).bit_length(), self._width)
        self._signs = np.array(
            random.Random(dimension).choices([-1.0, 1.0], k=dimension)
        )
        self.n_blocks = self._width // self._block_size
        # Allow for quantization error, which moves each rotated vector by at most half the padded dimension.
        radius = SCALE * math.sqrt(2 - 2 * min(min_cosine, 1)) + self._width + 1
        self._budget = math.ceil(radius**2 / self.n_blocks)

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a randomized Hadamard transform to spread distances evenly across blocks.

        Returns an array with axes (block, row, coordinate).
        """
        rotated = np.zeros((len(unit_vectors), self._width))
        rotated[:, : len(self._signs)] = np.rint(
            unit_vectors * self._signs * (SCALE / math.sqrt(self._width))
        )
        for level in range(self._width.bit_length() - 1):
            low, high = rotated.reshape(len(unit_vectors), -1, 2, 1 << level).transpose(
                2, 0, 1, 3
            )
            low[:], high[:] = low + high, low - high
        return np.ascontiguousarray(
            rotated.reshape(len(unit_vectors), self.n_blocks, -1).transpose(1, 0, 2)
        )

    def cells_in_reach(
        self, points: np.ndarray, grid_bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to its home cell and to every higher-numbered cell within the distance budget.

        A block's grid has 2^``grid_bits`` cells. Returns arrays of point indices, cell IDs and home cell flags. Two
        nearby points are compared in the higher-numbered of their home cells.
        """
        distribution = NormalDist(0, SCALE / math.sqrt(self._width))
        rows = np.arange(len(points))
        partial_sq_dists = np.zeros(len(points))
        cells = home_cells = np.zeros(len(points), np.int64)
        for axis in range(min(grid_bits, self._block_size)):
            n_bins = 1 << len(range(axis, grid_bits, self._block_size))
            bin_edges = np.rint([-np.inf, *distribution.quantiles(n_bins), np.inf])
            home_cells = (
                home_cells * n_bins
                + np.searchsorted(bin_edges, points[:, axis], "right")
                - 1
            )
            values = points[rows, axis, None]
            sq_dists = (
                partial_sq_dists[:, None]
                + (values - np.clip(values, bin_edges[:-1], bin_edges[1:])) ** 2
            )
            indices, bins = np.nonzero(sq_dists <= self._budget)
            rows = rows[indices]
            partial_sq_dists = sq_dists[indices, bins]
            cells = cells[indices] * n_bins + bins
        should_emit = cells >= home_cells[rows]
        return (
            rows[should_emit],
            cells[should_emit],
            (cells == home_cells[rows])[should_emit],
        )

    def range_join(
        self,
        rotated: np.ndarray,
        block: int,
        home_rows: np.ndarray,
        probe_rows: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (home row, probe row) pairs for which ``block`` is the first block within budget.

        Both sides are sorted and swept along the block's last axis, which has the fewest grid splits.
        """
        points = rotated[block]
        radius = math.sqrt(self._budget) + 1
        coords = points[:, -1]
        sq_norms = (points * points).sum(axis=1)
        home_rows, probe_rows = (
            rows[np.argsort(coords[rows])] for rows in (home_rows, probe_rows)
        )
        probe_coords = coords[probe_rows]
        probe_points = points[probe_rows]
        for start in range(0, len(home_rows), ROWS_PER_CHUNK):
            chunk = home_rows[start : start + ROWS_PER_CHUNK]
            window = slice(
                *np.searchsorted(
                    probe_coords,
                    [coords[chunk[0]] - radius, coords[chunk[-1]] + radius],
                )
            )
            sq_dists = (
                sq_norms[chunk, None]
                + sq_norms[probe_rows[window]]
                - 2 * points[chunk] @ probe_points[window].T
            )
            chunk_indices, window_indices = np.nonzero(sq_dists <= self._budget)
            left = chunk[chunk_indices]
            right = probe_rows[window][window_indices]
            for earlier_block in rotated[:block]:
                is_new = ((earlier_block[left] - earlier_block[right]) ** 2).sum(
                    axis=1
                ) > self._budget
                left, right = left[is_new], right[is_new]
            yield left, right
