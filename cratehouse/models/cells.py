"""Spatial partitioning into k-d tree cells with roughly equal point counts."""

import math
from dataclasses import dataclass

import numpy as np

from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Cells:
    """A complete k-d tree. Node ``i`` splits ``axes[i]`` at ``cuts[i]`` and has children ``2i`` and ``2i + 1``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, min_cells: float) -> "Cells":
        """Build a tree with at least ``min_cells`` cells by splitting at the median of the highest-variance axis."""
        depth = math.ceil(math.log2(max(min_cells, 1)))
        axes = np.zeros(2**depth, int)
        cuts = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(depth, axes, cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def others_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, cell ids) for all cells within each point's radius, excluding its own cell."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        squared_gaps = np.zeros(points.shape)
        for _ in range(self.depth):
            axis = self.axes[nodes]
            split_offsets = points[rows, axis] - self.cuts[nodes]
            near_children = 2 * nodes + (split_offsets > 0)
            far_squared_gaps = squared_gaps.copy()
            far_squared_gaps[np.arange(len(rows)), axis] = split_offsets**2
            in_radius = far_squared_gaps.sum(axis=1) < squared_radii[rows]
            rows = np.concatenate([rows, rows[in_radius]])
            nodes = np.concatenate([near_children, near_children[in_radius] ^ 1])
            squared_gaps = np.concatenate([squared_gaps, far_squared_gaps[in_radius]])
        return rows[len(points) :], nodes[len(points) :]
