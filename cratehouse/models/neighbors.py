"""Exact k-nearest-neighbor self-join of tracks on audio features, in two shuffles.

The feature space is partitioned into cells of similar size. Each track first searches its own cell, which gives an
upper bound on its search radius. It then searches only the other cells within that radius, and the results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    posexplode,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from cratehouse.models.cells import Cells
from cratehouse.models.sound_space import (
    to_point_matrix,
    build_feature_vectors,
    squared_distances,
)
from cratehouse.operators.ranking import hash_to_uniform
from cratehouse.runtime import materialize, register_module_by_value
from cratehouse.schemas import BOOLEAN, DOUBLE, FEATURES, INT, LONG, TEXT, schema

register_module_by_value(__name__)

# Cells are the unit of Spark partitioning; within a task, each leaf is searched with one matrix product.
MIN_CELL_POINTS = 2_000
CELL_POINTS = 200_000
LEAF_POINTS = 256
MAX_CELLS = 2**17
SAMPLE_PER_CELL = 32
MIN_SAMPLE = 4096
# Block sizes that bound a task's working arrays, regardless of how many tracks or queries its cell has.
QUERIES_PER_BLOCK, ROWS_PER_STEP = 16_384, 2048

NEIGHBORS_SCHEMA = schema(
    track_id=TEXT,
    neighbors=ArrayType(schema(distance=DOUBLE, neighbor_id=TEXT, same_genre=BOOLEAN)),
)
LOCAL_NEIGHBORS_SCHEMA = schema(
    NEIGHBORS_SCHEMA,
    genre=TEXT,
    point=ArrayType(DOUBLE),
    hash=LONG,
    cell=INT,
    reach=DOUBLE,
    other_cells=ArrayType(INT),
)


def find_similar_tracks(
    tracks: DataFrame, k: int = 5, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return the ``k`` nearest neighbors in standardized feature space for each track that has all six features."""
    points_df, n_points = build_feature_vectors(tracks)
    points_df = points_df.withColumn("hash", xxhash64("track_id"))
    cells = _plan_cells(points_df, n_points, cell_points)

    def assign_cell(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(cells.locate(_add_jitter(vectors, hashes)), pa.int32())

    def search_local(cell_tracks: pa.Table) -> pa.Table:
        return _search_local_cell(cell_tracks, cells, k)

    def search_remote(query_tracks: pa.Table, cell_tracks: pa.Table) -> pa.Table:
        return _search_remote_cell(query_tracks, cell_tracks, k)

    # Use one task per cell; hash partitioning on so few keys would give some tasks several cells and others none.
    assigned_df = points_df.withColumn(
        "cell", arrow_udf(assign_cell, INT)("point", "hash")
    )
    by_cell = assigned_df.repartitionById(len(cells.cuts), "cell").groupBy("cell")
    local_neighbors_df = materialize(
        by_cell.applyInArrow(search_local, LOCAL_NEIGHBORS_SCHEMA)
    )

    query_tracks_df = local_neighbors_df.select(
        *points_df.columns, "reach", explode("other_cells").alias("cell")
    )
    # Aliasing assigns new expression ids, which avoids ambiguous columns when cogrouping a DataFrame with itself.
    cell_tracks_df = local_neighbors_df.select(
        *[col(name).alias(name) for name in (*points_df.columns, "cell")]
    )
    cogrouped = query_tracks_df.groupBy("cell").cogroup(cell_tracks_df.groupBy("cell"))
    remote_neighbors_df = cogrouped.applyInArrow(search_remote, NEIGHBORS_SCHEMA)

    top_k = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, k).alias(
        "neighbors"
    )
    merged_df = (
        local_neighbors_df.select(*NEIGHBORS_SCHEMA.names)
        .union(remote_neighbors_df)
        .groupBy("track_id")
        .agg(top_k)
    )
    ranked_df = merged_df.select(
        "track_id", posexplode("neighbors").alias("index", "neighbor")
    )
    position = (col("index") + 1).alias("position")
    return ranked_df.select(
        "track_id",
        position,
        "neighbor.neighbor_id",
        "neighbor.distance",
        "neighbor.same_genre",
    )


def _plan_cells(points_df: DataFrame, n_points: int, cell_points: int) -> Cells:
    """Build a k-d tree from a bounded sample, with enough cells to keep each one small and use every core."""
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    n_cells = min(
        max(n_points / cell_points, min(parallelism, n_points / MIN_CELL_POINTS)),
        MAX_CELLS,
    )
    sample_fraction = max(n_cells * SAMPLE_PER_CELL, MIN_SAMPLE) / max(n_points, 1)
    sample = (
        points_df.where(hash_to_uniform("track_id") < sample_fraction)
        .select("point", "hash")
        .toArrow()
    )
    return Cells.around(_add_jitter(sample["point"], sample["hash"]), n_cells)


def _add_jitter(vectors: pa.Array, hashes: pa.Array) -> np.ndarray:
    """Add deterministic jitter below 1e-9 so that tracks with identical features can be split across cells."""
    matrix = np.empty((len(vectors), len(FEATURES)))
    hashes = np.asarray(hashes)
    for block in _block_slices(len(vectors)):
        ten_bits_per_axis = (
            hashes[block, None] >> 10 * np.arange(len(FEATURES))
        ) & 1023
        matrix[block] = to_point_matrix(vectors[block]) + ten_bits_per_axis * 2.0**-40
    return matrix


def _block_slices(n_rows: int) -> list[slice]:
    """Return slices covering ``n_rows`` rows. There is always at least one, so an empty result keeps its type."""
    return [
        slice(start, start + ROWS_PER_STEP)
        for start in range(0, max(n_rows, 1), ROWS_PER_STEP)
    ]


def _search_local_cell(cell_tracks: pa.Table, cells: Cells, k: int) -> pa.Table:
    """Add each track's in-cell neighbors, its squared search radius (``reach``) and the other cells in that radius."""
    points = _add_jitter(cell_tracks["point"], cell_tracks["hash"])
    neighbor_idx, squared_radii = _find_k_nearest(
        points, points, np.full(len(points), np.inf), k
    )

    def find_cells_in_radius(block: slice) -> pa.Array:
        rows, other_cells = cells.others_within(points[block], squared_radii[block])
        return _to_list_array(
            np.bincount(rows, minlength=len(squared_radii[block])),
            pa.array(other_cells[np.argsort(rows)]),
        )

    remote_cells = pa.chunked_array(
        map(find_cells_in_radius, _block_slices(len(points)))
    )
    new_columns = {
        "neighbors": _build_neighbor_lists(cell_tracks, cell_tracks, neighbor_idx),
        "reach": squared_radii,
        "other_cells": remote_cells,
    }
    return pa.table(
        dict(zip(cell_tracks.column_names, cell_tracks.columns)) | new_columns,
        to_arrow_schema(LOCAL_NEIGHBORS_SCHEMA),
    )


def _search_remote_cell(
    query_tracks: pa.Table, cell_tracks: pa.Table, k: int
) -> pa.Table:
    """Return each query track's neighbors in this cell within its search radius, omitting tracks that have none."""
    queries, points = (
        _add_jitter(table["point"], table["hash"])
        for table in (query_tracks, cell_tracks)
    )
    neighbor_idx, _ = _find_k_nearest(
        queries, points, query_tracks["reach"].to_numpy(), k
    )
    results = pa.table(
        {
            "track_id": query_tracks["track_id"],
            "neighbors": _build_neighbor_lists(query_tracks, cell_tracks, neighbor_idx),
        }
    )
    return results.filter((neighbor_idx >= 0).any(axis=1))


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, squared_radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's ``k`` nearest points within its radius, and the updated squared radii.

    Indices are padded with -1. Self-matches are excluded when ``queries`` and ``points`` are the same object.
    """
    tree = Cells.around(points, len(points) / LEAF_POINTS)
    rows_by_leaf = dict(_group_by_key(np.arange(len(points)), tree.locate(points)))
    best_distances = np.repeat(squared_radii[:, None], k, axis=1)
    neighbor_idx = np.full((len(queries), k), -1, np.int32)

    def update_neighbors(rows: np.ndarray, candidates: np.ndarray) -> None:
        distances = squared_distances(queries[rows], points[candidates])
        if queries is points:
            distances[rows[:, None] == candidates] = np.inf
        # Replace each query's farthest neighbor with its closest remaining candidate until no candidate is closer.
        while len(rows):
            closest = distances.argmin(axis=1)
            farthest = best_distances[rows].argmax(axis=1)
            is_closer = (
                distances[np.arange(len(rows)), closest]
                < best_distances[rows, farthest]
            )
            rows = rows[is_closer]
            distances = distances[is_closer]
            closest = closest[is_closer]
            farthest = farthest[is_closer]
            best_distances[rows, farthest], neighbor_idx[rows, farthest] = (
                distances[np.arange(len(rows)), closest],
                candidates[closest],
            )
            distances[np.arange(len(rows)), closest] = np.inf

    def search_leaves(rows: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, query_rows in _group_by_key(rows, leaf_ids):
            if leaf in rows_by_leaf:
                update_neighbors(query_rows, rows_by_leaf[leaf])

    def find_leaves_in_radius(query_rows: np.ndarray) -> np.ndarray:
        rows, other_leaves = tree.others_within(
            queries[query_rows], best_distances[query_rows].max(axis=1)
        )
        return np.array([query_rows[rows], other_leaves], np.int32)

    # Process queries in blocks to bound memory, sorted by leaf so that each block touches few leaves.
    query_leaves = tree.locate(queries)
    for block in np.array_split(
        np.argsort(query_leaves), 1 + len(queries) // QUERIES_PER_BLOCK
    ):
        search_leaves(block, query_leaves[block])
        search_leaves(
            *np.hstack(
                [
                    find_leaves_in_radius(block[chunk])
                    for chunk in _block_slices(len(block))
                ]
            )
        )
    return neighbor_idx, best_distances.max(axis=1)


def _group_by_key(
    values: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(values[order], starts[1:]))


def _build_neighbor_lists(
    query_tracks: pa.Table, cell_tracks: pa.Table, neighbor_idx: np.ndarray
) -> pa.ChunkedArray:
    """Build each query track's list of (distance, neighbor_id, same_genre) structs. Distances exclude the jitter."""
    ids, genres = (cell_tracks[name].combine_chunks() for name in ("track_id", "genre"))
    points = to_point_matrix(cell_tracks["point"])

    def build_block(block: slice) -> pa.Array:
        block_tracks = query_tracks[block]
        is_found = neighbor_idx[block] >= 0
        query_rows = np.nonzero(is_found)[0]
        neighbor_rows = neighbor_idx[block][is_found]
        fields = {
            "distance": pa.array(
                np.linalg.norm(
                    to_point_matrix(block_tracks["point"])[query_rows]
                    - points[neighbor_rows],
                    axis=1,
                )
            ),
            "neighbor_id": ids.take(neighbor_rows),
            "same_genre": pc.equal(
                block_tracks["genre"].take(query_rows), genres.take(neighbor_rows)
            ).combine_chunks(),
        }
        return _to_list_array(
            is_found.sum(axis=1),
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        )

    return pa.chunked_array(map(build_block, _block_slices(len(neighbor_idx))))


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)
