"""Near-duplicate vector detection using an exact subspace pigeonhole join.

Vectors are rotated and split into low-dimensional blocks (see :mod:`cratehouse.llm.subspaces`). Each block is
range-joined on a grid using its share of the squared distance threshold, and the union of the candidates is verified
on the full vectors. Identical vectors are deduplicated before the join, skewed cells are split into size-bounded
tiles, and each tile returns link counts and a spanning forest instead of its matching pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from cratehouse.llm.groups import with_component_ids
from cratehouse.llm.scratch import store
from cratehouse.llm.subspaces import Subspaces, normalize_rows
from cratehouse.operators.components import compute_component_labels
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# Builds the subspace blocks for a given vector dimension.
SubspaceFactory = Callable[[int], Subspaces]

VECTORS_PER_STEP = 1024
ELEMENTS_PER_STEP = 1 << 20
# A space is a (label, dimension) pair; vectors are only compared within the same space.
CELL_KEY = ["space", "block", "cell"]


def cluster_embeddings(
    vectors_df: DataFrame,
    *,
    min_cosine: float = 0.93,
    block_size: int = 8,
    cell_rows: int = 2048
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` flag.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``min_cosine``. No link is missed; ``block_size`` and ``cell_rows`` only affect cost.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows are linked like any identical vectors. A row
    with a null id is never kept. Other columns are ignored.
    """
    input_df = vectors_df.select("vec_id", "label", "embedding")
    valid_df = input_df.filter(_is_valid_embedding())
    aggregations = [F.min("vec_id").alias("first_id"), F.count("*").alias("copies")]
    distinct_df = valid_df.groupBy("label", "embedding").agg(*aggregations)
    nodes_df = store(distinct_df.withColumn("node", monotonically_increasing_id()))

    geometry = partial(Subspaces, block_size=block_size, min_cosine=min_cosine)
    tiled_df = _assign_tiles(
        _assign_cells(nodes_df, geometry, cell_rows), 2 * cell_rows
    ).join(nodes_df.drop("label", "first_id"), "node")
    tiles = tiled_df.groupBy(*CELL_KEY, "tile")
    schema = "node long, leader long, n long"
    matches_df = store(
        tiles.applyInArrow(lambda tile: _join_tile(geometry, min_cosine, tile), schema)
    )

    counts_df = matches_df.groupBy("node").agg(F.sum("n").alias("n"))
    edges_df = matches_df.filter(col("node") != col("leader")).select("node", "leader")
    n_links = (coalesce("n", lit(0)) + col("copies") - 1).alias("n_links")
    components_df = with_component_ids(nodes_df, edges_df).join(
        counts_df, "node", "left"
    )
    components_df = store(
        components_df.select("label", "embedding", n_links, "component_id")
    )

    clustered_df = lookup_join(
        valid_df, components_df, ["label", "embedding"], spread_by=["vec_id"]
    )
    invalid_df = input_df.filter(~_is_valid_embedding()).select(
        "vec_id", lit(0), "vec_id"
    )
    is_kept = coalesce(col("vec_id") == col("component_id"), lit(False))
    return (
        clustered_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", is_kept)
    )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return coalesce(is_valid, lit(False))


def _assign_cells(
    nodes_df: DataFrame, geometry: SubspaceFactory, cell_rows: int
) -> DataFrame:
    """Assign each node to its home and probe cells. Grid resolution scales with the number of vectors in a space."""
    vectors_df = nodes_df.select(
        "node", "label", "embedding", size("embedding").alias("dimension")
    )
    grid_bits = greatest(ceil(log2(F.count("*") / cell_rows)), lit(0)).alias(
        "grid_bits"
    )
    spaces_df = (
        vectors_df.groupBy("label", "dimension")
        .agg(grid_bits)
        .withColumn("space", monotonically_increasing_id())
    )
    with_grid_df = lookup_join(
        vectors_df, store(spaces_df), ["label", "dimension"], spread_by=["node"]
    ).drop("label", "dimension")
    schema = "node long, space long, block long, cell long, is_home boolean"
    return store(
        with_grid_df.mapInArrow(partial(_map_vectors_to_cells, geometry), schema)
    )


def _assign_tiles(cells_df: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's build side (home nodes) and probe side (all nodes) into buckets, one tile per bucket pair."""
    side_counts = {
        "n_resident_parts": count_if("is_home"),
        "n_probe_parts": F.count("*"),
    }
    bucket_counts_df = cells_df.groupBy(*CELL_KEY).agg(
        *(ceil(count / tile_rows).alias(name) for name, count in side_counts.items())
    )
    nonempty_cells_df = store(bucket_counts_df.filter(col("n_resident_parts") > 0))
    n_rows, n_columns = map(col, side_counts)
    row, column = (pmod(xxhash64("node"), n) for n in (n_rows, n_columns))

    probe_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    build_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = when(col("is_home"), array_union(probe_tiles, build_tiles)).otherwise(
        probe_tiles
    )
    tiled_df = lookup_join(
        cells_df, nonempty_cells_df, CELL_KEY, spread_by=["node"], how="inner"
    ).withColumn("tile", explode(tiles))
    is_build = col("is_home") & (floor(col("tile") / n_columns) == row)
    is_probe = col("tile") % n_columns == column
    return tiled_df.select(
        *cells_df.columns,
        "tile",
        is_build.alias("is_resident"),
        is_probe.alias("is_probe")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _map_vectors_to_cells(
    geometry: SubspaceFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grid_keys = np.column_stack(
            [batch["embedding"].value_lengths(), batch["grid_bits"]]
        )
        for dimension, grid_bits in np.unique(grid_keys, axis=0).tolist():
            group = batch.filter((grid_keys == [dimension, grid_bits]).all(axis=1))
            subspaces = geometry(dimension)
            for start in range(0, len(group), VECTORS_PER_STEP):
                chunk = group.slice(start, VECTORS_PER_STEP)
                for block, points in enumerate(
                    subspaces.rotate(normalize_rows(_to_matrix(chunk["embedding"])))
                ):
                    rows, cells, is_home = subspaces.cells_in_reach(points, grid_bits)
                    node_keys = chunk.select(["node", "space"]).take(rows)
                    columns = [
                        *node_keys.columns,
                        np.full(len(rows), block),
                        cells,
                        is_home,
                    ]
                    yield pa.record_batch(columns, ["node", *CELL_KEY, "is_home"])


def _join_tile(
    geometry: SubspaceFactory, min_cosine: float, tile: pa.Table
) -> pa.Table:
    """Return the linked row count and component representative of each node that has a link in this tile."""
    vectors = _to_matrix(tile["embedding"])
    # Scale by a power of two so the squares can't overflow; cosine similarities stay bit-identical.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = (vectors * vectors).sum(axis=1)
    nodes, copies, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "is_home")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tile[flag]) for flag in ("is_resident", "is_probe")
    )
    subspaces = geometry(vectors.shape[1])
    pairs_per_step = max(ELEMENTS_PER_STEP // vectors.shape[1], 1)
    rotated = subspaces.rotate(normalize_rows(vectors))

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for build, probe in subspaces.range_join(
        rotated, tile["block"][0].as_py(), build_rows, probe_rows
    ):
        # Two nodes with the same home cell are paired in both orders, so keep only one.
        pairs = np.stack([build, probe])[
            :, ~is_home[probe] | (nodes[build] < nodes[probe])
        ]
        for start in range(0, pairs.shape[1], pairs_per_step):
            left, right = chunk = pairs[:, start : start + pairs_per_step]
            cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
                squared_norms[left] * squared_norms[right]
            )
            left, right = chunk[:, cosines >= min_cosine]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = compute_component_labels(len(tile), roots[left], roots[right])[
                roots
            ]
    return pa.table({"node": nodes, "leader": nodes[roots], "n": n_links}).filter(
        n_links > 0
    )
