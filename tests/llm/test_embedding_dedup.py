import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cratehouse.llm import queries
from cratehouse.llm.embedding_dedup import cluster_embeddings
from tests.llm.support import to_multiset, connected_component_ids, table
from tests.support import assert_matches_sql

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def generate_clustered_vectors(
    seed: int, n_vectors: int, dimension: int, n_clusters: int
) -> list[list[float]]:
    """Generate clustered vectors of varying magnitude, with noise that puts many cosine similarities near 0.93."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n_clusters, dimension))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    vectors += 0.28 * rng.normal(size=vectors.shape)
    return (
        (vectors * rng.uniform(0.01, 100, (n_vectors, 1))).astype(np.float32).tolist()
    )


INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
LABELLED_VECTORS = [
    *(
        (vector, i % 2)
        for i, vector in enumerate(generate_clustered_vectors(0, 400, 64, 12))
    ),
    *(
        (vector, 0)
        for vector in generate_clustered_vectors(1, 150, 64, 1)
        + generate_clustered_vectors(2, 150, 5, 40)
        + generate_clustered_vectors(0, 400, 64, 12)[:30]
    ),
    *(
        (vector, 0)
        for vector in [
            *INVALID_VECTORS,
            *INVALID_VECTORS,
            [3.0],
            [1.0],
            [-1.0],
            [2.0**120] * 2,
            [2.0**-140] * 2,
        ]
    ),
    *[([1.0, 1.0], None)] * 2,
]
ROWS = [
    *((vec_id, *row) for vec_id, row in enumerate(LABELLED_VECTORS)),
    (5, *LABELLED_VECTORS[5]),
    (None, *LABELLED_VECTORS[6]),
]


def expected_dedup_rows(rows: list[tuple], min_cosine: float = 0.93) -> list[tuple]:
    indices_by_label_and_dim, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            indices_by_label_and_dim[label, len(vector)].append(i)
    for indices in indices_by_label_and_dim.values():
        vectors = np.array([rows[i][1] for i in indices])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(vectors @ vectors.T >= min_cosine)
            if a != b
        ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows))
    nodes = zip(ids, degrees.tolist(), connected_component_ids(ids, edges))
    return [
        (vec_id, degree, component, vec_id is not None and vec_id == component)
        for vec_id, degree, component in nodes
    ]


@pytest.mark.parametrize(
    "min_cosine, block_size, cell_rows", [(0.93, 8, 2048), (0.93, 8, 25), (0.95, 2, 30)]
)
def test_degrees_and_clusters_match_brute_force_across_block_and_cell_sizes(
    spark, min_cosine, block_size, cell_rows
):
    vectors_df = table(spark, VECTORS_SCHEMA, ROWS)
    clusters_df = cluster_embeddings(
        vectors_df, min_cosine=min_cosine, block_size=block_size, cell_rows=cell_rows
    )
    assert to_multiset(clusters_df) == to_multiset(
        expected_dedup_rows(ROWS, min_cosine)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, VECTORS_SCHEMA, [])).count() == 0


def test_embedding_duplicates_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_duplicates(spark, sample_dir),
        queries.VECTOR_GROUPS_SQL,
        sample_dir,
    )
