"""Connected components of a graph whose nodes are strings or integers."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    row_number,
    xxhash64,
)

from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import (
    materialize,
    materialize_with_metrics,
    register_module_by_value,
)

register_module_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``, identified by one of its nodes.

    In each iteration, every task contracts its own chunks of edges and assigns each node a local root. When chunks
    assign different roots to a node, those roots are linked in a smaller graph for the next iteration, so converged
    components need no further work. Roots are chosen by a hash reseeded every iteration, which shrinks even a sorted
    chain by a constant factor. A high-degree node is shuffled once per chunk rather than once per edge.
    """
    levels, node_type = [], edges.dtypes[0][1]
    for iteration in count():
        # Sort to make chunking deterministic, so a retried task's output matches the shuffle output already fetched.
        sorted_edges = (
            edges.toDF("one", "other")
            .hint("rebalance", "other")
            .sortWithinPartitions("other", "one")
        )
        priorities = {
            f"{endpoint}_priority": xxhash64(lit(iteration), endpoint)
            for endpoint in sorted_edges.columns
        }
        contract = partial(_contract_chunks, edges_per_chunk)
        roots = sorted_edges.withColumns(priorities).mapInArrow(
            contract, f"node {node_type}, leader {node_type}, priority long"
        )

        by_priority = Window.partitionBy("node").orderBy("priority", "leader")
        window_cols = {
            "chosen": first("leader").over(by_priority),
            "is_first": row_number().over(by_priority) == 1,
        }
        is_conflict = col("leader") != col("chosen")
        labels, metrics = materialize_with_metrics(
            roots.withColumns(window_cols), count_if(is_conflict).alias("n_overruled")
        )

        levels.append(labels.filter("is_first").select("node", "chosen"))
        if not metrics["n_overruled"]:
            return _resolve_roots(levels)
        edges = labels.filter(is_conflict).select("leader", "chosen").distinct()


def compute_component_labels(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the lowest node in its component, given one task's edges."""
    # Vectorized union-find: link the higher root of each edge to the lower, then apply path compression.
    parent = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _resolve_roots(levels: list[DataFrame]) -> DataFrame:
    """Resolve each iteration's roots to their final components, working back from the smallest graph."""
    components = levels[-1].toDF("node", "component")
    for level in reversed(levels[:-1]):
        joined = lookup_join(
            level,
            components.toDF("chosen", "component"),
            ["chosen"],
            spread_by=["node"],
        )
        components = materialize(
            joined.select("node", coalesce("component", "chosen").alias("component"))
        )
    return components


def _contract_chunks(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_chunk):
            chunk.append(batch.slice(start, edges_per_chunk))
            n_edges += chunk[-1].num_rows
            if n_edges >= edges_per_chunk:
                yield _contract(pa.concat_batches(chunk))
                chunk, n_edges = [], 0
    if chunk:
        yield _contract(pa.concat_batches(chunk))


def _contract(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a chunk to the node with the lowest priority value in its local component."""
    endpoints = pa.concat_arrays([edges["one"], edges["other"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[node_indices] = np.concatenate(
        [edges["one_priority"], edges["other_priority"]]
    )
    order = np.argsort(priority)
    src, dst = np.split(np.argsort(order)[node_indices], 2)

    roots = compute_component_labels(len(order), src, dst)
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(roots), "priority": priority[order][roots]}
    )
