"""Range-partitioned join of probes to records with a similar measure, in groups of bounded size.

The index is partitioned into tiles at quantiles of the measure, and a skewed value that spans several tiles is salted
across them. Each record is shuffled to one tile and each probe to the tiles that its window overlaps, which avoids
shuffling tokens, n-grams or candidate pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from cratehouse.runtime import create_local_df, register_module_by_value
from cratehouse.schemas import INT, LONG, TEXT, schema

register_module_by_value(__name__)

# A tile with more probes than this is replicated, and its probes are distributed across the replicas.
PROBES_PER_TASK = 500_000
MIN_TILE_RECORDS, SAMPLE_PER_TILE = 10_000, 400

# Takes a tile's probe texts and distinct indexed texts, and yields batches of (probe indices, text indices, scores).
SearchFunction = Callable[
    [pa.Array, pa.Array], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def find_best_per_tile(
    probes_df: DataFrame,
    records_df: DataFrame,
    search: SearchFunction,
    max_gap: int,
    records_per_tile: int,
) -> DataFrame:
    """Return the best match that ``search`` finds within ``max_gap`` for each probe and tile.

    Both inputs must be materialized and have ``id``, ``text`` and ``measure`` columns. The result has ``id``,
    ``match_id``, both texts and ``gap``. Ties are broken by smallest gap, then smallest id.
    """
    bounds = _compute_tile_bounds(records_df, records_per_tile)
    measure = col("measure")

    def get_tile_id(value: Column, side: str) -> Column:
        def bucketize(values: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(bounds, values, side), pa.int32())

        return (
            arrow_udf(bucketize, INT).asNondeterministic()(value)
            if len(bounds)
            else lit(0)
        )

    def with_tile_range(df: DataFrame, margin: int) -> DataFrame:
        return df.withColumns(
            {
                "low": get_tile_id(measure - margin, "left"),
                "high": get_tile_id(measure + margin, "right"),
            }
        )

    tiled_probes_df = with_tile_range(probes_df, max_gap).withColumn(
        "tile", explode(sequence("low", "high"))
    )
    salt = pmod(F.hash("id"), col("high") - col("low") + 1)
    tiled_records_df = with_tile_range(records_df, 0).withColumn(
        "tile", col("low") + salt
    )

    task_ranges, n_tasks = [], 0
    for tile, n_probes in tiled_probes_df.groupBy("tile").count().collect():
        task_ranges.append((tile, n_tasks, 1 + n_probes // PROBES_PER_TASK))
        n_tasks += task_ranges[-1][-1]
    tasks_df = broadcast(
        create_local_df(
            probes_df.sparkSession, task_ranges, schema(tile=INT, first=INT, n=INT)
        )
    )

    def group_by_task(df: DataFrame, replica: Column):
        assigned_df = df.join(tasks_df, "tile").withColumn("share", replica)
        aliased_columns = [col(name).alias(name) for name in ("id", "text", "measure")]
        keyed_df = assigned_df.select(
            *aliased_columns, (col("first") + col("share")).alias("task")
        )
        return keyed_df.repartitionById(max(n_tasks, 1), "task").groupBy("task")

    def search_tile(probes: pa.Table, records: pa.Table) -> pa.Table:
        return _find_best_records(probes, records, search, max_gap)

    grouped_probes = group_by_task(tiled_probes_df, pmod(F.hash("id"), "n"))
    grouped_records = group_by_task(
        tiled_records_df, explode(sequence(lit(0), col("n") - 1))
    )
    id_types = {
        "id": probes_df.schema["id"].dataType,
        "match_id": records_df.schema["id"].dataType,
    }
    return grouped_probes.cogroup(grouped_records).applyInArrow(
        search_tile, schema(**id_types, text=TEXT, match_text=TEXT, gap=LONG)
    )


def _compute_tile_bounds(records_df: DataFrame, records_per_tile: int) -> np.ndarray:
    """Estimate tile boundaries from a sample of the measure. Sampling affects only load balance, not the result."""
    n_records = records_df.count()
    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(
        -(-n_records // records_per_tile),
        min(parallelism, n_records // MIN_TILE_RECORDS),
    )
    if n_tiles <= 1:
        return np.zeros(0, np.int64)
    sample_df = records_df.select("measure").sample(
        min(n_tiles * SAMPLE_PER_TILE / n_records, 1.0), seed=0
    )
    probabilities = [tile / n_tiles for tile in range(1, n_tiles)]
    return np.sort(
        sample_df.approxQuantile("measure", probabilities, 0.02 / n_tiles)
    ).astype(np.int64)


def _find_best_records(
    probes: pa.Table, records: pa.Table, search: SearchFunction, max_gap: int
) -> pa.Table:
    """Return each probe's best match, searching deduplicated texts and then picking the record closest in measure."""
    records, n_records, no_match = (
        records.sort_by("id"),
        max(len(records), 1),
        np.iinfo(np.int64).max,
    )
    texts = records["text"].combine_chunks().dictionary_encode()
    # The shift keeps the keys of different texts farther apart than any two 32-bit measures.
    keys = (texts.indices.to_numpy().astype(np.int64) << 34) + records[
        "measure"
    ].to_numpy()
    keys, first_rows = np.unique(keys, return_index=True)
    measures = probes["measure"].to_numpy()
    gap_limit = min(max_gap, 2**32)
    best_scores = np.full(len(probes), -1.0)
    best_ranks = np.full(len(probes), no_match)

    for probe_idx, text_idx, scores in (
        search(probes["text"].combine_chunks(), texts.dictionary)
        if len(records)
        else ()
    ):
        lookup_keys = (text_idx << 34) + measures[probe_idx]
        adjacent_idx = np.clip(
            np.searchsorted(keys, lookup_keys) - [[1], [0]], 0, len(keys) - 1
        )
        gaps = np.abs(keys[adjacent_idx] - lookup_keys)
        ranks = np.where(
            gaps <= gap_limit, gaps * n_records + first_rows[adjacent_idx], no_match
        ).min(axis=0)
        probe_idx, scores, ranks = (
            values[ranks < no_match] for values in (probe_idx, scores, ranks)
        )
        best_ranks[probe_idx[scores > best_scores[probe_idx]]] = no_match
        np.maximum.at(best_scores, probe_idx, scores)
        np.minimum.at(
            best_ranks,
            probe_idx,
            np.where(scores == best_scores[probe_idx], ranks, no_match),
        )

    matched_idx = np.flatnonzero(best_ranks < no_match)
    best_gaps, record_idx = np.divmod(best_ranks[matched_idx], n_records)
    matched_probes = probes.take(matched_idx)
    matched_records = records.take(record_idx)
    columns = [
        matched_probes["id"],
        matched_records["id"],
        matched_probes["text"],
        matched_records["text"],
        best_gaps,
    ]
    return pa.table(columns, names=["id", "match_id", "text", "match_text", "gap"])
