"""k-means clustering of tracks by audio features.

Each iteration is one Spark pass over all tracks, shared by several independent runs. It moves each centroid to its
cluster's mean and adds a centroid to any run that has too few, sampling a track in proportion to its squared distance
from the nearest centroid, as in k-means++. Sampling uses hashes of track ids, so it is independent of partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, struct

from cratehouse.models.sound_space import (
    to_point_matrix,
    build_feature_vectors,
    squared_distances,
)
from cratehouse.operators.ranking import hash_to_uniform
from cratehouse.runtime import register_module_by_value
from cratehouse.schemas import FEATURES, INT

register_module_by_value(__name__)

N_STARTS = 4
CONVERGENCE_FRACTION = 0.97
# Squared distance below which a point is treated as coinciding with a centroid.
CENTROID_TOLERANCE = 1e-12


class KMeansRun(NamedTuple):
    """State of one run: its centroids, plus the previous iteration's if none has been added or dropped since."""

    centres: np.ndarray
    previous: np.ndarray | None = None
    previous_cost: float = np.inf


def cluster_by_audio_features(
    tracks: DataFrame, k: int = 12, seed: int = 0
) -> DataFrame:
    """Return the id, genre and ``cluster`` (0 to ``k - 1``) of each track that has all six features."""
    points_df, n_points = build_feature_vectors(tracks)
    centroids = _fit(points_df, n_points, k, seed) if n_points else None

    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroid(to_point_matrix(vectors), centroids), pa.int32()
        )

    return points_df.select(
        "track_id", "genre", arrow_udf(assign_cluster, INT)("point").alias("cluster")
    )


def _fit(points_df: DataFrame, n_points: int, k: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centroids that leave no cluster empty and nearly all assignments stable.

    Each iteration lowers a run's sum of squared distances, so every run converges.
    """
    active_runs = [KMeansRun(np.zeros((1, len(FEATURES))))] * N_STARTS
    converged_runs = []
    for base_seed in count(seed, N_STARTS):
        summaries = _summarise_clusters(points_df, active_runs, base_seed)
        runs = active_runs
        active_runs = []
        for run, clusters in zip(runs, summaries):
            if (
                sum(cluster.stayed for cluster in clusters)
                >= CONVERGENCE_FRACTION * n_points
            ):
                converged_runs.append(run)
                continue
            means = [cluster.mean for cluster in clusters]
            candidate = max(cluster.draw for cluster in clusters)
            if len(means) < k and candidate.key > 0:
                active_runs.append(KMeansRun(np.array([*means, candidate.point])))
            else:
                previous_centroids = (
                    run.centres if len(means) == len(run.centres) else None
                )
                active_runs.append(
                    KMeansRun(
                        np.array(means),
                        previous_centroids,
                        sum(cluster.cost for cluster in clusters),
                    )
                )
        if not active_runs:
            return min(converged_runs, key=lambda run: run.previous_cost).previous


def _summarise_clusters(
    points_df: DataFrame, starts: list[KMeansRun], base_seed: int
) -> list[list[Row]]:
    """Aggregate statistics for each run's non-empty clusters.

    Each row has the ``mean``, ``cost``, count of unchanged assignments (``stayed``) and a candidate centroid (``draw``).
    """
    uniform_columns = [
        hash_to_uniform("track_id", base_seed + run_idx).alias(f"{run_idx}")
        for run_idx in range(len(starts))
    ]
    stats_schema = "start long, cluster long, n long, stayed long, cost double, sums array<double>, key double"
    partials_df = points_df.select("point", *uniform_columns).mapInArrow(
        partial(_compute_partial_stats, starts), f"{stats_schema}, point array<double>"
    )
    clusters_df = partials_df.groupBy("start", "cluster").agg(
        array(
            *[F.sum(col("sums")[axis]) / F.sum("n") for axis in range(len(FEATURES))]
        ).alias("mean"),
        F.sum("cost").alias("cost"),
        F.sum("stayed").alias("stayed"),
        F.max(struct("key", "point")).alias("draw"),
    )
    return [
        list(run_clusters)
        for _, run_clusters in groupby(
            sorted(clusters_df.collect()), lambda cluster: cluster.start
        )
    ]


def _compute_partial_stats(
    starts: list[KMeansRun], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = to_point_matrix(batch["point"])
        for run_idx, run in enumerate(starts):
            labels = _nearest_centroid(points, run.centres)
            is_unchanged = labels == (
                -1 if run.previous is None else _nearest_centroid(points, run.previous)
            )
            cost = ((points - run.centres[labels]) ** 2).sum(axis=1)
            # Weighted sampling: maximizing weight / exponential variate selects each point in proportion to its weight.
            sampling_keys = (
                cost
                * (cost > CENTROID_TOLERANCE)
                / -np.log(batch[f"{run_idx}"].to_numpy())
            )
            cluster_ids, sizes = np.unique(labels, return_counts=True)
            sums = np.column_stack(
                [
                    np.bincount(labels, values)[cluster_ids]
                    for values in (*points.T, cost, is_unchanged)
                ]
            )
            totals = {
                "n": sizes,
                "stayed": sums[:, -1].astype(int),
                "cost": sums[:, -2],
                "sums": list(sums[:, :-2]),
            }
            candidate = {
                "key": [sampling_keys.max()] * len(cluster_ids),
                "point": [points[sampling_keys.argmax()]] * len(cluster_ids),
            }
            yield pa.record_batch(
                {
                    "start": [run_idx] * len(cluster_ids),
                    "cluster": cluster_ids,
                    **totals,
                    **candidate,
                }
            )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)
