"""Represent tracks as vectors of the six standardized audio features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from cratehouse.functions.predicates import all_not_null
from cratehouse.functions.statistics import varies
from cratehouse.runtime import materialize_with_metrics, register_module_by_value
from cratehouse.schemas import FEATURES

register_module_by_value(__name__)


def build_feature_vectors(tracks: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the tracks that have all six features and return their standardized ``point`` vectors and row count.

    A constant feature is standardized to 0.
    """
    complete_tracks = tracks.filter(all_not_null(*FEATURES)).select(
        "track_id", "genre", *FEATURES
    )
    materialized, metrics = materialize_with_metrics(
        complete_tracks,
        count("*").alias("n"),
        *[avg(name).alias(f"mean_{name}") for name in FEATURES],
        *[
            when(varies(col(name)), stddev_pop(name)).alias(f"deviation_{name}")
            for name in FEATURES
        ],
    )

    def standardize(name: str) -> Column:
        stddev = metrics[f"deviation_{name}"]
        return (col(name) - metrics[f"mean_{name}"]) / stddev if stddev else lit(0.0)

    return (
        materialized.select(
            "track_id", "genre", array(*map(standardize, FEATURES)).alias("point")
        ),
        metrics["n"],
    )


def to_point_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of six-feature vectors to a matrix with one row per point."""
    combined = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    )
    return combined.flatten().to_numpy().reshape(-1, len(FEATURES))


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, centering the inputs first to keep small distances precise."""
    center = other_points.mean(axis=0)
    points = points - center
    other_points = other_points - center
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * other_points, np.ones(len(other_points)), (other_points**2).sum(axis=1)]
    )
    return left @ right.T
