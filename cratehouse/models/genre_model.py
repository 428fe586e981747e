"""Genre classification from the six audio features using regularized discriminant analysis (Friedman, 1989).

Each genre is modeled as a Gaussian, so training is a single aggregation of per-genre counts, means and covariances.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count, isnotnull, lit

from cratehouse.functions.predicates import all_not_null
from cratehouse.models.holdout import is_training_row
from cratehouse.models.moments import Moments
from cratehouse.models.sound_space import to_point_matrix
from cratehouse.runtime import collect_bounded, materialize
from cratehouse.schemas import FEATURES, TEXT

MAX_GENRES = 100_000

# Each genre's covariance is shrunk toward the pooled covariance, which is weighted as this many tracks.
POOLED_TRACKS = 30
RIDGE = 1e-6


def predict_genres(tracks: DataFrame) -> DataFrame:
    """Return the ``predicted_genre`` of each held-out or unlabeled track that has all six features."""
    complete_df = materialize(tracks.select("track_id", "genre", *FEATURES)).filter(
        all_not_null(*FEATURES)
    )
    genre_stats_df = (
        complete_df.filter(is_training_row("genre"))
        .groupBy("genre")
        .agg(*Moments.aggregates(FEATURES))
    )
    genre_moments = {
        row.genre: Moments.from_row(row)
        for row in sorted(collect_bounded(genre_stats_df, MAX_GENRES, "genres"))
    }
    prediction = (
        _predict_genre(genre_moments) if genre_moments else lit(None).cast(TEXT)
    )
    return complete_df.filter(~is_training_row("genre")).select(
        "track_id", "genre", prediction.alias("predicted_genre")
    )


def genre_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute held-out accuracy per genre. The row with a null genre holds the overall accuracy."""
    is_correct = (col("genre") == col("predicted_genre")).cast("double")
    by_genre = (
        predictions.filter(isnotnull("genre"))
        .withColumn("is_right", is_correct)
        .rollup("genre")
    )
    return by_genre.agg(
        count("*").alias("n_held_out"), avg("is_right").alias("accuracy")
    )


def _predict_genre(genre_moments: dict[str, Moments]) -> Column:
    genre_names = pa.array(list(genre_moments))
    counts = np.array([moments.n for moments in genre_moments.values()])
    means = np.array([moments.mean for moments in genre_moments.values()])
    scatter_matrices = np.array(
        [moments.n * moments.covariance for moments in genre_moments.values()]
    )

    pooled_covariance = scatter_matrices.sum(axis=0) / counts.sum()
    pooled_covariance += RIDGE * np.diag(
        np.where(np.diag(pooled_covariance) > 0, np.diag(pooled_covariance), 1)
    )
    covariances = (scatter_matrices + POOLED_TRACKS * pooled_covariance) / (
        counts + POOLED_TRACKS
    )[:, None, None]
    whitening_matrices = np.linalg.inv(np.linalg.cholesky(covariances))
    penalties = np.linalg.slogdet(covariances)[1] - 2 * np.log(counts)

    def classify(features: pa.Array) -> pa.Array:
        points = to_point_matrix(features)
        min_cost = np.full(len(points), np.inf)
        best_genre_idx = np.zeros(len(points), int)
        for genre_idx, (mean, whitening_matrix, penalty) in enumerate(
            zip(means, whitening_matrices, penalties)
        ):
            cost = ((whitening_matrix @ (points - mean).T) ** 2).sum(axis=0) + penalty
            best_genre_idx[cost < min_cost] = genre_idx
            min_cost = np.minimum(min_cost, cost)
        return genre_names.take(best_genre_idx)

    return arrow_udf(classify, TEXT)(array(*FEATURES))
