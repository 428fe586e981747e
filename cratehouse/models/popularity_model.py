"""Predict track popularity from audio features, duration, year, genre and artist.

The model is a linear regression plus per-genre and per-artist offsets, each fitted to the residuals of the preceding
terms. Offsets are joined as DataFrames, so there is no limit on the number of artists.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, when

from cratehouse.models.holdout import is_training_row
from cratehouse.models.moments import Moments
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import materialize, materialize_with_metrics
from cratehouse.schemas import POPULARITY_RANGE, UNIT_FEATURES

# Clamp predictors to plausible ranges so that outliers, such as year 0 or a day-long track, can't distort the fit.
PREDICTOR_RANGES = {
    **dict.fromkeys(UNIT_FEATURES, (0, 1)),
    "loudness": (-60, 5),
    "tempo": (0, 250),
    "duration_ms": (0, 900_000),
    "year": (1900, 2100),
}

# Each offset is shrunk towards zero as if its genre or artist had this many extra tracks with a zero residual.
SMOOTHING_WEIGHTS = {"genre": 10, "artist_key": 3}
RIDGE_PENALTY = 1e-6


def predict_popularity(tracks: DataFrame) -> DataFrame:
    """Return the ``predicted`` popularity and the genre-mean ``baseline`` for each holdout or unrated track."""
    is_training = is_training_row("popularity")
    clamped_cols = [
        _clamp(col(name), *bounds).alias(name)
        for name, bounds in PREDICTOR_RANGES.items()
    ]
    df, means = materialize_with_metrics(
        tracks.select(
            "track_id",
            "popularity",
            *SMOOTHING_WEIGHTS,
            *clamped_cols,
            is_training.alias("training"),
        ),
        *[
            avg(when(col("training"), col(name))).alias(name)
            for name in (*PREDICTOR_RANGES, "popularity")
        ],
    )
    df = df.fillna({name: means[name] or 0.0 for name in PREDICTOR_RANGES})
    df = df.withColumn("target", _clamp(col("popularity"), *POPULARITY_RANGE))
    df = df.withColumn("predicted", _fit_linear_model(df.filter("training")))

    for key, smoothing_weight in SMOOTHING_WEIGHTS.items():
        offset = F.sum(col("target") - col("predicted")) / (
            count("*") + smoothing_weight
        )
        groups = df.filter("training").groupBy(key)
        offsets = materialize(
            groups.agg(offset.alias("offset"), avg("popularity").alias(f"{key}_mean"))
        )
        df = lookup_join(df, offsets, [key], spread_by=["track_id"])
        df = df.withColumn(
            "predicted", col("predicted") + coalesce("offset", lit(0))
        ).drop("offset")

    return df.filter(~col("training")).select(
        "track_id",
        "popularity",
        _clamp(col("predicted"), *POPULARITY_RANGE).alias("predicted"),
        coalesce("genre_mean", lit(means["popularity"])).alias("baseline"),
    )


def compute_holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout root mean squared error (RMSE) of the model and of the baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("popularity")) ** 2))

    return predictions.agg(
        count("popularity").alias("n_held_out"),
        rmse("predicted").alias("rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )


def _fit_linear_model(training_data: DataFrame) -> Column:
    moments = Moments.of(training_data, [*PREDICTOR_RANGES, "target"])
    regularized_corr = moments.correlation[:-1, :-1] + RIDGE_PENALTY * np.eye(
        len(PREDICTOR_RANGES)
    )
    standardized_weights = np.linalg.solve(
        regularized_corr, moments.correlation[:-1, -1]
    )
    weights = standardized_weights * moments.scale[:-1] * moments.deviation[-1]
    intercept = float(moments.mean[-1] - weights @ moments.mean[:-1])
    return sum(
        (
            col(name) * weight
            for name, weight in zip(PREDICTOR_RANGES, weights.tolist())
        ),
        lit(intercept),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return (
        when(value < low, low).when(value > high, high).otherwise(value).cast("double")
    )
