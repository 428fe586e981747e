"""OLS regression and PCA. Spark aggregates the tracks' moments, leaving at most a 7x7 problem for the driver."""

import numpy as np
from pyspark.sql import DataFrame

from cratehouse.models.moments import Moments, has_full_rank
from cratehouse.runtime import create_local_df
from cratehouse.schemas import DOUBLE, FEATURES, INT, LONG, TEXT, schema

REGRESSION_SCHEMA = schema(
    term=TEXT, coefficient=DOUBLE, std_error=DOUBLE, r_squared=DOUBLE, n=LONG
)
COMPONENTS_SCHEMA = schema(
    component=INT, feature=TEXT, loading=DOUBLE, variance_share=DOUBLE
)


def popularity_regression(tracks: DataFrame) -> DataFrame:
    """Fit an ordinary least-squares regression of popularity on the six features, with classical standard errors.

    The estimates are null if there are too few tracks, popularity is constant, or the fit is rank-deficient.
    """
    terms = ("intercept", *FEATURES)
    moments = Moments.of(tracks, [*FEATURES, "popularity"])
    n = moments.n
    scale = moments.scale[:-1]
    target_std = moments.deviation[-1]
    feature_corr = moments.correlation[:-1, :-1]
    target_corr = moments.correlation[:-1, -1]
    if n <= len(terms) or not target_std or not has_full_rank(feature_corr):
        return create_local_df(
            tracks.sparkSession,
            [(term, None, None, None, n) for term in terms],
            REGRESSION_SCHEMA,
        )

    inverse_corr = np.linalg.inv(feature_corr)
    r_squared = min(target_corr @ inverse_corr @ target_corr, 1.0)
    slopes = inverse_corr @ target_corr * scale * target_std
    coefficients = [moments.mean[-1] - slopes @ moments.mean[:-1], *slopes]

    scaled_means = moments.mean[:-1] * scale
    variance_factors = np.array(
        [
            1 + scaled_means @ inverse_corr @ scaled_means,
            *np.diag(inverse_corr) * scale**2,
        ]
    )
    std_errors = target_std * np.sqrt(
        variance_factors * (1 - r_squared) / (n - len(terms))
    )
    rows = [
        (*estimate, r_squared, n) for estimate in zip(terms, coefficients, std_errors)
    ]
    return create_local_df(tracks.sparkSession, rows, REGRESSION_SCHEMA)


def principal_components(tracks: DataFrame) -> DataFrame:
    """Compute the principal components of the feature correlation matrix, in descending order of variance.

    Each component's largest-magnitude loading is made positive. The result is empty if any feature is constant.
    """
    moments = Moments.of(tracks, FEATURES)
    rows = []
    if moments.deviation.all():
        variances, axes = np.linalg.eigh(moments.correlation)
        for component, (variance, axis) in enumerate(
            zip(variances[::-1], axes.T[::-1]), start=1
        ):
            loadings, variance_ratio = axis * np.sign(axis[np.abs(axis).argmax()]), max(
                variance, 0.0
            ) / len(FEATURES)
            rows += [
                (component, feature, loading, variance_ratio)
                for feature, loading in zip(FEATURES, loadings)
            ]
    return create_local_df(tracks.sparkSession, rows, COMPONENTS_SCHEMA)
