"""Means and covariances, aggregated in one Spark pass. These are the sufficient statistics for the linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, covar_pop

from cratehouse.functions.predicates import all_not_null
from cratehouse.functions.statistics import varies

# An eigenvalue of a correlation matrix below this is rounding noise: the columns are linearly dependent.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of a set of columns. A constant column has covariance exactly 0."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions that :meth:`from_row` expects. Apply them only to rows without nulls."""
        pairs = combinations_with_replacement(columns, 2)
        return [
            count("*").alias("n"),
            array(*[avg(name) for name in columns]).alias("mean"),
            array(*[varies(col(name)) for name in columns]).alias("varies"),
            array(*[covar_pop(left, right) for left, right in pairs]).alias(
                "covariance"
            ),
        ]

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        """Build the moments from a result row of :meth:`aggregates`; all 0 if the input was empty."""
        n_columns = len(row.mean)
        mean = np.zeros(n_columns)
        upper = np.zeros((n_columns, n_columns))
        if row.n:
            mean[:], upper[np.triu_indices(n_columns)] = row.mean, row.covariance
            upper *= np.outer(row.varies, row.varies)
        return cls(row.n, mean, upper + np.triu(upper, 1).T)

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments over the rows where all of ``columns`` are non-null."""
        (row,) = (
            df.filter(all_not_null(*columns)).agg(*cls.aggregates(columns)).collect()
        )
        return cls.from_row(row)

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def scale(self) -> np.ndarray:
        """The inverse standard deviations used to standardize centered columns; 0 for constant columns."""
        return np.divide(
            1, self.deviation, out=np.zeros(len(self.mean)), where=self.deviation > 0
        )

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        return self.covariance * np.outer(self.scale, self.scale)


def has_full_rank(correlation: np.ndarray) -> bool:
    """Return whether a correlation matrix has full rank, meaning no columns are constant or collinear."""
    return bool(
        np.isfinite(correlation).all()
        and np.linalg.eigvalsh(correlation)[0] > RANK_TOLERANCE
    )
