"""Aggregate expressions that return null for undefined statistics, instead of an error or floating-point noise."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator * 100.0, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def means(columns: Iterable[str]) -> list[Column]:
    """Return the mean of each column, aliased to the column's name."""
    return [avg(name).alias(name) for name in columns]


def varies(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Avoids variance, which can be just above 0 for a constant."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson correlation over non-null pairs; null if either column is constant, where ``corr`` raises."""
    x, y = _mask_incomplete_pairs(x, y)
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def slope(x: Column, y: Column) -> Column:
    """Compute the least-squares slope of ``y`` on ``x`` over non-null pairs; null if either column is constant."""
    x, y = _mask_incomplete_pairs(x, y)
    return when(varies(x) & varies(y), try_divide(covar_pop(x, y), var_pop(x)))


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x), when(x.isNotNull(), y)
