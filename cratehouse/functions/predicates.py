"""Predicates over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Empty strings pass, and so does NaN, unlike with ``dropna``."""
    return all_of(isnotnull(name) for name in columns)


def any_not_null(*columns: str) -> Column:
    """Check that at least one column is non-null."""
    return any_of(isnotnull(name) for name in columns)
