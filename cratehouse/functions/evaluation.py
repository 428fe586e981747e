"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use only as a top-level ``select`` or ``withColumn`` column.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark can't push a filter
    below the generator that produces the column, and this generator yields exactly one row per input row.
    """
    return explode(array(expression))
