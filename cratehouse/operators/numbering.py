"""Compute globally ordered row numbers and running totals without moving all rows to a single partition.

Rows are range-partitioned by the sort order. Each partition is numbered independently, then offset by the total size
of the preceding partitions. Spark picks range boundaries from a random sample, so the partitions are materialized before
they are measured; this stops a retried task from moving a row to another one. Only one row per partition is collected.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cratehouse.operators.ranking import Columns
from cratehouse.runtime import materialize_with_metrics

# monotonically_increasing_id stores the zero-based row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, order_by: Columns, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at ``after + 1``."""
    index = monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    partitioned, offset = _materialize_with_offsets(
        df.orderBy(*order_by).withColumn("_index", index), count("*")
    )
    return partitioned.select(
        (offset + col("_index") + (after + 1)).alias(output_col), *df.columns
    )


def add_running_total(
    df: DataFrame, order_by: Columns, weight_col: str, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the integer ``weight_col``; ``order_by`` must uniquely identify each row."""
    partitioned, offset = _materialize_with_offsets(
        df.repartitionByRange(*order_by), F.sum(weight_col)
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *df.columns, (offset + F.sum(weight_col).over(window)).alias(output_col)
    )


def _materialize_with_offsets(
    partitioned: DataFrame, size_agg: Column
) -> tuple[DataFrame, Column]:
    """Return the materialized rows with a ``_range`` partition id, and a column summing ``size_agg`` over earlier ones."""
    with_partition_id = partitioned.withColumn("_range", spark_partition_id())
    materialized, metrics = materialize_with_metrics(
        with_partition_id, F.max("_range").alias("last")
    )
    max_partition_id = metrics["last"] or 0
    sizes = (
        dict(materialized.groupBy("_range").agg(size_agg).collect())
        if max_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (sizes.get(partition_id, 0) for partition_id in range(max_partition_id)),
            initial=0,
        )
    )
    # Pass the offsets as JSON so a list of any length reaches the JVM in one call, where it is constant-folded.
    return materialized, get(
        from_json(lit(json.dumps(offsets)), "array<long>"), "_range"
    )
