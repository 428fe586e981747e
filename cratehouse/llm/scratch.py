"""Materialize intermediate tables for the corpus jobs, which shuffle several times their input size in a single run."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cratehouse.runtime import materialize, materialize_with_metrics, materialize_result

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder, and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` like :func:`store`, and delete the intermediate tables it created."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_result(spark, job)


def materialize_with_sum(
    df: DataFrame, sum_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` like :func:`store`, and sum ``sum_expr`` in the same pass. Counts rows if it is omitted."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        materialized, metrics = materialize_with_metrics(
            df, F.sum(lit(1) if sum_expr is None else sum_expr).alias("total")
        )
    return materialized, metrics["total"] or 0


def compute_num_partitions(
    spark: SparkSession, total_work: int, work_per_task: int
) -> int:
    """Return a partition count that keeps each task within ``work_per_task`` and uses every core.

    Spark sizes tasks by input bytes, which is a poor estimate for a step that multiplies its rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-total_work // work_per_task))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. By default, Spark keeps the files until their plan is garbage collected."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
