"""SparkSession setup and helpers for running Spark actions."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratehouse.sources import files

Result = TypeVar("Result")

# The jobs build wide plans and run many short queries. These settings avoid capturing a stack trace for every column
# expression, and let Spark reuse generated code instead of recompiling it.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Scratch folders created in the innermost active scratch_scope.
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for standalone job runs. The library also works with any other session."""
    builder = SparkSession.builder.appName("cratehouse").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that every executor can reach.

    It lasts until the end of the enclosing :func:`scratch_scope`, or else of the application. Only a local session may
    leave the setting out; it then gets a temporary folder on its own machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratehouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = files.make_temporary_folder(spark, checkpoint_dir)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block, even if it raises."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer an accurate table size.
    """
    return _read_materialized(create_scratch_folder(rows.sparkSession), rows)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` as in :func:`materialize`, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _read_materialized(folder, job())


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame expected to be small, such as one row per genre; raise if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(
            f"There are more than {max_rows} {description}; check that the column holds what its name says."
        )
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _read_materialized(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
