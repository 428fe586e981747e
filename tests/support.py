"""Helpers for building small test DataFrames and comparing results with reference SQL."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratehouse import schemas
from cratehouse.runtime import create_local_df
from cratehouse.sources.inputs import INPUT_SCHEMAS, input_path

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

# Force large-data query plans on small tables by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from the given rows, filling omitted columns with null."""
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def raw_tracks(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a raw tracks DataFrame; `row_idx` defaults to the row's position."""
    return make_df(
        spark,
        schemas.RAW_TRACKS_SCHEMA,
        *[{"row_idx": index, **row} for index, row in enumerate(rows)],
    )


def tracks(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a matched tracks DataFrame; `track_id` defaults to a sequential ID."""
    rows_with_ids = [
        {"track_id": f"t{index:05d}", **row} for index, row in enumerate(rows)
    ]
    return make_df(spark, schemas.MATCHED_TRACKS_SCHEMA, *rows_with_ids)


def write_inputs(input_dir: Path, tables: dict[str, list[dict]], part: int = 0) -> str:
    """Add one Parquet file to each named input table, atomically so a running stream never reads a partial file."""
    for name, rows in tables.items():
        table_dir = Path(input_path(str(input_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])),
            table_dir / "_landing",
        )
        (table_dir / "_landing").rename(table_dir / f"{part}.parquet")
    return str(input_dir)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each file under a directory, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), f"{actual_row} instead of {expected_row}"
            else:
                assert (
                    actual_value == expected_value
                ), f"{actual_row} instead of {expected_row}"


def run_sql(sql: str, input_dir: str):
    """Return a DuckDB relation for the query, registering the tables it references in `input_dir` as views."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.sql(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, input_dir)
    columns = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in actual_df.dtypes
    ]
    assert columns == list(
        zip(expected.columns, map(str, expected.types))
    ), f"{columns} instead of {expected.types}"
    assert_same_rows(actual_df.collect(), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    spark.range(1).collect()
    baseline_id = list_executions()[-1].executionId()
    plans = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    retained = list_executions()
    assert (
        retained[0].executionId() <= baseline_id
    ), "the session has forgotten some of the queries"
    plans += [
        execution.physicalPlanDescription()
        for execution in retained
        if execution.executionId() > baseline_id
    ]


def stop(*_) -> None:
    """Simulate a job interruption when patched in for one of its steps."""
    raise InterruptedError


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the Spark metrics of every stage run in the block."""
    context, stages = spark._jsc.sc(), []

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    baseline_id = run_marker_stage()
    yield stages
    stages += [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(baseline_id + 1, run_marker_stage())
    ]
