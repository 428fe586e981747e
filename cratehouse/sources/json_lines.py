"""Read and write UTF-8 JSON Lines, the storage format for lookup results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratehouse.runtime import create_local_df
from cratehouse.sources import files

log = logging.getLogger(__name__)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields, and overwrite any existing output."""
    files.safe_overwrite_writer(df, path).save(format="json", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines file or directory with an explicit schema."""
    return spark.read.schema(schema).json(path)


def read_optional_json_lines(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_json_lines`, but a missing or empty source gives a warning and a table without rows."""
    if files.exists(spark, path):
        df = read_json_lines(spark, path, schema)
        if not df.isEmpty():
            return df
    log.warning(
        "The optional source %s is missing or empty; going on without it.", path
    )
    return create_local_df(spark, [], schema)
