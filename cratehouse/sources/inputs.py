"""Readers for the raw input tables at ``<folder>/<name>.parquet``, each a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse import schemas
from cratehouse.runtime import create_local_df
from cratehouse.sources import files

INPUT_SCHEMAS = {
    "raw_tracks": schemas.RAW_TRACKS_SCHEMA,
    "csv_deliveries": schemas.CSV_DELIVERIES_SCHEMA,
    "artist_lookup": schemas.ARTIST_LOOKUP_SCHEMA,
    "second_catalog": schemas.SECOND_CATALOG_SCHEMA,
    "match_reviews": schemas.MATCH_REVIEWS_SCHEMA,
    "popularity_polls": schemas.POPULARITY_POLLS_SCHEMA,
    "listener_counts": schemas.LISTENER_COUNTS_SCHEMA,
    **{
        log: schemas.request_log_schema(key)
        for log, key in schemas.REQUEST_KEYS.items()
    },
}


def input_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(folder, name))


def read_optional_input(
    spark: SparkSession, folder: str | None, name: str
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing or no folder is given."""
    if folder and files.exists(spark, input_path(folder, name)):
        return read_input(spark, folder, name)
    return create_local_df(spark, [], INPUT_SCHEMAS[name])


def read_input_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream.

    By default the backlog is one micro-batch, which is cheapest to merge; ``files_per_batch`` limits the batch size.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file through a glob, so wrap the name in braces.
    return reader.parquet(input_path(folder, "{" + name + "}"))
