"""Deduplicate raw catalog records and cast their string fields, producing one typed row per track id."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnotnull

from cratehouse.functions.names import name_key
from cratehouse.functions.numbers import decade_of, parse_integer, parse_number
from cratehouse.operators.key_filters import split_duplicate_candidates
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.schemas import FEATURES


def parse_integer_field(name: str) -> Column:
    """Parse a raw string column as an integer, keeping its name."""
    return parse_integer(col(name)).alias(name)


def with_decade(records: DataFrame) -> DataFrame:
    """Add a ``decade`` column to raw records; it is null if the year is missing or non-numeric."""
    return records.withColumn("decade", decade_of(parse_integer(col("year"))))


def cast_to_silver_schema(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast records to the silver schema and append the ``keep`` columns.

    Unparseable numbers become null. Out-of-range numbers are preserved for the quality checks to report.
    """
    return records.select(*_silver_columns(), *keep)


@cache
def _silver_columns() -> tuple[Column | str, ...]:
    """Build the silver column expressions, cached per process because each one takes many JVM calls."""
    return (
        "track_id",
        "track_name",
        "artist_name",
        name_key(col("artist_name")).alias("artist_key"),
        parse_integer_field("popularity"),
        parse_integer_field("year"),
        decade_of(parse_integer(col("year"))).alias("decade"),
        "genre",
        *[parse_number(col(feature)).alias(feature) for feature in FEATURES],
        parse_integer_field("duration_ms"),
    )


def deduplicate_listings(records: DataFrame, tie_break: str = "row_idx") -> DataFrame:
    """Keep the most popular raw record per non-null track id; nulls rank last and ties go to the lowest ``tie_break``."""
    scored = records.filter(isnotnull("track_id")).withColumn(
        "_popularity", parse_integer(col("popularity"))
    )
    return first_row_per_key(
        scored, ["track_id"], [desc_nulls_last("_popularity"), tie_break]
    ).drop("_popularity")


def clean_tracks(records: DataFrame, tie_break: str = "row_idx") -> DataFrame:
    """Build the silver tracks by deduplicating in a single shuffle, then casting only the retained records."""
    return cast_to_silver_schema(deduplicate_listings(records, tie_break))


def clean_stored_tracks(records: DataFrame, tie_break: str = "row_idx") -> DataFrame:
    """Clean materialized records like :func:`clean_tracks`, scanning three times to shuffle only possible duplicates.

    The extra scans pay off when all columns are needed, since most tracks have only one listing.
    """
    duplicate_candidates, unique_records = split_duplicate_candidates(
        records.filter(isnotnull("track_id")), ["track_id"]
    )
    return clean_tracks(duplicate_candidates, tie_break).unionByName(
        cast_to_silver_schema(unique_records)
    )
