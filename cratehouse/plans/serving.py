"""The serving layer: ad hoc SQL over the gold tables, and summary tables for analysts."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from cratehouse.analytics.dashboard import summary_cube
from cratehouse.operators.consolidation import consolidate_tracks
from cratehouse.operators.popularity import attach_audience, build_popularity_history
from cratehouse.operators.star import build_popularity_fact
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.sources.inputs import read_optional_input

EXTERNAL_SOURCES = (
    "track_resolutions",
    "feature_responses",
    "popularity_polls",
    "listener_counts",
)


class InvalidQueryError(ValueError):
    """Raised when SQL text is not a single read-only query."""


def run_sql(
    house: Lakehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a single Spark SQL query against the six gold tables, with optional ``:name`` parameters.

    The tables are registered as temporary views in the session. Spark's own parser validates the query, so statements
    that write data or change settings are rejected before execution. This prevents accidents but is not a sandbox.
    """
    try:
        house.spark._jsparkSession.sessionState().sqlParser().parseQuery(
            query.strip().rstrip(";")
        )
    except ParseException as error:
        raise InvalidQueryError(
            f"Only a single read-only query is accepted. {error}"
        ) from None
    for name, table in house.star()._asdict().items():
        table.createOrReplaceTempView(name)
    return house.spark.sql(query, dict(parameters or {}))


def store_summary_cube(house: Lakehouse, matched: DataFrame) -> None:
    """Overwrite the summary cube of counts and means by genre, year and country."""
    house.summary_cube.replace(summary_cube(matched))


def store_popularity_history(house: Lakehouse, polls: DataFrame) -> None:
    """Overwrite the popularity history, which has one row per track and period of unchanged popularity."""
    house.popularity_history.replace(build_popularity_history(polls))


def store_popularity_fact(
    house: Lakehouse,
    tracks: DataFrame,
    run_date: date | None = None,
    listener_counts: DataFrame | None = None,
) -> None:
    """Overwrite the popularity fact with a new snapshot, filling audience columns from ``listener_counts`` if given."""
    with_audience = (
        tracks if listener_counts is None else attach_audience(tracks, listener_counts)
    )
    house.gold["fact_track_popularity"].replace(
        build_popularity_fact(with_audience, run_date)
    )


def store_consolidated_tracks(
    house: Lakehouse,
    tracks: DataFrame,
    data_dir: str,
    run_date: date | None = None,
    exclude: Collection[str] = (),
) -> None:
    """Overwrite the consolidated tracks, treating missing or excluded external sources as empty."""
    sources = [
        read_optional_input(house.spark, None if name in exclude else data_dir, name)
        for name in EXTERNAL_SOURCES
    ]
    house.consolidated_tracks.replace(
        consolidate_tracks(tracks, *sources, run_date or date.today())
    )
