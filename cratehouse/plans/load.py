"""The load stage: build and validate the star schema from the stored matched layer."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from cratehouse.operators import quality, star
from cratehouse.operators.joins import fits_broadcast
from cratehouse.operators.origins import is_matched
from cratehouse.operators.reshaping import union_all
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.reports import write_report
from cratehouse.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    scratch_scope,
)


def load(house: Lakehouse, run_date: date | None = None) -> DataFrame:
    """Run the stage and return its validation metrics. Raises ``MissingTableError`` if the matched layer is missing."""
    house.require_settled("transform")
    matched = house.tracks_matched.read()
    with house.running("load"):
        build_warehouse(house, matched, run_date)
        return validate_warehouse(house, run_date)


def build_warehouse(
    house: Lakehouse, matched: DataFrame, run_date: date | None = None
) -> dict[str, int]:
    """Create or overwrite the six gold tables and return their row counts.

    ``matched`` should be read from a stored table, as each gold table rescans it and relies on column pruning.
    """
    row_counts = {}

    def overwrite_table(name: str, df: DataFrame) -> None:
        row_counts[name] = house.gold[name].replace(df)["n_rows"]

    _write_gold_tables(
        house,
        matched,
        star.build_popularity_fact(matched, run_date),
        _materialize_members,
        star.number_members,
        overwrite_table,
    )
    return row_counts


def extend_warehouse(
    house: Lakehouse,
    matched: DataFrame,
    run_date: date | None = None,
    snapshot_tracks: DataFrame | None = None,
) -> DataFrame:
    """Upsert new and changed matched tracks into the existing warehouse and return the validation metrics.

    Existing dimension rows keep their surrogate keys, and existing artists take the origin of their tracks. Dimensions
    are written before the facts that reference them, so an interrupted merge leaves no orphan keys and is safe to
    retry. A new popularity snapshot is started for ``snapshot_tracks``, which defaults to all of ``matched``.
    """

    def assign_incremental_keys(
        members: DataFrame, dimension: star.Dimension
    ) -> DataFrame:
        existing = house.gold[dimension.table].read()
        new = star.assign_new_surrogate_keys(members, dimension, existing)
        return (
            new.unionByName(star.get_existing_artists(members, existing))
            if dimension == star.ARTIST_DIMENSION
            else new
        )

    house.require_settled("load")
    popularity_fact = star.build_popularity_fact(
        matched if snapshot_tracks is None else snapshot_tracks, run_date
    )
    # Don't coalesce the members: a single partition would run the join with the full existing dimension in one task.
    _write_gold_tables(
        house,
        matched,
        popularity_fact,
        materialize,
        assign_incremental_keys,
        lambda name, df: house.gold[name].upsert(df),
    )
    return validate_warehouse(house, run_date)


def _write_gold_tables(
    house: Lakehouse,
    matched: DataFrame,
    popularity_fact: DataFrame,
    materialize_members: Callable[[DataFrame], DataFrame],
    assign_keys: Callable[[DataFrame, star.Dimension], DataFrame],
    write_table: Callable[[str, DataFrame], object],
) -> None:
    """Write the dimensions before the fact table that references them, running independent writes concurrently."""

    def write_and_read(name: str, df: DataFrame) -> DataFrame:
        write_table(name, df)
        return house.gold[name].read()

    def write_dimension(dimension: star.Dimension, members: DataFrame) -> DataFrame:
        return write_and_read(dimension.table, assign_keys(members, dimension))

    def write_artists_and_regions() -> DataFrame:
        members = materialize_members(star.get_artist_members(matched))
        artists, dim_region = run_concurrently(
            house.spark,
            lambda: assign_keys(members, star.ARTIST_DIMENSION),
            lambda: write_dimension(
                star.REGION_DIMENSION, star.get_region_members(members)
            ),
        )
        return write_and_read(
            star.ARTIST_DIMENSION.table, star.attach_region_keys(artists, dim_region)
        )

    def write_genres_and_years() -> list[DataFrame]:
        genre_years = materialize_members(
            matched.select("genre", "year", "decade").distinct()
        )
        return run_concurrently(
            house.spark,
            lambda: write_dimension(
                star.GENRE_DIMENSION, star.get_genre_members(genre_years)
            ),
            lambda: write_dimension(
                star.TIME_DIMENSION, star.get_time_members(genre_years)
            ),
        )

    def write_dimensions_and_track_fact() -> None:
        dim_artist, (dim_genre, dim_time) = run_concurrently(
            house.spark, write_artists_and_regions, write_genres_and_years
        )
        write_table(
            "fact_track", star.track_fact(matched, dim_artist, dim_genre, dim_time)
        )

    with scratch_scope(house.spark):
        run_concurrently(
            house.spark,
            write_dimensions_and_track_fact,
            lambda: write_table("fact_track_popularity", popularity_fact),
        )


def _materialize_members(members: DataFrame) -> DataFrame:
    """Materialize dimension members.

    If they are small enough to broadcast, coalesce to one partition so sorting and key assignment avoid a shuffle.
    """
    materialized = materialize(members)
    return materialized.coalesce(1) if fits_broadcast(materialized) else materialized


def validate_warehouse(house: Lakehouse, run_date: date | None = None) -> DataFrame:
    """Validate the stored gold tables, write the dated report and return the metrics as a single row.

    Duplicate or orphan keys raise ``QualityGateError``. The report is written first so that it records the failures.
    """
    metrics_df = quality.compute_load_metrics(house.unvalidated_star())
    (metrics,) = metrics_df.collect()
    failures = ", ".join(quality.describe_load_failures(metrics))
    status = f"Failed: {failures}" if failures else "Passed"
    write_report(house, "load_validation", run_date, metrics, {"Status": [status]})
    if failures:
        raise quality.QualityGateError(f"The warehouse has {failures}.")
    return create_local_df(house.spark, [metrics], metrics_df.schema)


def warehouse_summary(house: Lakehouse) -> DataFrame:
    """Return each gold table's row count and, for artists and tracks, the number of rows with an origin."""
    origin_counts = {
        "dim_artist": count("region_sk"),
        "fact_track": count_if(is_matched()),
    }
    return union_all(
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            origin_counts.get(name, lit(None).cast("long")).alias("n_with_origin"),
        )
        for name, table in house.gold.items()
    )
