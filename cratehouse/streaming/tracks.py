"""Streaming jobs over raw catalogue records that keep the best listing for each track.

The stored table of best listings is the only state. Each batch upserts only new tracks and better listings.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from cratehouse.analytics.dashboard import TREND_FEATURES
from cratehouse.functions.predicates import any_of
from cratehouse.functions.statistics import total
from cratehouse.operators.cleaning import deduplicate_listings, cast_to_silver_schema
from cratehouse.operators.merges import detect_changes, is_better_listing
from cratehouse.operators.origins import attach_origins
from cratehouse.operators.reshaping import union_all
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.runtime import materialize
from cratehouse.schemas import DOUBLE, INT, LONG, MATCHED_TRACKS_SCHEMA, TEXT, schema
from cratehouse.streaming.jobs import (
    StreamJob,
    add_to_totals,
    foreach_batch_writer,
    start,
)

LIVE_TRACKS_SCHEMA = schema(MATCHED_TRACKS_SCHEMA, row_idx=LONG)
TREND_TRACKS_SCHEMA = schema(
    track_id=TEXT,
    row_idx=LONG,
    popularity=INT,
    year=INT,
    **dict.fromkeys(TREND_FEATURES, DOUBLE),
)
YEAR_TOTALS_SCHEMA = schema(
    year=INT,
    n=LONG,
    **{f"sum_{name}": DOUBLE for name in TREND_FEATURES},
    **{f"n_{name}": LONG for name in TREND_FEATURES},
)

# Retracting a larger value from a floating-point sum would leave a noticeable rounding error.
MAX_RETRACTION = 1e4


def maintain_matched_tracks(
    house: Lakehouse,
    records: DataFrame,
    origins: DataFrame,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each track's best listing so far into the matched layer, using a startup snapshot of ``origins``.

    The next warehouse load picks up these rows. Ties prefer a row written by a batch job, then the lower ``row_idx``.
    """
    tracks_table = replace(house.tracks_matched, schema=LIVE_TRACKS_SCHEMA)
    origins = materialize(origins)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = tracks_table.read_keys_of(_distinct_track_ids(batch_df)).select(
            "track_id", "popularity", "row_idx"
        )
        matched_df = attach_origins(
            _deduplicate_tracks(batch_df),
            origins,
            listings=cast_to_silver_schema(batch_df),
        )
        tracks_table.upsert(
            detect_changes(stored_df, matched_df, "track_id", is_better_listing).drop(
                "previous"
            ),
            batch_id,
        )

    query = start(
        house, "live_tracks", foreach_batch_writer(records, merge_batch), interval
    )
    return StreamJob([query], lambda: tracks_table.read_or_empty().drop("row_idx"))


def maintain_yearly_trend(
    house: Lakehouse, records: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain yearly track counts and feature means by adding upserted rows and retracting the rows they replace."""
    tracks_table = house.keyed_table(
        "silver/trend_tracks", TREND_TRACKS_SCHEMA, "track_id"
    )
    totals_table = house.keyed_table("gold/yearly_totals", YEAR_TOTALS_SCHEMA, "year")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = _deduplicate_tracks(batch_df).select(*TREND_TRACKS_SCHEMA.names)
        stored_df = tracks_table.read_keys_of(_distinct_track_ids(batch_df))
        # The change set stores each replaced row, so a replayed batch computes the same retractions.
        changes_df = tracks_table.upsert(
            detect_changes(stored_df, incoming_df, "track_id", is_better_listing),
            batch_id,
        )
        replaced_df = changes_df.select("previous.*")
        if replaced_df.filter(
            any_of(F.abs(name) > MAX_RETRACTION for name in TREND_FEATURES)
        ).isEmpty():
            add_to_totals(
                totals_table,
                _aggregate_year_totals(changes_df).union(
                    _aggregate_year_totals(replaced_df, sign=-1)
                ),
                batch_id,
            )
        else:
            recomputed_totals = _aggregate_year_totals(tracks_table.read())
            empty_years = (
                totals_table.read_or_empty()
                .select("year")
                .join(recomputed_totals, "year", "left_anti")
            )
            totals_table.upsert(
                union_all([recomputed_totals, empty_years]).fillna(0), batch_id
            )

    def read_trend() -> DataFrame:
        means = [
            try_divide(f"sum_{name}", f"n_{name}").alias(name)
            for name in TREND_FEATURES
        ]
        return (
            totals_table.read_or_empty()
            .filter(col("n") > 0)
            .select("year", "n", *means)
        )

    return StreamJob(
        [
            start(
                house,
                "yearly_trend",
                foreach_batch_writer(records, merge_batch),
                interval,
            )
        ],
        read_trend,
    )


def _distinct_track_ids(batch_df: DataFrame) -> DataFrame:
    return batch_df.select("track_id").distinct()


def _deduplicate_tracks(batch_df: DataFrame) -> DataFrame:
    return cast_to_silver_schema(deduplicate_listings(batch_df), keep=["row_idx"])


def _aggregate_year_totals(tracks: DataFrame, sign: int = 1) -> DataFrame:
    by_year = tracks.filter(isnotnull("year")).groupBy("year")
    return by_year.agg(
        (sign * count("*")).alias("n"),
        *[(sign * total(name)).alias(f"sum_{name}") for name in TREND_FEATURES],
        *[(sign * count(name)).alias(f"n_{name}") for name in TREND_FEATURES],
    )
