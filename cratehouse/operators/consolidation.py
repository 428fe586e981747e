"""Consolidate the catalog and all external sources into one record per track."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, trim, when

from cratehouse.functions.numbers import is_finite
from cratehouse.operators.merges import with_latest_poll
from cratehouse.operators.popularity import (
    attach_audience,
    get_latest_isrcs,
    latest_polls,
)
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.operators.responses import (
    attach_feature_records,
    extract_feature_columns,
    parse_resolved_items,
)
from cratehouse.schemas import FEATURES, VALID_RANGES


def consolidate_tracks(
    tracks: DataFrame,
    resolutions: DataFrame,
    details: DataFrame,
    polls: DataFrame,
    readings: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return each track with its ISRC, trimmed title, valid features, current popularity and audience metrics.

    Missing or out-of-range features are backfilled from the track's latest API record, if it has a valid value.
    Every source is first deduplicated to one row per track, so the joins can't add, drop or duplicate tracks.
    """
    records = attach_feature_records(parse_resolved_items(resolutions), details)
    features = records.select(
        "track_id",
        "request_id",
        "item_position",
        struct(*extract_feature_columns()).alias("live"),
    )
    latest_features = first_row_per_key(
        features, ["track_id"], [desc("request_id"), desc("item_position")]
    )
    with_audience = attach_audience(tracks, readings)
    enriched = with_audience.join(latest_features, "track_id", "left").join(
        get_latest_isrcs(polls), "track_id", "left"
    )
    snapshot = enriched.withColumnRenamed("track_id", "track_sk").withColumn(
        "snapshot_date", lit(run_date)
    )

    catalog_values = {name: _null_if_invalid(name, col(name)) for name in FEATURES}
    backfills = {
        name: when(
            catalog_values[name].isNull(), _null_if_invalid(name, col("live")[name])
        )
        for name in FEATURES
    }
    return with_latest_poll(snapshot, latest_polls(polls)).select(
        "track_sk",
        "isrc",
        trim("track_name").alias("title"),
        *[
            coalesce(catalog_values[name], backfills[name]).alias(name)
            for name in FEATURES
        ],
        sum(value.isNotNull().cast("int") for value in backfills.values()).alias(
            "n_repaired"
        ),
        coalesce(
            "poll.popularity", _null_if_invalid("popularity", col("popularity"))
        ).alias("spotify_popularity"),
        coalesce("poll.day", "snapshot_date").alias("snapshot_date"),
        col("listeners").alias("lastfm_listeners"),
        col("playcount").alias("lastfm_playcount"),
    )


def _null_if_invalid(name: str, value: Column) -> Column:
    return when(
        (
            value.between(*VALID_RANGES[name])
            if name in VALID_RANGES
            else is_finite(value)
        ),
        value,
    )
