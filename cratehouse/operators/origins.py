"""Enrich tracks with artist origins from an artist registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from cratehouse.functions.evaluation import evaluate_once
from cratehouse.functions.names import lead_artist_key, name_key
from cratehouse.functions.predicates import any_not_null
from cratehouse.functions.statistics import percentage
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.runtime import materialize

# Values of the match_method column.
MATCH_BY_ARTIST_KEY = "mb_artist_key"
MATCH_BY_LEAD_KEY = "mb_lead_key"
NO_MATCH = "no_match"

ORIGIN_COLUMNS = ("country", "mb_artist_mbid", "area")


def has_location() -> Column:
    """Check whether an origin has a country or area; a registry id alone doesn't count."""
    return any_not_null("country", "area")


def is_matched() -> Column:
    """Check whether a track was matched to a location by its own artist key."""
    return col("match_method") == MATCH_BY_ARTIST_KEY


def coverage_metrics() -> list[Column]:
    """Return the ``n_matched`` and ``matched_pct`` aggregates for a table with a ``match_method`` column."""
    n_matched = count_if(is_matched())
    return [
        n_matched.alias("n_matched"),
        percentage(n_matched, count("*")).alias("matched_pct"),
    ]


def with_artist_key(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``artist_name`` and add the normalized ``artist_key``."""
    return df.filter(isnotnull("artist_name")).withColumn(
        "artist_key", evaluate_once(name_key(col("artist_name")))
    )


def deduplicate_lookup(lookup: DataFrame, keep_empty_key: bool = True) -> DataFrame:
    """Return one origin per artist key to prevent join fan-out, taking the minimum non-null value of each attribute.

    All names without a Latin letter or digit share the empty key. Disable ``keep_empty_key`` so they don't share an origin.
    """
    keyed = (
        with_artist_key(lookup)
        if keep_empty_key
        else with_artist_key(lookup).filter(col("artist_key") != "")
    )
    return keyed.groupBy("artist_key").agg(
        *[F.min(name).alias(name) for name in ORIGIN_COLUMNS]
    )


def merge_origins(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Keep the newer origin for each artist key, unless only the older one has a location."""
    combined = older.withColumn("is_newer", lit(False)).unionByName(
        newer.withColumn("is_newer", lit(True))
    )
    return first_row_per_key(
        combined, ["artist_key"], [has_location().desc(), desc("is_newer")]
    ).drop("is_newer")


def find_stale_tracks(matched: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the matched tracks whose artist's origin has changed. Origins are compared per artist, not per track."""
    columns = ["artist_key", *ORIGIN_COLUMNS]
    stale_origins = matched.select(columns).distinct().subtract(origins.select(columns))
    changed_keys = materialize(
        origins.join(stale_origins, "artist_key", "left_semi").select("artist_key")
    )
    return lookup_join(
        matched,
        changed_keys,
        ["artist_key"],
        spread_by=["track_id"],
        how="inner",
        scan_twice=True,
    )


def attach_origins(
    tracks: DataFrame, origins: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Left-join the country, registry id and area to each track by artist key, and add the ``match_method``.

    If ``tracks`` isn't materialized, pass its typed source ``listings`` so hot keys can be sampled without a shuffle.
    """
    scan_twice = listings is None
    joined = lookup_join(
        tracks,
        origins,
        ["artist_key"],
        spread_by=["track_id"],
        keys_like=listings,
        scan_twice=scan_twice,
    )
    method = when(has_location(), MATCH_BY_ARTIST_KEY).otherwise(NO_MATCH)
    return joined.select(*tracks.columns, *ORIGIN_COLUMNS, method.alias("match_method"))


def rematch_lead_artists(tracks: DataFrame, origins: DataFrame) -> DataFrame:
    """Match each track to a location by its full artist credit, falling back to the lead artist alone."""
    locations = origins.filter(has_location()).select(
        "artist_key", struct("country", "area").alias("own")
    )
    lead_key = lead_artist_key(col("artist_key")).alias("lead_key")
    track_keys = materialize(tracks.select("track_id", "artist_key", lead_key))
    with_artist_location = lookup_join(
        track_keys, locations, ["artist_key"], spread_by=["track_id"]
    )
    lead_locations = locations.toDF("lead_key", "lead")
    joined = lookup_join(
        with_artist_location,
        lead_locations,
        ["lead_key"],
        spread_by=["track_id"],
        keys_like=track_keys,
    )
    location = coalesce("own", "lead")
    method = (
        when(isnotnull("own"), MATCH_BY_ARTIST_KEY)
        .when(isnotnull("lead"), MATCH_BY_LEAD_KEY)
        .otherwise(NO_MATCH)
    )
    return joined.select(
        "track_id",
        "lead_key",
        location.country.alias("country"),
        location.area.alias("area"),
        method.alias("match_method"),
    )
