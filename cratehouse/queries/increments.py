"""Incremental load queries that write a table, merge new data into it and return the result."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators import audits, merges
from cratehouse.operators.deliveries import parse_records
from cratehouse.operators.origins import attach_origins
from cratehouse.operators.reshaping import upsert_rows
from cratehouse.operators.responses import artist_origins
from cratehouse.plans import increments
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.load import extend_warehouse
from cratehouse.plans.transform import store_tracks
from cratehouse.queries.extraction import ARTIST_ORIGINS_SQL, DELIVERED_RECORDS_SQL
from cratehouse.queries.layers import (
    NAME_KEY_SQL,
    RUN_DATE,
    TYPED_COLUMNS_SQL,
    WITH_MATCHED_SQL,
    origins_in,
    tracks_in,
    build_scratch_warehouse,
)
from cratehouse.runtime import materialize
from cratehouse.sources.inputs import read_input

# Maps each dimension referenced by the fact table to its natural key column in silver.
_MEMBER_COLUMNS = {"artist": "artist_key", "genre": "genre", "time": "year"}

# Adds the merged CTE: the tracks that a full rebuild including the deliveries would produce.
WITH_MERGED_SQL = f"""{WITH_MATCHED_SQL},
contenders AS (
    SELECT *, NULL::BIGINT AS record_id FROM tracks
    UNION ALL
    SELECT {TYPED_COLUMNS_SQL}, record_id FROM ({DELIVERED_RECORDS_SQL}) WHERE track_id IS NOT NULL
), merged AS (
    SELECT DISTINCT ON (track_id) * EXCLUDE (record_id), CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN track_id IN (SELECT track_id FROM tracks) THEN 'updated'
        ELSE 'inserted' END AS change
    FROM contenders ORDER BY track_id, popularity DESC NULLS LAST, record_id NULLS FIRST
)"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into silver and return all tracks, labelled as inserted, updated or kept."""
    lakehouse = Lakehouse.scratch(spark)
    store_tracks(lakehouse, read_input(spark, data_dir, "raw_tracks"))
    changes_df = increments.merge_deliveries(
        lakehouse, read_input(spark, data_dir, "csv_deliveries")
    )
    return merges.label_changes(lakehouse.tracks.read(), changes_df, "track_id")


MERGED_TRACKS_SQL = f"{WITH_MERGED_SQL} SELECT * FROM merged"


def warehouse_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into the warehouse incrementally and return keys and popularity from both fact tables."""
    lakehouse = build_scratch_warehouse(spark, data_dir)
    delivered_df = parse_records(read_input(spark, data_dir, "csv_deliveries"))
    changes_df = increments.get_delivery_changes(lakehouse.tracks_matched, delivered_df)
    extend_warehouse(
        lakehouse,
        materialize(attach_origins(changes_df, origins_in(spark, data_dir))),
        RUN_DATE,
    )
    facts_df = (
        lakehouse.gold["fact_track"]
        .read()
        .join(lakehouse.gold["fact_track_popularity"].read(), "track_sk")
    )
    return facts_df.select(
        "track_sk",
        "artist_sk",
        "genre_sk",
        "time_sk",
        "spotify_popularity",
        "match_method",
    )


_EXTENDED_KEYS_SQL = "".join(f"""
LEFT JOIN (
    SELECT {column}, row_number() OVER (ORDER BY min(is_new), {column}) AS {name}_sk
    FROM (SELECT {column}, false AS is_new FROM tracks UNION SELECT {column}, true FROM merged)
    WHERE {column} IS NOT NULL GROUP BY {column}
) USING ({column})""" for name, column in _MEMBER_COLUMNS.items())

EXTENDED_FACTS_SQL = f"""{WITH_MERGED_SQL}
SELECT track_id AS track_sk, artist_sk, genre_sk, time_sk, popularity AS spotify_popularity,
    if(coalesce(country, area) IS NULL, 'no_match', 'mb_artist_key') AS match_method
FROM merged LEFT JOIN origins USING (artist_key) {_EXTENDED_KEYS_SQL}"""


def stale_dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign keys that would break if the track fact were rebuilt without refreshing its dimensions.

    The simulated full refresh includes the deliveries.
    """
    old_df = materialize(
        tracks_in(spark, data_dir).select(
            "track_id", "popularity", "artist_key", "genre", "year"
        )
    )
    delivered_df = merges.get_delivered_tracks(
        parse_records(read_input(spark, data_dir, "csv_deliveries"))
    )
    changes_df = merges.detect_changes(
        old_df, delivered_df, "track_id", merges.is_more_popular
    )
    merged_df = upsert_rows(
        old_df, materialize(changes_df.select(*old_df.columns)), ["track_id"]
    )
    return audits.audit_stale_dimensions(old_df, merged_df)


STALE_KEYS_SQL = WITH_MERGED_SQL + " UNION ALL ".join(f"""
SELECT '{name}' AS dimension, count(*) FILTER (meant IS NULL) AS n_null,
    count(meant) FILTER (found IS NULL) AS n_orphans, count(*) FILTER (found <> meant) AS n_mispointed,
    count(*) FILTER (found = meant) AS n_sound
FROM (SELECT {column} AS meant, dense_rank() OVER (ORDER BY {column} NULLS LAST) AS sk FROM merged)
LEFT JOIN (SELECT DISTINCT {column} AS found, dense_rank() OVER (ORDER BY {column} NULLS LAST) AS sk FROM tracks)
USING (sk)""" for name, column in _MEMBER_COLUMNS.items())


def artist_lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new crawl into the origins table and return all rows, labelled as inserted, updated or kept."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.origins.replace(origins_in(spark, data_dir))
    crawl_df = artist_origins(
        read_input(spark, data_dir, "raw_tracks"),
        read_input(spark, data_dir, "artist_searches"),
    )
    changes_df = increments.merge_artist_lookup(lakehouse, crawl_df)
    return merges.label_changes(lakehouse.origins.read(), changes_df, "artist_key")


MERGED_ORIGINS_SQL = f"""{WITH_MATCHED_SQL},
stored AS (SELECT artist_key, mb_artist_mbid, country, area FROM origins),
crawl AS (
    SELECT {NAME_KEY_SQL.format("artist_name")} AS artist_key, min(mb_artist_mbid) AS mb_artist_mbid,
        min(country) AS country, min(area) AS area
    FROM ({ARTIST_ORIGINS_SQL}) GROUP BY artist_key
), changes AS (
    SELECT *, if(artist_key IN (SELECT artist_key FROM stored), 'updated', 'inserted') AS change
    FROM (FROM crawl EXCEPT FROM stored)
), accepted AS (FROM changes WHERE change = 'inserted' OR coalesce(country, area) IS NOT NULL)
FROM accepted UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN accepted USING (artist_key)"""
