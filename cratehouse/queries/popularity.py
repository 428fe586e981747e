"""Queries on live popularity polls and audience metrics."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.analytics import crosschecks
from cratehouse.operators.popularity import attach_audience, summarize_isrcs
from cratehouse.plans import serving
from cratehouse.plans.increments import refresh_popularity
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.extraction import LIVE_FEATURES_SQL, RESOLVED_ITEMS_SQL
from cratehouse.queries.layers import (
    CORRELATION_SQL,
    NAME_KEY_SQL,
    RUN_DATE,
    WITH_TRACKS_SQL,
    repeat_sql,
    tracks_in,
)
from cratehouse.schemas import UNIT_FEATURES
from cratehouse.sources.inputs import read_input


def track_isrc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid ISRC for each polled track."""
    return summarize_isrcs(read_input(spark, data_dir, "popularity_polls"))


VALID_ISRC_SQL = """
nullif(upper(regexp_extract(translate(isrc, ' -', ''), '^[A-Za-z]{2}[A-Za-z0-9]{3}[0-9]{7}$')), '')"""

RECORDING_CODES_SQL = f"""
SELECT track_id, last(code ORDER BY polled_at, poll_id) FILTER (code IS NOT NULL) AS isrc,
    count(DISTINCT code) AS n_codes, count(polls.isrc) - count(code) AS n_invalid
FROM (SELECT DISTINCT *, {VALID_ISRC_SQL} AS code FROM popularity_polls) AS polls GROUP BY track_id"""


def popularity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the popularity fact table with each track's latest poll and return the result."""
    lakehouse = Lakehouse.scratch(spark)
    serving.store_popularity_fact(lakehouse, tracks_in(spark, data_dir), RUN_DATE)
    refreshed_df = refresh_popularity(
        lakehouse, read_input(spark, data_dir, "popularity_polls")
    )
    return refreshed_df.select(
        "track_sk", "spotify_popularity", "snapshot_date", "refreshed"
    )


REFRESHED_POPULARITY_SQL = f"""{WITH_TRACKS_SQL},
latest AS (
    SELECT DISTINCT ON (track_id) * FROM popularity_polls
    WHERE popularity BETWEEN 0 AND 100 AND polled_at >= DATE '{RUN_DATE}'
    ORDER BY track_id, polled_at DESC, poll_id DESC
)
SELECT track_id AS track_sk, coalesce(latest.popularity, tracks.popularity) AS spotify_popularity,
    coalesce(polled_at::DATE, DATE '{RUN_DATE}') AS snapshot_date, poll_id IS NOT NULL AS refreshed
FROM tracks LEFT JOIN latest USING (track_id)"""


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history, with one row per polled track and period of unchanged popularity."""
    lakehouse = Lakehouse.scratch(spark)
    serving.store_popularity_history(
        lakehouse, read_input(spark, data_dir, "popularity_polls")
    )
    return lakehouse.popularity_history.read()


POPULARITY_HISTORY_SQL = """
WITH days AS (
    SELECT track_id, polled_at::DATE AS day, last(popularity ORDER BY polled_at, poll_id) AS popularity
    FROM popularity_polls WHERE popularity BETWEEN 0 AND 100 GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY day)
        - row_number() OVER (PARTITION BY track_id, popularity ORDER BY day) AS run
    FROM days
)
SELECT track_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY track_id ORDER BY min(day)) AS valid_to,
    popularity, CAST(count(*) AS INTEGER) AS n_days
FROM runs GROUP BY track_id, popularity, run"""


def audience_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the popularity fact table with listener and play counts joined on artist and title."""
    lakehouse = Lakehouse.scratch(spark)
    listener_counts_df = read_input(spark, data_dir, "listener_counts")
    serving.store_popularity_fact(
        lakehouse, tracks_in(spark, data_dir), RUN_DATE, listener_counts_df
    )
    return lakehouse.gold["fact_track_popularity"].read().drop("snapshot_date")


SONG_KEY_SQL = repeat_sql(
    f"nullif({NAME_KEY_SQL}, '')", ("artist_name", "track_name"), " || '/' || "
)

AUDIENCE_FACT_SQL = f"""{WITH_TRACKS_SQL},
readings AS (
    SELECT DISTINCT ON (song) {SONG_KEY_SQL} AS song, listeners, playcount FROM listener_counts WHERE listeners >= 0
    ORDER BY song, fetched_at DESC, reading_id DESC
)
SELECT track_id AS track_sk, popularity AS spotify_popularity, listeners AS lastfm_listeners,
    if(playcount >= 0, playcount, NULL) AS lastfm_playcount
FROM tracks LEFT JOIN readings ON song = {SONG_KEY_SQL}"""


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one record per track, merged from the catalogue, feature API, polls and audience metrics."""
    lakehouse = Lakehouse.scratch(spark)
    serving.store_consolidated_tracks(
        lakehouse, tracks_in(spark, data_dir), data_dir, RUN_DATE
    )
    return lakehouse.consolidated_tracks.read()


_VALID_FEATURES_SQL = f"""{repeat_sql("if({0} BETWEEN 0 AND 1, {0}, NULL) AS {0}", UNIT_FEATURES)},
    {repeat_sql("if(isfinite({0}), {0}, NULL) AS {0}", ("loudness", "tempo"))}"""

CONSOLIDATED_TRACKS_SQL = f"""{WITH_TRACKS_SQL},
own AS (SELECT track_id AS track_sk, track_name, {_VALID_FEATURES_SQL} FROM tracks),
live AS (
    SELECT DISTINCT ON (track_id) track_id AS track_sk, {_VALID_FEATURES_SQL}
    FROM ({LIVE_FEATURES_SQL}) JOIN ({RESOLVED_ITEMS_SQL}) USING (request_id, item_position)
    ORDER BY track_id, request_id DESC, item_position DESC
)
SELECT track_sk, isrc, trim(track_name, ' ') AS title, {repeat_sql("coalesce(own.{0}, live.{0}) AS {0}")},
    {repeat_sql("(own.{0} IS NULL AND live.{0} IS NOT NULL)::INTEGER", separator=" + ")} AS n_repaired,
    if(polled.spotify_popularity BETWEEN 0 AND 100, polled.spotify_popularity, NULL) AS spotify_popularity,
    snapshot_date, lastfm_listeners, lastfm_playcount
FROM own LEFT JOIN live USING (track_sk) JOIN ({REFRESHED_POPULARITY_SQL}) AS polled USING (track_sk)
JOIN ({AUDIENCE_FACT_SQL}) USING (track_sk) LEFT JOIN ({RECORDING_CODES_SQL}) ON track_id = own.track_sk"""


def popularity_vs_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate catalogue popularity with Last.fm listener and play counts."""
    listener_counts_df = read_input(spark, data_dir, "listener_counts")
    return crosschecks.popularity_vs_audience(
        attach_audience(tracks_in(spark, data_dir), listener_counts_df)
    )


_MEAN_RANK_SQL = """
rank() OVER (PARTITION BY measure ORDER BY {0}) + (count(*) OVER (PARTITION BY measure, {0}) - 1) / 2 AS rank_{0}"""

POPULARITY_VS_AUDIENCE_SQL = f"""
WITH pairs AS (
    SELECT measure, spotify_popularity AS x, y
    FROM ({AUDIENCE_FACT_SQL}) UNPIVOT (y FOR measure IN (lastfm_listeners AS listeners, lastfm_playcount AS playcount))
    WHERE spotify_popularity IS NOT NULL
), ranked AS (SELECT *, {repeat_sql(_MEAN_RANK_SQL, ("x", "y"))} FROM pairs)
SELECT measure, count(x) AS n, {CORRELATION_SQL.format("x", "y")} AS pearson,
    {CORRELATION_SQL.format("x", "ln(1.0 + y)")} AS pearson_log,
    {CORRELATION_SQL.format("rank_x", "rank_y")} AS spearman
FROM (VALUES ('listeners'), ('playcount')) AS measures(measure) LEFT JOIN ranked USING (measure) GROUP BY measure"""
