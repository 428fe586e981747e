"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.analytics.dashboard import TREND_FEATURES
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.extraction import DELIVERED_RECORDS_SQL, TIMED_ITEMS_SQL
from cratehouse.queries.layers import (
    DECADE_SQL,
    TYPED_COLUMNS_SQL,
    WITH_TRACKS_SQL,
    repeat_sql,
    origins_in,
    tracks_in,
)
from cratehouse.queries.quality import BAD_FEATURES_SQL, BAD_POPULARITY_SQL
from cratehouse.queries.silver import MATCHED_TRACKS_SQL
from cratehouse.sources.inputs import read_input_stream
from cratehouse.streaming.deliveries import ingest_deliveries, watch_delivery_quality
from cratehouse.streaming.feature_pairs import pair_feature_responses
from cratehouse.streaming.polls import follow_genre_popularity
from cratehouse.streaming.tracks import maintain_matched_tracks, maintain_yearly_trend


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid delivered record to bronze exactly once and return the table."""
    bronze = ingest_deliveries(
        Lakehouse.scratch(spark), read_input_stream(spark, data_dir, "csv_deliveries")
    ).finish()
    text_columns = ("track_id", "artist_name", "track_name", "genre")
    return bronze.select("record_id", "file_name", "landed_at", *text_columns, "decade")


DELIVERED_BRONZE_SQL = f"""
SELECT record_id, file_name, landed_at, track_id, artist_name, track_name, genre, {DECADE_SQL} AS decade
FROM ({DELIVERED_RECORDS_SQL}) WHERE status = 'ok'"""


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality check results for each delivered file."""
    return watch_delivery_quality(
        Lakehouse.scratch(spark), read_input_stream(spark, data_dir, "csv_deliveries")
    ).finish()


FILE_VERDICTS_SQL = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'malformed') AS n_malformed,
    n_ok - count(track_id) AS null_ids, n_ok - count(DISTINCT track_id) AS duplicate_ids,
    count(*) FILTER ({BAD_POPULARITY_SQL}) AS bad_popularity, count(*) FILTER ({BAD_FEATURES_SQL}) AS bad_features,
    null_ids = 0 AND duplicate_ids = 0 AS passed
FROM (SELECT file_name, status, {TYPED_COLUMNS_SQL} FROM ({DELIVERED_RECORDS_SQL})) GROUP BY file_name"""


def stream_silver_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched tracks, updated incrementally from the stream of raw records."""
    raw_stream = read_input_stream(spark, data_dir, "raw_tracks")
    return maintain_matched_tracks(
        Lakehouse.scratch(spark), raw_stream, origins_in(spark, data_dir)
    ).finish()


LIVE_TRACKS_SQL = MATCHED_TRACKS_SQL


def stream_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly feature means, updated incrementally as higher-ranked duplicates replace earlier records."""
    return maintain_yearly_trend(
        Lakehouse.scratch(spark), read_input_stream(spark, data_dir, "raw_tracks")
    ).finish()


YEARLY_MEANS_SQL = f"""{WITH_TRACKS_SQL}
SELECT year, count(*) AS n, {repeat_sql("avg({0}) AS {0}", TREND_FEATURES)}
FROM tracks WHERE year IS NOT NULL GROUP BY year"""


def stream_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polled popularity by genre and day, counting polls past the lateness threshold separately."""
    polls = read_input_stream(spark, data_dir, "popularity_polls")
    return follow_genre_popularity(
        Lakehouse.scratch(spark), polls, tracks_in(spark, data_dir)
    ).finish()


DAILY_GENRE_POPULARITY_SQL = f"""{WITH_TRACKS_SQL},
polls AS (
    SELECT DISTINCT *, received_at > polled_at + INTERVAL 48 HOURS AS late
    FROM popularity_polls WHERE popularity BETWEEN 0 AND 100
)
SELECT polled_at::DATE AS day, genre, count(*) FILTER (NOT late) AS n_polls,
    avg(polls.popularity) FILTER (NOT late) AS mean_popularity, count(*) FILTER (late) AS n_late
FROM polls JOIN tracks USING (track_id) WHERE genre IS NOT NULL GROUP BY ALL"""


def stream_feature_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each resolved id to its first feature response within an hour, with nulls if there is none."""
    log_streams = [
        read_input_stream(spark, data_dir, name)
        for name in ("track_resolutions", "feature_responses")
    ]
    return pair_feature_responses(Lakehouse.scratch(spark), *log_streams).finish()


FEATURE_PAIRS_SQL = f"""
WITH answers AS (
    FROM feature_responses WHERE http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
)
SELECT DISTINCT ON (items.request_id, item_position) items.request_id, item_position, items.resource_id,
    answers.request_id AS response_id, date_sub('second', items.fetched_at, answers.fetched_at) AS wait_seconds
FROM ({TIMED_ITEMS_SQL}) AS items LEFT JOIN answers ON items.resource_id = answers.resource_id
    AND answers.fetched_at BETWEEN items.fetched_at AND items.fetched_at + INTERVAL 1 HOUR
ORDER BY items.request_id, item_position, answers.fetched_at, answers.request_id"""
