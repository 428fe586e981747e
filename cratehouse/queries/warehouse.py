"""Queries that build, validate and read the star schema."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.analytics.dashboard import popularity_pairs
from cratehouse.operators import star
from cratehouse.operators.numbering import add_row_numbers
from cratehouse.plans import load, serving
from cratehouse.queries.layers import (
    RUN_DATE,
    WITH_DIMENSIONS_SQL,
    WITH_MATCHED_SQL,
    WITH_TRACKS_SQL,
    repeat_sql,
    load_matched_tracks,
    tracks_in,
    build_scratch_warehouse,
)
from cratehouse.schemas import FEATURES


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension, assigning surrogate keys in name order."""
    return star.number_members(
        star.get_genre_members(tracks_in(spark, data_dir)), star.GENRE_DIMENSION
    )


DIM_GENRE_SQL = f"{WITH_DIMENSIONS_SQL} SELECT * FROM dim_genre"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the distinct release years and their decades, keyed in year order."""
    return star.number_members(
        star.get_time_members(tracks_in(spark, data_dir)), star.TIME_DIMENSION
    )


DIM_TIME_SQL = f"{WITH_DIMENSIONS_SQL} SELECT * FROM dim_time"


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension, with one row per distinct artist country and area."""
    return star.number_members(
        star.get_region_members(load_matched_tracks(spark, data_dir)),
        star.REGION_DIMENSION,
    )


DIM_REGION_SQL = f"{WITH_DIMENSIONS_SQL} SELECT * FROM dim_region"


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension, with one row per artist key and a foreign key to its region."""
    artists = star.number_members(
        star.get_artist_members(load_matched_tracks(spark, data_dir)),
        star.ARTIST_DIMENSION,
    )
    return star.attach_region_keys(
        artists,
        star.number_members(star.get_region_members(artists), star.REGION_DIMENSION),
    )


DIM_ARTIST_SQL = f"{WITH_DIMENSIONS_SQL} SELECT * FROM dim_artist"


def track_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive integer keys to tracks in id order, for tools that need dense keys."""
    return add_row_numbers(
        tracks_in(spark, data_dir).select("track_id"), ["track_id"], "track_number"
    )


TRACK_NUMBERS_SQL = f"{WITH_TRACKS_SQL} SELECT rank() OVER (ORDER BY track_id) AS track_number, track_id FROM tracks"


def popularity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the popularity fact snapshot for the run date, with null listener and play counts."""
    return star.build_popularity_fact(tracks_in(spark, data_dir), RUN_DATE)


POPULARITY_SNAPSHOT_SQL = f"""{WITH_TRACKS_SQL}
SELECT track_id AS track_sk, popularity AS spotify_popularity,
    {repeat_sql("NULL::INTEGER AS lastfm_{0}", ("listeners", "playcount"))}, DATE '{RUN_DATE}' AS snapshot_date
FROM tracks"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six gold tables and return the stored track fact table."""
    return build_scratch_warehouse(spark, data_dir).gold["fact_track"].read()


TRACK_FACT_SQL = f"""{WITH_DIMENSIONS_SQL}
SELECT track_id AS track_sk, track_id AS spotify_track_id, track_name AS title,
    (SELECT artist_sk FROM dim_artist WHERE dim_artist.artist_key = matched.artist_key) AS artist_sk,
    (SELECT genre_sk FROM dim_genre WHERE genre_name = genre) AS genre_sk,
    (SELECT time_sk FROM dim_time WHERE dim_time.year = matched.year) AS time_sk,
    {repeat_sql("{0}")}, duration_ms, match_method
FROM matched"""


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and key integrity checks for a newly built warehouse."""
    return load.validate_warehouse(build_scratch_warehouse(spark, data_dir), RUN_DATE)


LOAD_METRICS_SQL = f"""{WITH_DIMENSIONS_SQL}
SELECT {repeat_sql("(SELECT count(*) FROM dim_{0}) AS dim_{0}_rows", ("artist", "genre", "time", "region"))},
    count(*) AS fact_track_rows, count(*) AS fact_track_popularity_rows, 0::BIGINT AS duplicate_track_sk,
    {repeat_sql("0::BIGINT AS orphan_{0}", ("artist", "genre", "time"))},
    count(*) - count(genre) AS null_genre_sk, true AS passed
FROM tracks"""

# Pre-aggregate the facts per artist before joining dim_artist, so a catch-all artist credit doesn't skew the join.
GENRES_BY_COUNTRY_AND_DECADE = """
WITH per_artist AS (
    SELECT artist_sk, genre_sk, decade, count(*) AS n_tracks, sum(energy) AS energy, count(energy) AS n_energy,
        sum(spotify_popularity) AS popularity, count(spotify_popularity) AS n_popularity
    FROM fact_track
    JOIN fact_track_popularity USING (track_sk)
    JOIN dim_time USING (time_sk)
    WHERE decade IS NOT NULL
    GROUP BY artist_sk, genre_sk, decade
)
SELECT country_code, genre_name, decade, sum(n_tracks) AS n_tracks, count(*) AS n_artists,
    try_divide(sum(popularity), sum(n_popularity)) AS mean_popularity,
    try_divide(sum(energy), sum(n_energy)) AS mean_energy
FROM per_artist
JOIN dim_artist USING (artist_sk)
JOIN dim_region USING (region_sk)
JOIN dim_genre USING (genre_sk)
WHERE country_code IS NOT NULL
GROUP BY country_code, genre_name, decade"""


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all six gold tables with SQL for mean popularity and energy by genre, country and decade."""
    return serving.run_sql(
        build_scratch_warehouse(spark, data_dir), GENRES_BY_COUNTRY_AND_DECADE
    )


GENRES_BY_COUNTRY_AND_DECADE_SQL = f"""{WITH_MATCHED_SQL}
SELECT country AS country_code, genre AS genre_name, decade, count(*) AS n_tracks,
    count(DISTINCT artist_key) AS n_artists, avg(popularity) AS mean_popularity, avg(energy) AS mean_energy
FROM matched WHERE country IS NOT NULL AND genre IS NOT NULL AND decade IS NOT NULL GROUP BY ALL"""


def feature_popularity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return danceability and popularity from the two fact tables for tracks where both are non-null."""
    return popularity_pairs(
        build_scratch_warehouse(spark, data_dir).star().with_popularity()
    )


POPULARITY_PAIRS_SQL = f"""{WITH_TRACKS_SQL}
SELECT track_id AS track_sk, danceability AS x, popularity AS y FROM tracks WHERE x IS NOT NULL AND y IS NOT NULL"""


def facts_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre name and audio features of each fact row that has a genre."""
    return (
        build_scratch_warehouse(spark, data_dir)
        .star()
        .with_genre()
        .select("track_id", "genre", *FEATURES)
    )


FACTS_WITH_GENRE_SQL = f"""{WITH_TRACKS_SQL}
SELECT track_id, genre, {repeat_sql("{0}")} FROM tracks WHERE genre IS NOT NULL"""


def facts_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audio features of each fact row whose artist has a known country."""
    return (
        build_scratch_warehouse(spark, data_dir)
        .star()
        .with_country()
        .select("track_id", "artist_key", "country", *FEATURES)
    )


FACTS_WITH_COUNTRY_SQL = f"""{WITH_MATCHED_SQL}
SELECT track_id, artist_key, country, {repeat_sql("{0}")} FROM matched WHERE country IS NOT NULL"""
