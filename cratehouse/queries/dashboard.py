"""Dashboard queries. They use the silver DataFrames, which give the same results as the warehouse without its joins."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.analytics import dashboard
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.serving import store_summary_cube
from cratehouse.queries.layers import (
    CORRELATION_SQL,
    WITH_DIMENSIONS_SQL,
    WITH_MATCHED_SQL,
    WITH_TRACKS_SQL,
    repeat_sql,
    load_matched_tracks,
    tracks_in,
)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs: entity counts, year range and percentage of tracks with an origin."""
    return dashboard.overview(load_matched_tracks(spark, data_dir))


OVERVIEW_SQL = f"""{WITH_DIMENSIONS_SQL}
SELECT count(*) AS n_tracks, {repeat_sql("(SELECT count(*) FROM dim_{0}) AS n_{0}s", ("artist", "genre", "region"))},
    min(year) AS y0, max(year) AS y1, count(coalesce(country, area)) AS n_matched,
    if(n_tracks = 0, 0, 100 * n_matched / n_tracks) AS matched_pct
FROM matched"""


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audio feature's correlation with popularity."""
    return dashboard.feature_correlation(tracks_in(spark, data_dir))


FEATURE_CORRELATION_SQL = f"""{WITH_TRACKS_SQL}
SELECT *, CAST(row_number() OVER (ORDER BY correlation, feature) AS INTEGER) AS position
FROM (
    SELECT feature, round({CORRELATION_SQL.format("value", "popularity")}, 3) AS correlation
    FROM track_values GROUP BY feature
)
WHERE correlation IS NOT NULL"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 5,000 tracks for plotting danceability against popularity."""
    return dashboard.scatter_sample(tracks_in(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly means of danceability, energy and acousticness."""
    return dashboard.yearly_trend(tracks_in(spark, data_dir))


YEARLY_TREND_SQL = f"""{WITH_TRACKS_SQL}
SELECT year, feature, avg(value) AS mean FROM track_values
WHERE year IS NOT NULL AND feature IN {dashboard.TREND_FEATURES} GROUP BY ALL"""

_RANKED_MEANS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY mean NULLS LAST, {name}) AS INTEGER) AS position
FROM (
    SELECT {group} AS {name}, count(*) AS n, avg(danceability) AS mean FROM matched WHERE {group} IS NOT NULL
    GROUP BY {group} HAVING n >= {min_tracks} ORDER BY n DESC, {group} LIMIT {k}
)"""


def country_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most tracks, ranked by mean danceability."""
    return dashboard.country_signature(load_matched_tracks(spark, data_dir))


COUNTRY_SIGNATURE_SQL = WITH_MATCHED_SQL + _RANKED_MEANS_SQL.format(
    group="country", name="country_code", min_tracks=30, k=10
)


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 genres with the most tracks, ranked by mean danceability."""
    return dashboard.genre_ranking(tracks_in(spark, data_dir))


GENRE_RANKING_SQL = WITH_MATCHED_SQL + _RANKED_MEANS_SQL.format(
    group="genre", name="genre_name", min_tracks=1, k=15
)


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features of the 15 largest genres."""
    return dashboard.genre_profile(tracks_in(spark, data_dir))


GENRE_PROFILE_SQL = f"""{WITH_TRACKS_SQL}
SELECT genre AS genre_name, {repeat_sql("avg({0}) AS {0}")} FROM tracks WHERE genre IS NOT NULL
GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 15"""


def genre_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of the 15 largest genres, with each feature min-max scaled to [0, 1]."""
    return dashboard.genre_heatmap(tracks_in(spark, data_dir))


GENRE_HEATMAP_SQL = f"""
SELECT genre_name, {repeat_sql("({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0) AS {0}")}
FROM ({GENRE_PROFILE_SQL})"""


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks per genre and year."""
    return dashboard.top_tracks(tracks_in(spark, data_dir))


TOP_TRACKS_SQL = f"""{WITH_TRACKS_SQL}
SELECT genre, year,
    CAST(row_number() OVER (PARTITION BY genre, year ORDER BY popularity DESC, track_id) AS INTEGER) AS position,
    track_id, track_name, artist_name, popularity
FROM tracks WHERE genre IS NOT NULL AND year IS NOT NULL AND popularity IS NOT NULL QUALIFY position <= 10"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the cube of counts and means for every combination of genre, year and country."""
    house = Lakehouse.scratch(spark)
    store_summary_cube(house, load_matched_tracks(spark, data_dir))
    return house.summary_cube.read()


SUMMARY_CUBE_SQL = f"""{WITH_MATCHED_SQL}
SELECT CAST(grouping(genre, year, country) AS INTEGER) AS level, genre, year, country, count(*) AS n_tracks,
    count(DISTINCT artist_key) AS n_artists, avg(popularity) AS popularity, {repeat_sql("avg({0}) AS {0}")}
FROM matched GROUP BY CUBE (genre, year, country) HAVING n_tracks > 0"""
