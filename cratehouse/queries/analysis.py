"""Analytical queries beyond the dashboard: distributions, confounders and cross-checks against other sources."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.analytics import (
    artists,
    countries,
    crosschecks,
    genres,
    profiling,
    trends,
)
from cratehouse.operators.responses import parse_resolved_items
from cratehouse.queries.extraction import LIVE_FEATURES_SQL, RESOLVED_ITEMS_SQL
from cratehouse.queries.layers import (
    CORRELATION_SQL,
    WITH_MATCHED_SQL,
    WITH_TRACKS_SQL,
    repeat_sql,
    load_matched_tracks,
    tracks_in,
)
from cratehouse.sources.inputs import read_input

_FEATURE_NAMES_SQL = f"""(VALUES {repeat_sql("('{0}')")}) AS features(feature)"""


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade-over-decade change in each audio feature, from the 1960s to the 2020s."""
    return trends.decade_trend(tracks_in(spark, data_dir))


DECADE_TREND_SQL = f"""{WITH_TRACKS_SQL},
decades AS (
    SELECT decade, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM track_values WHERE decade BETWEEN 1960 AND 2020 GROUP BY ALL
)
SELECT later.*, later.mean - earlier.mean AS change
FROM decades later
LEFT JOIN decades earlier ON (earlier.feature, earlier.decade + 10) = (later.feature, later.decade)"""


def correlation_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's correlation with popularity, and the regression slope, per genre."""
    return genres.correlation_by_genre(tracks_in(spark, data_dir))


CORRELATION_BY_GENRE_SQL = f"""{WITH_TRACKS_SQL}
SELECT genre, feature, count(value + popularity) AS n, {CORRELATION_SQL.format("value", "popularity")} AS correlation,
    if(correlation IS NULL, NULL, regr_slope(popularity, value)) AS slope
FROM track_values WHERE genre IS NOT NULL GROUP BY genre, feature"""


def genre_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each feature's variance explained by genre (eta squared) and the ANOVA F-ratio."""
    return genres.genre_separability(tracks_in(spark, data_dir))


GENRE_SEPARABILITY_SQL = f"""{WITH_TRACKS_SQL},
gaps AS (
    SELECT feature, genre, value - avg(value) OVER (PARTITION BY feature, genre) AS inside,
        avg(value) OVER (PARTITION BY feature, genre) - avg(value) OVER (PARTITION BY feature) AS across
    FROM track_values WHERE genre IS NOT NULL AND value IS NOT NULL
), sums AS (
    SELECT feature, count(genre) AS n, count(DISTINCT genre) AS n_genres, sum(across ^ 2) AS b, sum(inside ^ 2) AS w
    FROM {_FEATURE_NAMES_SQL} LEFT JOIN gaps USING (feature) GROUP BY feature
)
SELECT feature, n, n_genres, b / nullif(b + w, 0) AS eta_squared,
    b / nullif(n_genres - 1, 0) / nullif(w / nullif(n - n_genres, 0), 0) AS f_ratio
FROM sums"""


def genre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise Euclidean distances between standardised genre profiles."""
    return genres.genre_distances(tracks_in(spark, data_dir))


GENRE_DISTANCES_SQL = f"""{WITH_TRACKS_SQL},
points AS (
    SELECT genre, {repeat_sql("coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}")}
    FROM tracks WHERE genre IS NOT NULL AND {repeat_sql("{0} IS NOT NULL", separator=" AND ")}
), profiles AS (SELECT genre, count(*) AS n, [{repeat_sql("avg({0})")}] AS profile FROM points GROUP BY genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, a.n AS n_a, b.n AS n_b, list_distance(a.profile, b.profile) AS distance
FROM profiles a JOIN profiles b ON a.genre < b.genre"""


def origin_coverage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how incomplete origin coverage biases the country analysis, per genre."""
    return countries.origin_coverage_bias(load_matched_tracks(spark, data_dir))


ORIGIN_COVERAGE_BIAS_SQL = f"""{WITH_MATCHED_SQL}
SELECT genre, count(*) AS n_tracks, count(coalesce(country, area)) AS n_matched, count(country) AS n_with_country,
    100 * n_matched / n_tracks AS matched_pct, 100 * n_with_country / n_tracks AS country_pct,
    avg(popularity) FILTER (country IS NOT NULL) AS popularity_with,
    avg(popularity) FILTER (country IS NULL) AS popularity_without
FROM matched GROUP BY genre"""


def country_signature_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's audio signature, controlling for its genre mix."""
    return countries.country_signature_adjusted(load_matched_tracks(spark, data_dir))


ADJUSTED_COUNTRY_SIGNATURE_SQL = f"""{WITH_MATCHED_SQL},
excesses AS (
    SELECT *, value - avg(value) OVER (PARTITION BY feature, genre) AS excess
    FROM track_values WHERE genre IS NOT NULL AND value IS NOT NULL
)
SELECT country AS country_code, feature, count(*) AS n, count(DISTINCT artist_key) AS n_artists, avg(value) AS mean,
    avg(excess) AS mean_excess
FROM excesses JOIN origins USING (artist_key) WHERE country IS NOT NULL GROUP BY ALL HAVING n >= 30"""


def country_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bootstrap confidence intervals for the country signatures, resampling each country's artists."""
    return countries.country_mean_intervals(load_matched_tracks(spark, data_dir))


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track count, active years, main genre, most popular track and mean audio features."""
    return artists.artist_profiles(tracks_in(spark, data_dir))


ARTIST_PROFILES_SQL = f"""{WITH_TRACKS_SQL}
SELECT artist_key, count(*) AS n_tracks, min(year) AS first_year, max(year) AS last_year,
    first(genre ORDER BY in_genre DESC, genre) AS main_genre,
    first(track_id ORDER BY popularity DESC NULLS LAST, track_id) AS top_track_id,
    median(popularity) AS median_popularity, {repeat_sql("avg({0}) AS {0}")}
FROM (SELECT *, count(genre) OVER (PARTITION BY artist_key, genre) AS in_genre FROM tracks)
WHERE artist_key IS NOT NULL GROUP BY artist_key"""


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tracks and artists per genre from the raw records."""
    return profiling.approx_catalog_counts(read_input(spark, data_dir, "raw_tracks"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each audio feature per genre."""
    return profiling.approx_feature_quantiles(tracks_in(spark, data_dir))


def heavy_artist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter artist keys that account for at least 0.1% of the raw catalogue."""
    return profiling.frequent_artist_keys(read_input(spark, data_dir, "raw_tracks"))


HEAVY_ARTIST_KEYS_SQL = f"""{WITH_TRACKS_SQL}
SELECT artist_key, count(*) AS n_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM listings WHERE artist_key IS NOT NULL GROUP BY artist_key QUALIFY 1000 * n_rows >= total_rows"""

# Compares track features with a table named `other`, in long format.
_VALUE_PAIRS_SQL = f"""
SELECT decade, feature, value, theirs, theirs - value AS gap
FROM track_values JOIN (FROM other UNPIVOT (theirs FOR feature IN ({repeat_sql("{0}")}))) USING (track_id, feature)
WHERE isfinite(theirs) AND value IS NOT NULL"""


def live_feature_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalogue's historical audio features with the live service's values."""
    resolved_items = parse_resolved_items(
        read_input(spark, data_dir, "track_resolutions")
    )
    feature_responses = read_input(spark, data_dir, "feature_responses")
    return crosschecks.live_feature_crosscheck(
        tracks_in(spark, data_dir), resolved_items, feature_responses
    )


LIVE_CROSSCHECK_SQL = f"""{WITH_TRACKS_SQL},
other AS (
    SELECT DISTINCT track_id, resource_id, {repeat_sql("{0}")}
    FROM ({LIVE_FEATURES_SQL}) JOIN ({RESOLVED_ITEMS_SQL}) USING (request_id, item_position)
)
SELECT feature, count(gap) AS n, avg(gap) AS bias, avg(abs(gap)) AS mean_abs_error, max(abs(gap)) AS max_abs_error,
    {CORRELATION_SQL.format("value", "theirs")} AS correlation
FROM {_FEATURE_NAMES_SQL} LEFT JOIN ({_VALUE_PAIRS_SQL}) USING (feature) GROUP BY feature"""


def catalog_feature_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audio features with an independent second catalogue, per decade."""
    second_catalog = read_input(spark, data_dir, "second_catalog")
    return crosschecks.catalog_feature_crosscheck(
        tracks_in(spark, data_dir), second_catalog
    )


CATALOG_CROSSCHECK_SQL = f"""{WITH_TRACKS_SQL},
other AS (FROM second_catalog)
SELECT decade, feature, count(gap) AS n, avg(gap) AS bias, avg(abs(gap)) AS mean_abs_error,
    {CORRELATION_SQL.format("value", "theirs")} AS correlation
FROM ({_VALUE_PAIRS_SQL}) WHERE decade IS NOT NULL GROUP BY decade, feature"""
