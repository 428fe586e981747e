"""Data quality, audit and reconciliation queries for the pipeline's layers."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators import audits, quality
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.transform import check_quality
from cratehouse.queries.layers import (
    RUN_DATE,
    WITH_MATCHED_SQL,
    WITH_TRACKS_SQL,
    repeat_sql,
    load_matched_tracks,
    tracks_in,
)
from cratehouse.runtime import materialize
from cratehouse.schemas import MATCHED_TRACKS_SCHEMA, TEXT, UNIT_FEATURES, VALID_RANGES
from cratehouse.sources.inputs import read_input

BAD_POPULARITY_SQL = "popularity NOT BETWEEN 0 AND 100"
BAD_FEATURES_SQL = repeat_sql("{0} NOT BETWEEN 0 AND 1", UNIT_FEATURES, " OR ")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the track id quality gate on the matched tracks, write the quality report and return its metrics."""
    matched_df = materialize(
        load_matched_tracks(spark, data_dir).select(*quality.PROFILED_COLUMNS)
    )
    return check_quality(Lakehouse.scratch(spark), matched_df, RUN_DATE)


QUALITY_METRICS_SQL = f"""{WITH_MATCHED_SQL}
SELECT count(*) AS n_rows, min(year) AS year_min, max(year) AS year_max, count(DISTINCT genre) AS n_genres,
    n_rows - count(DISTINCT track_id) AS duplicate_ids,
    {repeat_sql("n_rows - count({0}) AS null_{0}", ("track_id", "popularity", "genre", "year"))},
    count(*) FILTER ({BAD_POPULARITY_SQL}) AS bad_popularity, count(*) FILTER ({BAD_FEATURES_SQL}) AS bad_features,
    count(*) FILTER (track_id IS NULL OR {BAD_POPULARITY_SQL} OR {BAD_FEATURES_SQL}) AS invalid_rows,
    count(country) AS with_country, if(n_rows = 0, 0, 100 * with_country / n_rows) AS country_pct
FROM matched"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, min/max values and range violations for each column of the matched tracks."""
    return quality.profile_columns(load_matched_tracks(spark, data_dir))


COLUMN_PROFILE_SQL = WITH_MATCHED_SQL + " UNION ALL ".join(f"""
SELECT '{field.name}' AS column_name, count(*) - count({field.name}) AS n_null,
    if(n_null = 0, 0, 100 * n_null / count(*)) AS null_pct, min(number) AS lowest, max(number) AS highest,
    if({field.name in VALID_RANGES}, count(*) FILTER (number NOT BETWEEN 0 AND top), NULL) AS n_out_of_range
FROM (
    SELECT *, CAST({"NULL" if field.dataType == TEXT else field.name} AS DOUBLE) AS number,
        {100 if field.name == "popularity" else 1} AS top
    FROM matched
)""" for field in MATCHED_TRACKS_SCHEMA)


def row_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every out-of-range value in the silver tracks."""
    return quality.find_contract_violations(tracks_in(spark, data_dir))


CONTRACT_VIOLATIONS_SQL = f"""{WITH_TRACKS_SQL}
SELECT track_id, field, value, CAST(count(*) OVER (PARTITION BY track_id) AS INTEGER) AS n_broken
FROM tracks UNPIVOT (value FOR field IN (popularity, {repeat_sql("{0}", UNIT_FEATURES)}))
WHERE value NOT BETWEEN 0 AND if(field = 'popularity', 100, 1)"""


def key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the null and duplicate track id checks, before and after cleaning."""
    layers = {
        "bronze": read_input(spark, data_dir, "raw_tracks"),
        "silver": tracks_in(spark, data_dir),
    }
    return quality.run_key_checks(layers)


_LAYER_CHECKS_SQL = """
SELECT '{0}' AS layer, count(*) - count(track_id) AS null_track_id,
    count(*) - count(DISTINCT track_id) AS duplicate_track_id
FROM {0}"""

KEY_CHECKS_SQL = f"""{WITH_TRACKS_SQL},
bronze AS (FROM raw_tracks),
silver AS (FROM tracks),
checks AS ({repeat_sql(_LAYER_CHECKS_SQL, ("bronze", "silver"), " UNION ALL ")})
SELECT *, violations = 0 AS passed
FROM checks UNPIVOT (violations FOR check_name IN (null_track_id, duplicate_track_id))"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per decade, counting dropped rows by reason."""
    return audits.reconcile_layers(read_input(spark, data_dir, "raw_tracks"))


LAYER_RECONCILIATION_SQL = f"""{WITH_TRACKS_SQL},
fates AS (
    SELECT decade, CASE
        WHEN row_number() OVER (PARTITION BY row_idx) > 1 THEN 'repeated'
        WHEN track_id IS NULL THEN 'null_id'
        WHEN rank() OVER (PARTITION BY track_id ORDER BY popularity DESC NULLS LAST, row_idx) > 1 THEN 'superseded'
        ELSE 'silver' END AS fate
    FROM listings
)
SELECT decade, count(*) AS bronze_rows,
    {repeat_sql("count(*) FILTER (fate = '{0}') AS {0}_rows", ("repeated", "null_id", "superseded", "silver"))}
FROM fates GROUP BY decade"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with duplicate listings and summarize their conflicting values."""
    return audits.find_duplicate_conflicts(read_input(spark, data_dir, "raw_tracks"))


DUPLICATE_CONFLICTS_SQL = f"""{WITH_TRACKS_SQL},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY track_id ORDER BY popularity DESC NULLS LAST) AS place
    FROM (SELECT DISTINCT * FROM listings WHERE track_id IS NOT NULL)
)
SELECT track_id, count(*) AS n_listings, min(row_idx) FILTER (place = 1) AS kept_row_idx,
    min(popularity) AS min_popularity, max(popularity) AS max_popularity, count(DISTINCT genre) AS n_genres,
    count(DISTINCT year) AS n_years, count(*) FILTER (place = 1) > 1 AS tied
FROM ranked GROUP BY track_id HAVING count(*) > 1"""


def ambiguous_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup's artist keys, flagging those that map to multiple MusicBrainz ids."""
    return audits.find_ambiguous_artists(
        tracks_in(spark, data_dir), read_input(spark, data_dir, "artist_lookup")
    )


AMBIGUOUS_ARTISTS_SQL = f"""{WITH_MATCHED_SQL}
SELECT artist_key, count(DISTINCT artist_name) AS n_names, count(DISTINCT mb_artist_mbid) AS n_mbids,
    count(DISTINCT country) AS n_countries, n_mbids > 1 AS needs_review,
    (SELECT count(*) FROM tracks WHERE tracks.artist_key = keyed_lookup.artist_key) AS n_tracks
FROM keyed_lookup GROUP BY artist_key"""


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 artists missing from the lookup that would improve origin coverage the most."""
    return audits.find_lookup_gaps(
        tracks_in(spark, data_dir), read_input(spark, data_dir, "artist_lookup")
    )


LOOKUP_GAPS_SQL = f"""{WITH_MATCHED_SQL},
spellings AS (
    SELECT artist_key, artist_name, count(*) AS n FROM tracks ANTI JOIN origins USING (artist_key)
    WHERE artist_key <> '' GROUP BY ALL
), artists AS (
    SELECT artist_key, first(artist_name ORDER BY n DESC, artist_name) AS spelling, CAST(sum(n) AS BIGINT) AS n_tracks
    FROM spellings GROUP BY artist_key
)
SELECT CAST(row_number() OVER largest AS INTEGER) AS position, artist_key, spelling AS artist_name, n_tracks,
    100 * sum(n_tracks) OVER largest / (SELECT count(*) FROM tracks) AS cumulative_pct
FROM artists WINDOW largest AS (ORDER BY n_tracks DESC, artist_key) QUALIFY position <= 200"""
