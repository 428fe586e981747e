"""Shared query helpers that build the silver and gold layers from an input directory, with their SQL equivalents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators.cleaning import clean_tracks, cast_to_silver_schema
from cratehouse.operators.origins import attach_origins, deduplicate_lookup
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.load import build_warehouse
from cratehouse.schemas import FEATURES
from cratehouse.sources.inputs import read_input

# A fixed run date keeps query results reproducible.
RUN_DATE = date(2024, 3, 1)


def tracks_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw tracks."""
    return clean_tracks(read_input(spark, data_dir, "raw_tracks"))


def origins_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the artist lookup and deduplicate it to one origin per artist key."""
    return deduplicate_lookup(read_input(spark, data_dir, "artist_lookup"))


def load_matched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks joined to their artist origins."""
    raw_df = read_input(spark, data_dir, "raw_tracks")
    return attach_origins(
        clean_tracks(raw_df),
        origins_in(spark, data_dir),
        listings=cast_to_silver_schema(raw_df),
    )


def build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Build a scratch lakehouse containing the matched layer and the six gold tables."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.tracks_matched.replace(load_matched_tracks(spark, data_dir))
    build_warehouse(lakehouse, lakehouse.tracks_matched.read(), RUN_DATE)
    return lakehouse


def repeat_sql(
    template: str, names: tuple[str, ...] = FEATURES, separator: str = ", "
) -> str:
    """Substitute each name (by default the six features) for ``{0}`` in a SQL template and join the results."""
    return separator.join(template.format(name) for name in names)


NAME_KEY_SQL = r"""array_to_string(regexp_extract_all(
    regexp_replace(lower(strip_accents({0})), '[(\[][^\n)\]]*[)\]]', ' ', 'g'), '[a-z0-9]+'), ' ')"""

NUMBER_SQL = r"""CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END"""

INTEGER_SQL = f"TRY_CAST(round({NUMBER_SQL}) AS INTEGER)"

DECADE_SQL = f"TRY_CAST(floor({INTEGER_SQL.format('year')} / 10) * 10 AS INTEGER)"

TYPED_COLUMNS_SQL = f"""
track_id, track_name, artist_name, {NAME_KEY_SQL.format("artist_name")} AS artist_key,
{repeat_sql(INTEGER_SQL + " AS {0}", ("popularity", "year"))}, {DECADE_SQL} AS decade, genre,
{repeat_sql(NUMBER_SQL + " AS {0}")}, {INTEGER_SQL.format("duration_ms")} AS duration_ms"""

CORRELATION_SQL = """CASE WHEN count(DISTINCT {0}) FILTER ({1} IS NOT NULL) > 1
    AND count(DISTINCT {1}) FILTER ({0} IS NOT NULL) > 1 THEN corr({0}, {1}) END"""

# Defines the CTEs listings (typed raw rows), tracks and track_values (tracks in long format).
WITH_TRACKS_SQL = f"""
WITH RECURSIVE listings AS (SELECT {TYPED_COLUMNS_SQL}, row_idx FROM raw_tracks),
tracks AS (
    SELECT DISTINCT ON (track_id) * EXCLUDE (row_idx) FROM listings WHERE track_id IS NOT NULL
    ORDER BY track_id, popularity DESC NULLS LAST, row_idx
),
track_values AS (FROM tracks UNPIVOT INCLUDE NULLS (value FOR feature IN ({repeat_sql("{0}")})))"""

# Adds the keyed_lookup, origins and matched CTEs.
WITH_MATCHED_SQL = f"""{WITH_TRACKS_SQL},
keyed_lookup AS (
    SELECT *, {NAME_KEY_SQL.format("artist_name")} AS artist_key FROM artist_lookup WHERE artist_name IS NOT NULL
),
origins AS (
    SELECT artist_key, min(country) AS country, min(mb_artist_mbid) AS mb_artist_mbid, min(area) AS area
    FROM keyed_lookup GROUP BY artist_key
),
matched AS (
    SELECT *, if(coalesce(country, area) IS NULL, 'no_match', 'mb_artist_key') AS match_method
    FROM tracks LEFT JOIN origins USING (artist_key)
)"""

# Adds the four dimension CTEs.
WITH_DIMENSIONS_SQL = f"""{WITH_MATCHED_SQL},
dim_genre AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY genre) AS genre_sk, genre AS genre_name
    FROM tracks WHERE genre IS NOT NULL
),
dim_time AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY year) AS time_sk, year, decade FROM tracks WHERE year IS NOT NULL
),
dim_region AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY country NULLS LAST, area NULLS LAST) AS region_sk,
        country AS country_code, area AS area_name
    FROM matched WHERE match_method = 'mb_artist_key'
),
dim_artist AS (
    SELECT rank() OVER (ORDER BY artist_key) AS artist_sk, artist_key, min(artist_name) AS artist_name,
        min(mb_artist_mbid) AS mb_artist_mbid, min(region_sk) AS region_sk
    FROM matched LEFT JOIN dim_region ON (country, area) IS NOT DISTINCT FROM (country_code, area_name)
    WHERE artist_key IS NOT NULL GROUP BY artist_key
)"""
