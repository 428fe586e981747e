"""Queries that clean the catalogue and join artist origins, both end to end and as individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cratehouse.functions.names import fold_accents
from cratehouse.operators import cleaning, origins
from cratehouse.operators.worklists import get_artist_names
from cratehouse.plans import transform
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.layers import (
    DECADE_SQL,
    INTEGER_SQL,
    NAME_KEY_SQL,
    WITH_MATCHED_SQL,
    WITH_TRACKS_SQL,
    load_matched_tracks,
    origins_in,
    tracks_in,
)
from cratehouse.sources.inputs import read_input


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver tracks: typed, with artist keys, deduplicated to the most popular listing per id."""
    lakehouse = Lakehouse.scratch(spark)
    transform.store_tracks(lakehouse, read_input(spark, data_dir, "raw_tracks"))
    return lakehouse.tracks.read()


CLEAN_TRACKS_SQL = f"{WITH_TRACKS_SQL} SELECT * FROM tracks"


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw records to the silver schema, without filtering or deduplicating."""
    return cleaning.cast_to_silver_schema(
        read_input(spark, data_dir, "raw_tracks"), keep=["row_idx"]
    )


TYPED_LISTINGS_SQL = f"{WITH_TRACKS_SQL} SELECT * FROM listings"


def kept_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw source record for each silver track, including the columns that silver drops."""
    return cleaning.deduplicate_listings(read_input(spark, data_dir, "raw_tracks"))


DEDUPLICATED_LISTINGS_SQL = f"""
SELECT DISTINCT ON (track_id) * FROM raw_tracks WHERE track_id IS NOT NULL
ORDER BY track_id, {INTEGER_SQL.format("popularity")} DESC NULLS LAST, row_idx"""


def year_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw year value in the catalogue with its row count and decade partition."""
    year_counts_df = (
        read_input(spark, data_dir, "raw_tracks")
        .groupBy("year")
        .agg(count("*").alias("n_rows"))
    )
    return cleaning.with_decade(year_counts_df)


YEAR_SPELLINGS_SQL = f"SELECT year, count(*) AS n_rows, {DECADE_SQL} AS decade FROM raw_tracks GROUP BY year"


def unaccented_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip diacritics from artist names in any script for search and sorting, leaving them otherwise unchanged."""
    names_df = get_artist_names(read_input(spark, data_dir, "raw_tracks"))
    return names_df.withColumn("unaccented", fold_accents(col("artist_name")))


UNACCENTED_NAMES_SQL = """
SELECT DISTINCT artist_name,
    array_to_string([strip_accents(letter) FOR letter IN regexp_extract_all(artist_name, '(?s).')], '') AS unaccented
FROM raw_tracks WHERE artist_name IS NOT NULL"""


def artist_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key for each distinct artist name in the catalogue or the lookup."""
    catalog_names_df = read_input(spark, data_dir, "raw_tracks").select("artist_name")
    lookup_names_df = read_input(spark, data_dir, "artist_lookup").select("artist_name")
    return origins.with_artist_key(catalog_names_df.union(lookup_names_df).distinct())


ARTIST_KEYS_SQL = f"""
SELECT artist_name, {NAME_KEY_SQL.format("artist_name")} AS artist_key
FROM (SELECT artist_name FROM raw_tracks UNION SELECT artist_name FROM artist_lookup) WHERE artist_name IS NOT NULL"""


def artist_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one origin per artist key, resolving any conflicts between its lookup rows."""
    return origins_in(spark, data_dir)


ORIGINS_SQL = f"{WITH_MATCHED_SQL} SELECT * FROM origins"


def matched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tracks joined to their artist origins, without writing any tables."""
    return load_matched_tracks(spark, data_dir)


MATCHED_TRACKS_SQL = f"{WITH_MATCHED_SQL} SELECT * FROM matched"


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of tracks matched to an origin."""
    return load_matched_tracks(spark, data_dir).agg(
        count("*").alias("n_tracks"), *origins.coverage_metrics()
    )


MATCH_COVERAGE_SQL = f"""{WITH_MATCHED_SQL}
SELECT count(*) AS n_tracks, count(coalesce(country, area)) AS n_matched,
    if(n_tracks = 0, 0, 100 * n_matched / n_tracks) AS matched_pct
FROM matched"""


def match_without_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the matched layer when no lookup exists yet, keeping all tracks with their origins null."""
    lakehouse = Lakehouse.scratch(spark)
    transform.store_matched_tracks(lakehouse, tracks_in(spark, data_dir))
    return lakehouse.tracks_matched.read()


UNMATCHED_TRACKS_SQL = f"""{WITH_MATCHED_SQL}
SELECT tracks.*, origins.* EXCLUDE (artist_key), 'no_match' AS match_method FROM tracks LEFT JOIN origins ON false"""


def featured_artist_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's origin, falling back to the lead artist when a credit with featured artists has no match."""
    return origins.rematch_lead_artists(
        tracks_in(spark, data_dir), origins_in(spark, data_dir)
    )


LEAD_ARTIST_PLACES_SQL = f"""{WITH_MATCHED_SQL},
credits AS (SELECT *, string_split_regex(artist_key, ' (feat|ft|featuring)( |$)')[1] AS lead_key FROM matched)
SELECT track_id, lead_key, country, area, match_method FROM credits WHERE match_method = 'mb_artist_key'
UNION ALL
SELECT track_id, lead_key, o.country, o.area, if(coalesce(o.country, o.area) IS NULL, 'no_match', 'mb_lead_key')
FROM credits LEFT JOIN origins o ON lead_key = o.artist_key WHERE match_method = 'no_match'"""
