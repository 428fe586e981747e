"""Queries on raw catalogue records, delivered CSV files and API response logs."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.analytics.profiling import infer_types
from cratehouse.operators import deliveries, responses, worklists
from cratehouse.plans import extract
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.layers import DECADE_SQL, NUMBER_SQL, repeat_sql
from cratehouse.schemas import CATALOG_FIELDS, REQUEST_KEYS
from cratehouse.sources.catalog_csv import export_sample, read_catalog
from cratehouse.sources.inputs import read_input


def export_csv_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 1,000 catalogue records to a single CSV file and read them back unchanged."""
    sample_dir = Lakehouse.scratch(spark).path("samples/catalog")
    export_sample(read_input(spark, data_dir, "raw_tracks"), sample_dir)
    return read_catalog(spark, sample_dir)


FIRST_RECORDS_SQL = "SELECT * FROM raw_tracks ORDER BY row_idx LIMIT 1000"


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full raw records to bronze, partitioned by decade, and read them back with the partition column."""
    lakehouse = Lakehouse.scratch(spark)
    extract.store_bronze(lakehouse, read_input(spark, data_dir, "raw_tracks"))
    return lakehouse.bronze.read()


BRONZE_RECORDS_SQL = f"SELECT *, {DECADE_SQL} AS decade FROM raw_tracks"


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each catalogue column's type from all records and count its values by type."""
    return infer_types(read_input(spark, data_dir, "raw_tracks"))


FIELD_TYPES_SQL = f"""
WITH kinds AS (
    SELECT column_name, CASE
        WHEN value IS NULL THEN 'null'
        WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN {NUMBER_SQL.format("value")} IS NOT NULL THEN 'decimal'
        ELSE 'text' END AS kind
    FROM raw_tracks UNPIVOT INCLUDE NULLS (value FOR column_name IN ({repeat_sql('"{0}"', CATALOG_FIELDS)}))
), counts AS (
    SELECT column_name, {repeat_sql("count(*) FILTER (kind = '{0}') AS n_{0}", ("null", "integer", "decimal", "text"))}
    FROM unnest({list(CATALOG_FIELDS)}) AS fields(column_name) LEFT JOIN kinds USING (column_name) GROUP BY column_name
)
SELECT column_name,
    if(n_text > 0 OR n_integer + n_decimal = 0, 'string', if(n_decimal > 0, 'double', 'bigint')) AS inferred_type,
    n_null, n_integer, n_decimal, n_text
FROM counts"""


def parse_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered record's parse status and fields, and also write malformed records to quarantine."""
    deliveries_df = read_input(spark, data_dir, "csv_deliveries")
    malformed_df = deliveries.get_rejected_records(
        deliveries.parse_records(deliveries_df)
    )
    Lakehouse.scratch(spark).quarantine.upsert(
        deliveries.deduplicate_records(malformed_df)
    )
    parsed_df = deliveries.parse_records(deliveries.deduplicate_records(deliveries_df))
    return parsed_df.select("record_id", "status", *CATALOG_FIELDS)


_FIELD_COLUMNS_SQL = ", ".join(
    f"""if(status = 'ok', nullif(fields[{position + 1}], ''), NULL) AS "{name}" """
    for name, position in deliveries.FIELD_POSITIONS.items()
)

DELIVERED_RECORDS_SQL = rf"""
WITH spelt AS (
    SELECT DISTINCT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS parts FROM csv_deliveries
), split AS (
    SELECT *, [if(part[1] = '"', replace(part[2:-2], '""', '"'), part) FOR part IN parts] AS fields, CASE
        WHEN line IS NULL OR len(parts) <> 20 OR array_to_string(parts, ',') <> line THEN 'malformed'
        WHEN parts[4] IN ('track_id', '"track_id"') THEN 'header'
        ELSE 'ok' END AS status
    FROM spelt
)
SELECT record_id, file_name, landed_at, status, {_FIELD_COLUMNS_SQL} FROM split"""

PARSED_DELIVERIES_SQL = (
    f"SELECT * EXCLUDE (file_name, landed_at) FROM ({DELIVERED_RECORDS_SQL})"
)


def lookup_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 200 artist names and 500 track ids to send to the rate-limited APIs in one run."""
    return worklists.build_worklists(read_input(spark, data_dir, "raw_tracks"))


WORKLISTS_SQL = """
SELECT 'artist' AS kind, CAST(row_number() OVER (ORDER BY artist_name) AS INTEGER) AS position, artist_name AS value
FROM (SELECT DISTINCT artist_name FROM raw_tracks WHERE artist_name IS NOT NULL) QUALIFY position <= 200
UNION ALL
SELECT 'track', CAST(row_number() OVER (ORDER BY row_idx) AS INTEGER) AS position, track_id
FROM raw_tracks WHERE track_id IS NOT NULL QUALIFY position <= 500"""


def track_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all track ids, in file order, into request batches of 40."""
    return worklists.batch_track_ids(read_input(spark, data_dir, "raw_tracks"))


TRACK_ID_BATCHES_SQL = """
SELECT (position - 1) // 40 AS batch, CAST(count(*) AS INTEGER) AS n_ids,
    string_agg(track_id, ',' ORDER BY position) AS track_ids
FROM (SELECT track_id, row_number() OVER (ORDER BY row_idx) AS position FROM raw_tracks WHERE track_id IS NOT NULL)
GROUP BY batch"""


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome (done, retry or failed) of each lookup key sent to an API."""
    return responses.get_lookup_outcomes(
        {log: read_input(spark, data_dir, log) for log in REQUEST_KEYS}
    )


_ATTEMPTS_SQL = " UNION ".join(
    f"SELECT '{log}' AS service, {key} AS lookup_key, request_id, fetched_at, http_status FROM {log}"
    for log, key in REQUEST_KEYS.items()
)

LOOKUP_OUTCOMES_SQL = f"""
SELECT service, lookup_key, count(*) AS n_attempts, last(http_status ORDER BY fetched_at, request_id) AS last_status,
    CASE WHEN bool_or(http_status = 200) THEN 'done'
        WHEN (last_status = 429 OR last_status >= 500) AND n_attempts < 5 THEN 'retry'
        ELSE 'failed' END AS outcome
FROM ({_ATTEMPTS_SQL}) GROUP BY service, lookup_key"""


def extract_artist_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first search result for each catalogue artist as JSON Lines and read it back."""
    lakehouse = Lakehouse.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_tracks")
    searches_df = read_input(spark, data_dir, "artist_searches")
    extract.store_artist_origins(lakehouse, raw_df, searches_df)
    return extract.read_artist_origins(lakehouse)


_LATEST_DOCUMENTS_SQL = """
SELECT DISTINCT ON ({key}) {key}, if(json_valid(body), body, NULL) AS document FROM {log} WHERE http_status = 200
ORDER BY {key}, fetched_at DESC, request_id DESC"""

ARTIST_ORIGINS_SQL = f"""
SELECT artist_name, hit ->> 'id' AS mb_artist_mbid, hit ->> 'name' AS mb_name, hit ->> 'country' AS country,
    hit ->> '$.area.name' AS area, hit ->> '$."begin-area".name' AS begin_area, hit ->> 'type' AS type
FROM (
    SELECT artist_name, json_extract(document, '$."artist-list"[0]') AS hit
    FROM ({_LATEST_DOCUMENTS_SQL.format(log="artist_searches", key="artist_name")})
)
WHERE json_type(hit) = 'OBJECT' AND artist_name IN (SELECT artist_name FROM raw_tracks)"""


def resolve_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feature API's batch responses into one row per resolved track."""
    return responses.parse_resolved_items(
        read_input(spark, data_dir, "track_resolutions")
    ).drop("fetched_at")


TIMED_ITEMS_SQL = """
WITH documents AS (
    SELECT DISTINCT request_id, fetched_at, if(json_valid(body), body, NULL) AS document
    FROM track_resolutions WHERE http_status = 200
), arrays AS (
    SELECT *, json_extract(coalesce(json_extract(document, '$.content'), document), '$[*]') AS items FROM documents
), items AS (
    SELECT *, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_position FROM arrays
)
SELECT request_id, item_position, item ->> 'id' AS resource_id, item ->> 'href' AS href,
    string_split(string_split(href, '?')[1], '/')[-1] AS track_id, fetched_at
FROM items WHERE resource_id <> ''"""

RESOLVED_ITEMS_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({TIMED_ITEMS_SQL})"


def extract_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature record for each resolved track as JSON Lines and read it back."""
    lakehouse = Lakehouse.scratch(spark)
    resolutions_df = read_input(spark, data_dir, "track_resolutions")
    extract.store_live_features(
        lakehouse, resolutions_df, read_input(spark, data_dir, "feature_responses")
    )
    return extract.read_live_features(lakehouse)


LIVE_FEATURES_SQL = f"""
SELECT request_id, item_position, resource_id AS reccobeats_id, href AS spotify_href,
    {repeat_sql("TRY_CAST(CAST(json_extract(document, '$.{0}') AS VARCHAR) AS DOUBLE) AS {0}")}
FROM ({RESOLVED_ITEMS_SQL})
JOIN ({_LATEST_DOCUMENTS_SQL.format(log="feature_responses", key="resource_id")}) USING (resource_id)
WHERE json_type(document) = 'OBJECT'"""
