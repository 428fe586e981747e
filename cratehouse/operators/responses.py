"""Parse stored API request logs into DataFrames. A malformed response affects only its own key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    max_by,
    parse_json,
    posexplode,
    struct,
    substring_index,
    to_json,
    to_variant_object,
    try_variant_get,
    variant_get,
    when,
)

from cratehouse.functions.evaluation import evaluate_once
from cratehouse.functions.json_values import (
    as_array,
    as_map,
    as_number,
    parse_document,
    text_at,
)
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.operators.reshaping import union_all
from cratehouse.schemas import FEATURES, REQUEST_KEYS
from cratehouse.sources.services import MAX_ATTEMPTS, is_transient

# Maps each artist lookup column to its JSON path in a search hit.
ARTIST_HIT_JSON_PATHS = {
    "mb_artist_mbid": "$.id",
    "mb_name": "$.name",
    "country": "$.country",
    "area": "$.area.name",
    "begin_area": "$['begin-area'].name",
    "type": "$.type",
}

# Fields copied from the resolved item into a stored feature record, and the key reserved for metadata.
ITEM_FIELD_MAPPING = {"reccobeats_id": "resource_id", "spotify_href": "href"}
ITEM_METADATA_KEY = "_resolved_item"


def is_successful() -> Column:
    """Check whether a request returned HTTP 200, regardless of the response body."""
    return col("http_status") == 200


def get_latest_successes(request_log: DataFrame, key: str) -> DataFrame:
    """Return the latest successful request for each key."""
    return first_row_per_key(
        request_log.filter(is_successful()),
        [key],
        [desc("fetched_at"), desc("request_id")],
    )


def artist_origins(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Build the artist lookup from the first hit of the latest successful search per artist name in ``records``."""
    artist_names = records.select("artist_name").distinct()
    responses = get_latest_successes(searches, "artist_name").join(
        artist_names, "artist_name", "left_semi"
    )
    document = parse_document(responses.sparkSession, "body")
    hits = as_array(try_variant_get(document, "$['artist-list']", "variant"))
    first_hits = responses.select(
        "artist_name", explode(F.slice(hits, 1, 1)).alias("hit")
    )
    fields = [
        text_at(col("hit"), path).alias(name)
        for name, path in ARTIST_HIT_JSON_PATHS.items()
    ]
    return first_hits.filter(as_map(col("hit")).isNotNull()).select(
        "artist_name", *fields
    )


def parse_resolved_items(resolutions: DataFrame) -> DataFrame:
    """Parse the feature service's batch responses into one row per item with an ID, including the request time.

    Each response holds an array, either at the top level or under ``content``. Positions are 1-based and assigned
    before items without an ID are dropped.
    """
    responses = (
        resolutions.filter(is_successful())
        .select("request_id", "fetched_at", "body")
        .distinct()
    )
    documents = responses.withColumn(
        "document", parse_document(responses.sparkSession, "body")
    )
    content = coalesce(try_variant_get("document", "$.content", "variant"), "document")
    items = documents.select(
        "request_id", "fetched_at", posexplode(as_array(content)).alias("index", "item")
    )
    href = text_at(col("item"), "$.href")
    return items.select(
        "request_id",
        (col("index") + 1).alias("item_position"),
        text_at(col("item"), "$.id").alias("resource_id"),
        href.alias("href"),
        substring_index(substring_index(href, "?", 1), "/", -1).alias("track_id"),
        "fetched_at",
    ).filter(col("resource_id") != "")


def attach_feature_records(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each item's latest successful detail response as a ``record`` map; drop items without a JSON object."""
    bodies = get_latest_successes(responses, "resource_id").select(
        "resource_id", "body"
    )
    joined = lookup_join(
        items, bodies, ["resource_id"], spread_by=items.columns, how="inner"
    )
    record = as_map(parse_document(joined.sparkSession, "body"))
    return joined.select(*items.columns, evaluate_once(record).alias("record")).filter(
        isnotnull("record")
    )


def extract_feature_columns() -> list[Column]:
    """Extract the six feature columns from ``record``. Fields that are missing or not JSON numbers become null."""
    return [as_number(col("record")[feature]).alias(feature) for feature in FEATURES]


def features_to_json_lines(records: DataFrame) -> DataFrame:
    """Serialize feature records to JSON Lines, preserving unknown fields and adding the item's ID and href.

    The item's request ID and position are nested under ``ITEM_METADATA_KEY``, along with any original fields whose
    names conflict with the added ones.
    """
    added_names = [*ITEM_FIELD_MAPPING, ITEM_METADATA_KEY]
    original_fields = map_filter("record", lambda name, _: ~name.isin(added_names))
    conflicting_fields = map_filter(
        "record", lambda name, _: name.isin(added_names)
    ).alias("displaced")
    metadata = struct("request_id", "item_position", conflicting_fields).alias(
        ITEM_METADATA_KEY
    )
    added_fields = struct(
        *[col(column).alias(name) for name, column in ITEM_FIELD_MAPPING.items()],
        metadata,
    )
    return records.select(
        to_json(
            map_concat(original_fields, as_map(to_variant_object(added_fields)))
        ).alias("value")
    )


def features_from_json_lines(lines: DataFrame) -> DataFrame:
    """Parse :func:`features_to_json_lines` output into the request ID, item position, ID, href and six features."""
    record = col("record")
    return lines.select(as_map(parse_json("value")).alias("record")).select(
        variant_get(record[ITEM_METADATA_KEY], "$.request_id", "long").alias(
            "request_id"
        ),
        variant_get(record[ITEM_METADATA_KEY], "$.item_position", "int").alias(
            "item_position"
        ),
        *[record[name].cast("string").alias(name) for name in ITEM_FIELD_MAPPING],
        *extract_feature_columns(),
    )


def get_lookup_outcomes(request_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each key in the named request logs as ``done``, eligible for ``retry`` or permanently ``failed``."""
    attempts = union_all(
        request_log.select(
            lit(service).alias("service"),
            col(REQUEST_KEYS[service]).alias("lookup_key"),
            "request_id",
            "fetched_at",
            "http_status",
        )
        for service, request_log in request_logs.items()
    )
    return get_outcomes_by_key(attempts, "service", "lookup_key")


def get_outcomes_by_key(attempts: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate attempts and return ``n_attempts``, ``last_status`` and ``outcome`` for each key."""
    distinct_attempts = attempts.select(
        *keys, "request_id", "fetched_at", "http_status"
    ).distinct()
    key_stats = distinct_attempts.groupBy(*keys).agg(
        count("*").alias("n_attempts"),
        max_by("http_status", struct("fetched_at", "request_id")).alias("last_status"),
        bool_or(is_successful()).alias("answered"),
    )
    is_retryable = is_transient(col("last_status")) & (col("n_attempts") < MAX_ATTEMPTS)
    outcome = (
        when(col("answered"), "done").when(is_retryable, "retry").otherwise("failed")
    )
    return key_stats.withColumn("outcome", outcome).drop("answered")
