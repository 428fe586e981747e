"""Incrementally join the stream of resolved ids to the stream of feature service responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
)

from cratehouse.functions.json_values import as_map, parse_document
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.reshaping import union_all
from cratehouse.operators.responses import parse_resolved_items, is_successful
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.schemas import INT, LONG, TEXT, TIMESTAMP, schema
from cratehouse.streaming.jobs import (
    StreamJob,
    foreach_batch_writer,
    stage_batch,
    start,
)

MAX_WAIT_SECONDS = 3600

ITEMS_SCHEMA = schema(
    request_id=LONG, item_position=INT, resource_id=TEXT, fetched_at=TIMESTAMP
)
RESPONSES_SCHEMA = schema(response_id=LONG, resource_id=TEXT, fetched_at=TIMESTAMP)
PAIRS_SCHEMA = schema(ITEMS_SCHEMA, response_id=LONG, wait_seconds=LONG)


def pair_feature_responses(
    house: Lakehouse,
    resolutions: DataFrame,
    responses: DataFrame,
    interval: str | None = None,
) -> StreamJob:
    """Pair each resolved item with its first valid response within an hour, or with nulls while it is unmatched.

    Either side may arrive arbitrarily late, so a watermarked stream-stream join would drop rows. Instead, the ids and
    timestamps of both sides are stored, and each batch rejoins only the items close in time to its own events. Rows
    are stored with a numeric time bucket (``span``), so Parquet statistics let a batch skip files from other days.
    """
    responses_table = house.keyed_table(
        "silver/feature_answers", schema(RESPONSES_SCHEMA, span=LONG), "response_id"
    )
    pairs_table = house.keyed_table(
        "silver/feature_pairs",
        schema(PAIRS_SCHEMA, span=LONG),
        "request_id",
        "item_position",
    )

    def pair_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_items = parse_resolved_items(
            batch_df.filter(isnotnull("track_ids"))
        ).select(*ITEMS_SCHEMA.names)
        batch_responses = get_valid_responses(batch_df.filter(isnotnull("resource_id")))
        events = stage_batch(
            house, "feature_pairs", union_all([batch_items, batch_responses])
        )
        responses_table.upsert(
            events.filter(isnotnull("response_id")).select(
                *RESPONSES_SCHEMA.names, _time_bucket().alias("span")
            ),
            batch_id,
        )

        # A response can match items in its own or the previous time bucket; those items in turn look one bucket ahead.
        in_range = _in_event_time_range(events)
        stored_items = pairs_table.read_some(
            lambda df: _filter_to_nearby_buckets(
                df.filter(in_range), events, span_offsets=[-1, 0]
            )
        )
        stored_responses = responses_table.read_some(
            lambda df: _filter_to_nearby_buckets(
                df.filter(in_range), events, span_offsets=[-1, 0, 1]
            )
        )
        items = (
            union_all([events.filter(isnull("response_id")), stored_items])
            .select(*ITEMS_SCHEMA.names)
            .distinct()
        )
        pairs_table.upsert(
            join_earliest_responses(items, stored_responses).withColumn(
                "span", _time_bucket()
            ),
            batch_id,
        )

    writer = foreach_batch_writer(union_all([resolutions, responses]), pair_batch)
    query = start(house, "feature_pairs", writer, interval)
    return StreamJob(
        [query], lambda: pairs_table.read_or_empty().drop("fetched_at", "span")
    )


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct successful responses whose body is a JSON object."""
    valid_df = responses.filter(
        is_successful()
        & as_map(parse_document(responses.sparkSession, "body")).isNotNull()
    )
    return valid_df.select(
        col("request_id").alias("response_id"), "resource_id", "fetched_at"
    ).distinct()


def join_earliest_responses(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each item to the earliest response for its resource within the following hour.

    This forward as-of join avoids a per-resource cross product. Both sides are unioned into one timeline of distinct
    timestamps and scanned in descending order. The timeline is partitioned into buckets of ``MAX_WAIT_SECONDS``, and
    each response is replicated into the previous bucket, so window partitions stay small even for a hot key.
    """
    event_time = col("fetched_at")
    bucket = _time_bucket()
    item_events = items.select(
        "resource_id", event_time, bucket.alias("span"), lit(True).alias("asked")
    )
    response = struct(event_time.alias("at"), "response_id").alias("answer")
    response_events = responses.select(
        "resource_id",
        event_time,
        explode(array(bucket, bucket - 1)).alias("span"),
        response,
    )

    by_timestamp = union_all([item_events, response_events]).groupBy(
        "resource_id", "span", event_time
    )
    timeline_df = by_timestamp.agg(
        F.max("asked").alias("asked"), F.min("answer").alias("answer")
    )
    lookahead_window = Window.partitionBy("resource_id", "span").orderBy(
        event_time.desc()
    )
    next_response_df = timeline_df.withColumn(
        "answer", F.min("answer").over(lookahead_window)
    ).filter("asked")

    wait_time = col("answer.at") - event_time
    within_tolerance_df = next_response_df.filter(
        wait_time <= make_dt_interval(secs=lit(MAX_WAIT_SECONDS))
    )
    matches_df = within_tolerance_df.select(
        "resource_id",
        event_time,
        "answer.response_id",
        wait_time.cast(LONG).alias("wait_seconds"),
    )
    joined_df = lookup_join(
        items,
        matches_df,
        ["resource_id", "fetched_at"],
        spread_by=["request_id", "item_position"],
    )
    return joined_df.select(*PAIRS_SCHEMA.names)


def _time_bucket() -> Column:
    return floor(
        (col("fetched_at") - lit("1970-01-01").cast(TIMESTAMP)).cast(LONG)
        / MAX_WAIT_SECONDS
    )


def _in_event_time_range(events: DataFrame) -> Column:
    """Build a predicate for rows within one bucket of the events' time range. Rows with a null ``span`` always pass."""
    min_bucket, max_bucket = events.agg(
        F.min(_time_bucket()) - 1, F.max(_time_bucket()) + 1
    ).first()
    return isnull("span") | col("span").between(lit(min_bucket), lit(max_bucket))


def _filter_to_nearby_buckets(
    stored_df: DataFrame, events: DataFrame, span_offsets: list[int]
) -> DataFrame:
    """Return the stored rows that match an event's resource and its time bucket shifted by any of ``span_offsets``."""
    nearby_buckets = explode(
        array(*[_time_bucket() + offset for offset in span_offsets])
    ).alias("span")
    keys_df = events.select("resource_id", nearby_buckets).distinct()
    bucketed_df = stored_df.withColumn("span", _time_bucket())
    return lookup_join(
        bucketed_df, keys_df, keys_df.columns, spread_by=stored_df.columns, how="inner"
    ).select(stored_df.columns)
