"""Streaming ingestion and data quality jobs for delivered CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from cratehouse.functions.numbers import parse_number
from cratehouse.operators.cleaning import parse_integer_field, with_decade
from cratehouse.operators.deliveries import (
    STATUS_MALFORMED,
    STATUS_OK,
    has_status,
    parse_records,
    get_rejected_records,
)
from cratehouse.operators.quality import out_of_range
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.schemas import LONG, TEXT, UNIT_FEATURES, schema
from cratehouse.streaming.deduplication import deduplicate_stream
from cratehouse.streaming.jobs import (
    StreamJob,
    add_to_totals,
    foreach_batch_writer,
    stage_batch,
    start,
)

FILE_COUNTS = (
    "n_ok",
    "n_malformed",
    "null_ids",
    "distinct_ids",
    "bad_popularity",
    "bad_features",
)
FILE_TOTALS_SCHEMA = schema(file_name=TEXT, **dict.fromkeys(FILE_COUNTS, LONG))


def ingest_deliveries(
    house: Lakehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Append valid records to bronze, partitioned by decade, and quarantine malformed records.

    Spark's file sink commits each batch exactly once, and the deduplication state drops arbitrarily late duplicates.
    """
    bronze_path = house.delivered.stream_path
    quarantine_path = house.path("quarantine/streamed_deliveries")
    parsed_df = parse_records(deduplicate_stream(deliveries, "record_id"))
    valid_df = with_decade(
        parsed_df.filter(has_status(STATUS_OK)).drop("line", "status")
    )
    malformed_df = deduplicate_stream(
        get_rejected_records(parse_records(deliveries)), "record_id"
    )
    bronze_writer = (
        valid_df.writeStream.format("parquet")
        .partitionBy("decade")
        .option("path", bronze_path)
    )
    quarantine_writer = malformed_df.writeStream.format("parquet").option(
        "path", quarantine_path
    )
    queries = [
        start(house, "bronze", bronze_writer, interval),
        start(house, "quarantine", quarantine_writer, interval),
    ]
    return StreamJob(queries, house.delivered.read)


def watch_delivery_quality(
    house: Lakehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain data quality counts for each delivered file and report whether it ``passed`` the track id checks.

    A file with null or duplicate ids is marked as failed but never stops the stream.
    """
    totals_table = house.keyed_table(
        "gold/delivery_quality", FILE_TOTALS_SCHEMA, "file_name"
    )
    events = deduplicate_stream(
        _build_quality_events(deliveries), "file_name", "record_id", "track_id"
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_aggs = [
            count_if(col("record")[name]).alias(name)
            for name in FILE_COUNTS
            if name != "distinct_ids"
        ]
        counts_df = batch_df.groupBy("file_name").agg(
            *record_aggs, count("track_id").alias("distinct_ids")
        )
        add_to_totals(
            totals_table, stage_batch(house, "delivery_quality", counts_df), batch_id
        )

    def read_quality_report() -> DataFrame:
        duplicate_ids = (col("n_ok") - col("distinct_ids")).alias("duplicate_ids")
        count_cols = [
            duplicate_ids if name == "distinct_ids" else name for name in FILE_COUNTS
        ]
        passed = (col("null_ids") == 0) & (col("duplicate_ids") == 0)
        return (
            totals_table.read_or_empty()
            .select("file_name", *count_cols)
            .withColumn("passed", passed)
        )

    query = start(
        house,
        "delivery_quality",
        foreach_batch_writer(events, aggregate_batch),
        interval,
    )
    return StreamJob([query], read_quality_report)


def _build_quality_events(deliveries: DataFrame) -> DataFrame:
    """Emit two events per delivered row: a ``record`` event with its quality flags and a ``track_id`` event.

    After deduplication, the ``track_id`` events give each file's distinct id count with no extra pass or state.
    """
    numeric_cols = {
        "popularity": parse_integer_field("popularity"),
        **{name: parse_number(col(name)) for name in UNIT_FEATURES},
    }
    quality_flags = struct(
        has_status(STATUS_OK).alias("n_ok"),
        has_status(STATUS_MALFORMED).alias("n_malformed"),
        (has_status(STATUS_OK) & isnull("track_id")).alias("null_ids"),
        out_of_range("popularity").alias("bad_popularity"),
        out_of_range(*UNIT_FEATURES).alias("bad_features"),
    )
    records = (
        parse_records(deliveries)
        .withColumns(numeric_cols)
        .withColumn("record", quality_flags)
    )
    is_record_event = col("of_record")
    return records.withColumn("of_record", explode(lit([True, False]))).select(
        "file_name",
        when(is_record_event, col("record_id")).alias("record_id"),
        when(is_record_event, col("record")).alias("record"),
        when(~is_record_event, col("track_id")).alias("track_id"),
    )
