"""Aggregate daily popularity per genre from the stream of live polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    to_date,
    try_divide,
    when,
)

from cratehouse.functions.statistics import total
from cratehouse.operators.popularity import filter_valid_polls
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.runtime import materialize
from cratehouse.schemas import DATE, LONG, TEXT, schema
from cratehouse.streaming.deduplication import deduplicate_stream
from cratehouse.streaming.jobs import (
    StreamJob,
    add_to_totals,
    foreach_batch_writer,
    stage_batch,
    start,
)

LATE_AFTER_HOURS = 48
DAY_TOTALS_SCHEMA = schema(
    day=DATE, genre=TEXT, n_polls=LONG, popularity_sum=LONG, n_late=LONG
)


def follow_genre_popularity(
    house: Lakehouse, polls: DataFrame, tracks: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain the mean popularity per day and genre, counting polls received over 48 hours late separately.

    Lateness is based on ``polled_at`` and ``received_at``, not a watermark, so it is independent of batch boundaries.
    Polls are pre-aggregated per track and day, so a frequently polled track doesn't skew the join to the tracks.
    Track genres are read once, when the job starts.
    """
    totals_table = house.keyed_table(
        "gold/genre_popularity", DAY_TOTALS_SCHEMA, "day", "genre"
    )
    track_genres = materialize(
        tracks.filter(isnotnull("genre")).select("track_id", "genre")
    )
    is_late = col("received_at") - col("polled_at") > make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        track_totals = batch_df.groupBy(
            "track_id", to_date("polled_at").alias("day")
        ).agg(
            count_if(~is_late).alias("n_polls"),
            total(when(~is_late, col("popularity"))).alias("popularity_sum"),
            count_if(is_late).alias("n_late"),
        )
        increments_df = (
            stage_batch(house, "genre_popularity", track_totals)
            .join(track_genres, "track_id")
            .drop("track_id")
        )
        add_to_totals(totals_table, increments_df, batch_id)

    def read_daily_popularity() -> DataFrame:
        mean_popularity = try_divide("popularity_sum", "n_polls").alias(
            "mean_popularity"
        )
        return totals_table.read_or_empty().select(
            "day", "genre", "n_polls", mean_popularity, "n_late"
        )

    writer = foreach_batch_writer(
        deduplicate_stream(filter_valid_polls(polls).drop("isrc"), "poll_id"),
        aggregate_batch,
    )
    return StreamJob(
        [start(house, "genre_popularity", writer, interval)], read_daily_popularity
    )
