"""Transformations for live popularity polls, the ISRCs they report, and external audience metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from cratehouse.functions.evaluation import evaluate_once
from cratehouse.functions.names import song_key, valid_isrc
from cratehouse.functions.statistics import total
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.schemas import POPULARITY_RANGE


def filter_valid_polls(polls: DataFrame) -> DataFrame:
    """Keep polls whose popularity is within the valid range, which excludes error codes."""
    return polls.filter(col("popularity").between(*POPULARITY_RANGE))


def latest_polls(polls: DataFrame, per: tuple[str, ...] = ("track_id",)) -> DataFrame:
    """Return the latest valid poll for each ``per`` key (the track by default), by event time rather than arrival time."""
    return first_row_per_key(
        filter_valid_polls(polls), per, [desc("polled_at"), desc("poll_id")]
    )


def build_popularity_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's end-of-day popularity; ``valid_to`` is exclusive.

    Polls are first deduplicated to one per track and day, so window size doesn't grow with polling frequency.
    """
    daily_polls = latest_polls(
        polls.withColumn("day", to_date("polled_at")), per=("track_id", "day")
    )
    window = Window.partitionBy("track_id").orderBy("day")
    with_previous = daily_polls.select(
        "track_id",
        "day",
        "popularity",
        lag("popularity").over(window).alias("day_before"),
        row_number().over(window).alias("nth_day"),
        count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("n_days"),
    )
    period_starts = with_previous.filter(
        ~col("popularity").eqNullSafe(col("day_before"))
    )
    next_start = coalesce(lead("nth_day").over(window), col("n_days") + 1)
    return period_starts.select(
        "track_id",
        col("day").alias("valid_from"),
        lead("day").over(window).alias("valid_to"),
        "popularity",
        (next_start - col("nth_day")).cast("int").alias("n_days"),
    )


def summarize_isrcs(polls: DataFrame) -> DataFrame:
    """Return each polled track's latest valid ``isrc``, with counts of distinct valid ISRCs and invalid reports."""
    reports = polls.select("poll_id", "track_id", "polled_at", "isrc").distinct()
    isrc_stats = reports.groupBy("track_id", valid_isrc(col("isrc")).alias("code")).agg(
        F.max(struct("polled_at", "poll_id")).alias("last_seen"),
        count("isrc").alias("n_reports"),
    )
    return isrc_stats.groupBy("track_id").agg(
        max_by("code", when(isnotnull("code"), col("last_seen"))).alias("isrc"),
        count("code").alias("n_codes"),
        total(when(isnull("code"), col("n_reports"))).alias("n_invalid"),
    )


def get_latest_isrcs(polls: DataFrame) -> DataFrame:
    """Return only ``track_id`` and ``isrc`` as in :func:`summarize_isrcs`, for tracks with a valid ISRC, in one shuffle."""
    with_isrc = polls.withColumn("isrc", valid_isrc(col("isrc"))).filter(
        isnotnull("isrc")
    )
    return first_row_per_key(
        with_isrc, ["track_id"], [desc("polled_at"), desc("poll_id")]
    ).select("track_id", "isrc")


def attach_audience(tracks: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``listeners`` and ``playcount`` to each track from the latest reading for its artist and title, if any."""
    join_key = song_key(col("artist_name"), col("track_name"))
    valid = (
        readings.filter(col("listeners") >= 0)
        .withColumn("song", evaluate_once(join_key))
        .filter(col("song") != "")
    )
    latest = first_row_per_key(
        valid, ["song"], [desc("fetched_at"), desc("reading_id")]
    )
    playcount = when(col("playcount") >= 0, col("playcount")).alias("playcount")
    audience_metrics = latest.select("song", "listeners", playcount)
    return lookup_join(
        tracks.withColumn("song", join_key),
        audience_metrics,
        ["song"],
        spread_by=["track_id"],
    ).drop("song")
