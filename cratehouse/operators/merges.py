"""Change detection for upserts into a stored table. Unchanged rows are never written."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, to_date, when

from cratehouse.functions.predicates import any_of
from cratehouse.operators.cleaning import deduplicate_listings, cast_to_silver_schema
from cratehouse.operators.origins import ORIGIN_COLUMNS, has_location


def detect_changes(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    should_update: Callable[[Column], Column],
) -> DataFrame:
    """Return the incoming inserts and updates, with the ``previous`` stored row and the ``change`` type.

    Both inputs must have one row per key. ``should_update`` takes the stored row as a struct and returns the update
    condition over the incoming columns. ``stored`` only needs to contain the rows for the incoming keys.
    """
    joined = incoming.join(
        stored.select(key, struct(*stored.columns).alias("previous")), key, "left"
    )
    previous = col("previous")
    change_type = when(previous[key].isNull(), "inserted").when(
        should_update(previous), "updated"
    )
    return joined.select(
        *incoming.columns, previous, change_type.alias("change")
    ).filter(isnotnull("change"))


def label_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Label each row of a merged table with its ``change`` type: inserted, updated or kept."""
    return table.join(changes.select(key, "change"), key, "left").fillna(
        "kept", "change"
    )


def is_more_popular(stored: Column) -> Column:
    """Check whether the incoming track is more popular than the stored one; null ranks below any number."""
    return isnotnull("popularity") & (
        stored.popularity.isNull() | (col("popularity") > stored.popularity)
    )


def is_better_listing(stored: Column) -> Column:
    """Check whether the incoming track is more popular than the stored one, or ties and comes earlier in the file."""
    wins_tie = col("popularity").eqNullSafe(stored.popularity) & (
        col("row_idx") < stored.row_idx
    )
    return is_more_popular(stored) | wins_tie


def is_other_place(stored: Column) -> Column:
    """Check whether the incoming origin differs from the stored one. It must have a location so coverage can't shrink."""
    return has_location() & any_of(
        ~col(name).eqNullSafe(stored[name]) for name in ORIGIN_COLUMNS
    )


def is_later_poll(stored: Column) -> Column:
    """Check whether the incoming poll is more recent than the stored one."""
    return struct("polled_at", "poll_id") > struct(stored.polled_at, stored.poll_id)


def get_delivered_tracks(parsed: DataFrame) -> DataFrame:
    """Return the most popular record per delivered track, cast to the silver schema. Ties go to the first record."""
    return cast_to_silver_schema(deduplicate_listings(parsed, tie_break="record_id"))


def with_latest_poll(fact: DataFrame, latest_polls: DataFrame) -> DataFrame:
    """Add each track's latest ``poll`` (popularity and day) to the popularity fact; null if it predates the fact row."""
    poll = struct("popularity", to_date("polled_at").alias("day")).alias("poll")
    joined = fact.join(
        latest_polls.select(col("track_id").alias("track_sk"), poll), "track_sk", "left"
    )
    return joined.withColumn(
        "poll", when(col("poll.day") >= col("snapshot_date"), col("poll"))
    )


def detect_popularity_changes(fact: DataFrame, latest_polls: DataFrame) -> DataFrame:
    """Return the popularity fact rows changed by the latest polls, with their updated values."""
    has_changed = struct("poll.popularity", "poll.day") != struct(
        "spotify_popularity", "snapshot_date"
    )
    outdated = with_latest_poll(fact, latest_polls).filter(
        isnotnull("poll") & has_changed
    )
    new_values = {
        "spotify_popularity": col("poll.popularity"),
        "snapshot_date": col("poll.day"),
    }
    return outdated.withColumns(new_values).drop("poll")
