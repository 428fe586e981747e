"""Select and batch the keys to request from the web services."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from cratehouse.operators.numbering import add_row_numbers
from cratehouse.operators.ranking import top_k_rows

# Per-run quotas for the rate-limited services, and the maximum number of track IDs per request.
ARTISTS_PER_RUN = 200
TRACKS_PER_RUN = 500
IDS_PER_REQUEST = 40


def get_artist_names(records: DataFrame) -> DataFrame:
    """Return the distinct non-null artist names in the raw records without normalizing them."""
    return records.select("artist_name").filter(isnotnull("artist_name")).distinct()


def get_track_ids(records: DataFrame) -> DataFrame:
    """Return ``row_idx`` and ``track_id`` for every raw record with a non-null ID."""
    return records.select("row_idx", "track_id").filter(isnotnull("track_id"))


def build_worklists(
    records: DataFrame, n_artists: int = ARTISTS_PER_RUN, n_tracks: int = TRACKS_PER_RUN
) -> DataFrame:
    """Select one run's keys: the first ``n_artists`` names in sort order and first ``n_tracks`` IDs in file order."""
    artists = top_k_rows(get_artist_names(records), ["artist_name"], n_artists)
    tracks = top_k_rows(get_track_ids(records), ["row_idx"], n_tracks)
    worklists = artists.select(lit("artist"), "position", "artist_name").union(
        tracks.select(lit("track"), "position", "track_id")
    )
    return worklists.toDF("kind", "position", "value")


def batch_track_ids(records: DataFrame, batch_size: int = IDS_PER_REQUEST) -> DataFrame:
    """Group track IDs into comma-separated batches numbered from 0, preserving file order and duplicates."""
    # Duplicate records are interchangeable. Breaking ties by input split spreads a hot key across range partitions.
    track_ids = get_track_ids(records).withColumn("split", spark_partition_id())
    numbered = add_row_numbers(track_ids, ["row_idx", "split"], "position")
    ordered_ids = sort_array(collect_list(struct("position", "track_id"))).track_id
    return numbered.groupBy(
        floor((col("position") - 1) / batch_size).alias("batch")
    ).agg(
        count("*").cast("int").alias("n_ids"),
        array_join(ordered_ids, ",").alias("track_ids"),
    )


def batch_pending_ids(
    pending_ids: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Group distinct pending track IDs into comma-separated batches whose IDs have the same ``attempts_left``."""
    numbered = add_row_numbers(
        pending_ids, ["attempts_left", "track_id"], "position", after=-1
    )
    batches = numbered.groupBy("attempts_left", floor(col("position") / batch_size))
    return batches.agg(
        array_join(sort_array(collect_list("track_id")), ",").alias("track_ids")
    )
