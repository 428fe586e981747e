"""What linking entries to tracks sends through shuffles. All names and ids are made up for the test."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, when, xxhash64

from cratehouse.matching.links import link_entries
from tests.support import (
    LARGE_DATA_SETTINGS,
    recorded_stages,
    collect_sorted_rows,
    settings,
)


def test_link_entries_limits_shuffle_bytes_per_track(spark):
    id_col = col("id")
    tracks_df = spark.range(20_000, numPartitions=2).select(
        "id",
        md5(id_col.cast("string")).alias("track_id"),
        lit("Orb").alias("artist_name"),
        F.hex(xxhash64(id_col)).alias("track_name"),
        (id_col * 10).cast("int").alias("duration_ms"),
    )
    entries_df = tracks_df.filter(id_col < 100).select(
        id_col.alias("entry_id"),
        when(id_col < 40, col("track_id")).alias("track_id"),
        lit(None).cast("string").alias("isrc"),
        array("artist_name").alias("artists"),
        col("track_name").alias("title"),
        "duration_ms",
    )
    with settings(spark, LARGE_DATA_SETTINGS), recorded_stages(spark) as stages:
        links_df = link_entries(
            entries_df, tracks_df, entries_df.select("track_id", "isrc")
        )
        assert collect_sorted_rows(links_df.groupBy("match_method").count()) == [
            ("fuzzy", 60),
            ("track_id", 40),
        ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 350 * 20_000
