"""Tests that tracks with hot artist keys are joined to their origins without being shuffled."""

import pytest
from pyspark.sql.functions import col, when

from cratehouse.operators.joins import lookup_join
from cratehouse.operators.origins import ORIGIN_COLUMNS, attach_origins
from tests.support import (
    LARGE_DATA_SETTINGS,
    recorded_stages,
    collect_sorted_rows,
    settings,
)

N_TRACKS = 60_000


@pytest.fixture
def credits(spark):
    artist_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(N_TRACKS).select(
        col("id").alias("track_id"), artist_key.alias("artist_key")
    )


@pytest.fixture
def origins(spark):
    return spark.range(900).select(
        *[col("id").alias(name) for name in ("artist_key", *ORIGIN_COLUMNS)]
    )


def test_hot_and_null_artist_keys_are_not_shuffled(spark, credits, origins):
    with settings(spark, LARGE_DATA_SETTINGS), recorded_stages(spark) as stages:
        joined_rows = collect_sorted_rows(
            attach_origins(credits, origins), "track_id", "country"
        )
    assert joined_rows == collect_sorted_rows(
        credits.join(origins, "artist_key", "left"), "track_id", "country"
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < N_TRACKS / 2


def test_scan_twice_matches_inner_join_with_duplicate_lookup_keys(
    spark, credits, origins
):
    duplicated_origins_df = origins.union(origins)
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup_join(
            credits,
            duplicated_origins_df,
            ["artist_key"],
            spread_by=["track_id"],
            how="inner",
            scan_twice=True,
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            credits.join(duplicated_origins_df, "artist_key")
        )
