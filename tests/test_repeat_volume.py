"""Keys that occur once are shuffled only as hashes. All ids and titles are made up for the tests."""

import pytest
from pyspark.sql.functions import col, md5, sha2

from cratehouse.operators.cleaning import clean_tracks
from cratehouse.operators.quality import count_rows_and_keys
from cratehouse.plans.transform import store_tracks
from cratehouse.runtime import materialize
from tests.support import raw_tracks, recorded_stages, collect_sorted_rows

N_ROWS = 5000


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        {"track_id": str(i % 4900), "popularity": str(i % 3)} for i in range(N_ROWS - 2)
    ]
    hashed_columns = {
        "track_id": sha2("track_id", 256),
        "track_name": md5(col("row_idx").cast("string")),
    }
    return materialize(
        raw_tracks(spark, *rows, {}, {}).withColumns(hashed_columns).coalesce(2)
    )


def test_store_tracks_shuffles_only_duplicate_rows(spark, house, records):
    with recorded_stages(spark) as stages:
        assert store_tracks(house, records) == 4900
    assert collect_sorted_rows(house.tracks.read()) == collect_sorted_rows(
        clean_tracks(records)
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 35 * N_ROWS


def test_count_rows_and_keys_shuffles_only_duplicate_keys(spark, records):
    with recorded_stages(spark) as stages:
        counts = collect_sorted_rows(
            count_rows_and_keys(
                {"full": (records, "track_id"), "empty": (records.limit(0), "track_id")}
            )
        )
    assert counts == [("empty", 0, 0), ("full", N_ROWS, 4900)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 35 * N_ROWS
