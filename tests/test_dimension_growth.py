"""Tests for incremental inserts into large dimension tables."""

from cratehouse.plans.load import build_warehouse, extend_warehouse
from cratehouse.runtime import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    recorded_stages,
    collect_sorted_rows,
    settings,
    tracks,
)


def test_adding_artists_does_not_shuffle_dimension_into_single_partition(spark, house):
    n_artists = 20_000
    build_warehouse(
        house,
        materialize(
            tracks(
                spark, *[{"artist_key": f"a{number}"} for number in range(n_artists)]
            )
        ),
    )
    new_tracks_df = materialize(tracks(spark, {"track_id": "new", "artist_key": "a"}))
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ), recorded_stages(spark) as stages:
        extend_warehouse(house, new_tracks_df)
    assert (
        max(stage.shuffleReadRecords() for stage in stages if stage.numTasks() == 1)
        < n_artists / 10
    )
    assert collect_sorted_rows(
        house.gold["dim_artist"].read().filter("artist_key = 'a'"), "artist_sk"
    ) == [(n_artists + 1,)]
