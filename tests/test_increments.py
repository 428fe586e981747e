"""Tests that incremental merges are idempotent, safe to interrupt, and independent of arrival order."""

from datetime import date, datetime

import pytest

from cratehouse import schemas
from cratehouse.plans import increments, load
from cratehouse.plans.extract import store_bronze
from cratehouse.plans.serving import store_popularity_fact
from cratehouse.plans.transform import store_tracks
from cratehouse.queries.extraction import DELIVERED_RECORDS_SQL
from cratehouse.queries.increments import EXTENDED_FACTS_SQL, MERGED_TRACKS_SQL
from cratehouse.queries.layers import origins_in, build_scratch_warehouse
from cratehouse.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    make_df,
    raw_tracks,
    collect_sorted_rows,
    stop,
    tracks,
)

MERGED_SQL = f"SELECT * EXCLUDE (change) FROM ({MERGED_TRACKS_SQL})"
QUARANTINED_SQL = f"""
SELECT DISTINCT csv_deliveries.*, if(status = 'ok', 'no_track_id', status) AS reason
FROM ({DELIVERED_RECORDS_SQL}) JOIN csv_deliveries USING (record_id) WHERE status <> 'header' AND track_id IS NULL"""


def test_merge_deliveries_is_idempotent(spark, house, odd_dir):
    store_tracks(house, read_input(spark, odd_dir, "raw_tracks"))
    deliveries_df = read_input(spark, odd_dir, "csv_deliveries")
    assert {
        row.change
        for row in increments.merge_deliveries(house, deliveries_df).collect()
    } == {"inserted", "updated"}
    assert increments.merge_deliveries(house, deliveries_df).isEmpty()
    assert_matches_sql(house.tracks.read(), MERGED_SQL, odd_dir)
    assert_matches_sql(house.quarantine.read(), QUARANTINED_SQL, odd_dir)


def test_interrupted_incremental_load_resumes_and_preserves_surrogate_keys(
    spark, odd_dir, monkeypatch
):
    lakehouse = build_scratch_warehouse(spark, odd_dir)
    lakehouse.tracks.replace(lakehouse.tracks_matched.read())
    dimensions = {
        name: set(collect_sorted_rows(table.read()))
        for name, table in lakehouse.gold.items()
        if name.startswith("dim")
    }
    args = (
        lakehouse,
        read_input(spark, odd_dir, "csv_deliveries"),
        origins_in(spark, odd_dir),
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load.star, "track_fact", stop)
        increments.apply_deliveries(*args)
    assert not increments.apply_deliveries(*args).isEmpty()
    assert increments.apply_deliveries(*args).isEmpty()

    assert all(
        original_rows <= set(collect_sorted_rows(lakehouse.gold[name].read()))
        for name, original_rows in dimensions.items()
    )
    keys_df = (
        lakehouse.gold["fact_track"]
        .read()
        .select("track_sk", "artist_sk", "genre_sk", "time_sk", "match_method")
    )
    assert_matches_sql(
        keys_df,
        f"SELECT * EXCLUDE (spotify_popularity) FROM ({EXTENDED_FACTS_SQL})",
        odd_dir,
    )
    assert_matches_sql(
        lakehouse.tracks_matched.read().select(*schemas.TRACKS_SCHEMA.names),
        MERGED_SQL,
        odd_dir,
    )


def test_new_regions_get_next_surrogate_key_and_partially_null_regions_are_reused(
    spark, house
):
    existing_rows = [
        ("a", "XB", "Port"),
        ("b", "XB", None),
        ("c", None, "Cove"),
        ("d", None, None),
    ]
    new_rows = [("e", "XB", None), ("f", "XA", None)]

    def make_artist_tracks_df(rows):
        columns = ("track_id", "artist_key", "country", "area")
        return tracks(
            spark,
            *[dict(zip(columns, (key, key, *location))) for key, *location in rows],
        )

    load.build_warehouse(house, make_artist_tracks_df(existing_rows))
    load.extend_warehouse(house, make_artist_tracks_df(new_rows))
    artist_regions = collect_sorted_rows(
        house.gold["dim_artist"].read(), "artist_sk", "region_sk"
    )
    assert artist_regions == [(1, 1), (2, 2), (3, 3), (4, None), (5, 2), (6, 4)]


def test_backfill_overwrites_only_target_partition(spark, house):
    def make_records_df(*years):
        return raw_tracks(spark, *[{"year": year} for year in years])

    store_bronze(house, make_records_df("1995", "2021", "2022", None))
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(house.bronze.path).items()
        if "decade=2020" not in path.parts
    }
    for _ in range(2):
        increments.backfill_decade(house, 2020, make_records_df("2024", "1990"))
    assert collect_sorted_rows(house.bronze.read(), "year", "decade") == [
        (None, None),
        ("1995", 1990),
        ("2024", 2020),
    ]
    increments.backfill_decade(house, 2020, make_records_df())
    assert collect_sorted_rows(house.bronze.read(), "decade") == [(None,), (1990,)]
    assert other_mtimes.items() <= get_file_mtimes(house.bronze.path).items()


def test_lookup_without_location_keeps_existing_origin(spark, house):
    def merge_origin(**origin):
        lookup_df = make_df(
            spark, schemas.ARTIST_LOOKUP_SCHEMA, {"artist_name": "Orb", **origin}
        )
        return [
            row.change
            for row in increments.merge_artist_lookup(house, lookup_df).collect()
        ]

    assert merge_origin(mb_artist_mbid="a", country="XA") == ["inserted"]
    assert merge_origin(mb_artist_mbid="b") == []
    assert merge_origin(area="Port") == ["updated"]
    assert merge_origin(area="Port") == []
    assert collect_sorted_rows(house.origins.read()) == [("orb", None, None, "Port")]


def test_late_arriving_poll_does_not_overwrite_newer_value(spark, house):
    store_popularity_fact(
        house, tracks(spark, {"track_id": "a", "popularity": 1}), date(2024, 3, 1)
    )

    def apply_poll(polled_at, popularity):
        poll = {
            "poll_id": popularity,
            "track_id": "a",
            "polled_at": polled_at,
            "popularity": popularity,
        }
        fact_df = increments.refresh_popularity(
            house, make_df(spark, schemas.POPULARITY_POLLS_SCHEMA, poll)
        )
        return collect_sorted_rows(
            fact_df, "spotify_popularity", "snapshot_date", "refreshed"
        )

    assert apply_poll(datetime(2024, 2, 29, 23), 10) == [(1, date(2024, 3, 1), False)]
    assert apply_poll(datetime(2024, 3, 5, 18), 20) == [(20, date(2024, 3, 5), True)]
    assert apply_poll(datetime(2024, 3, 5, 9), 30) == [(20, date(2024, 3, 5), True)]
    assert apply_poll(datetime(2024, 3, 5, 18), 40) == [(40, date(2024, 3, 5), True)]
