"""Tests that bucketed tables hold the same rows as unbucketed ones, join without a shuffle, and prune buckets on read."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cratehouse import cli
from cratehouse.plans import extract, increments, load, transform
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.increments import MERGED_TRACKS_SQL
from cratehouse.queries.warehouse import TRACK_FACT_SQL
from cratehouse.runtime import create_local_df
from cratehouse.schemas import INT, TEXT, schema
from cratehouse.sources import buckets
from cratehouse.sources.inputs import read_input, read_input_stream
from cratehouse.sources.json_lines import write_json_lines
from cratehouse.sources.tables import KeyedTable
from cratehouse.streaming.tracks import maintain_matched_tracks
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
    settings,
    tracks,
    write_inputs,
)

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)
ROWS = [(f"k{number:03d}", number) for number in range(100)]
DAY = date(2024, 3, 1)


def make_keyed_table(spark, path, n_buckets=None):
    return KeyedTable(
        spark, str(path), KEY_VALUE_SCHEMA, key=("key",), n_buckets=n_buckets
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["filled", "empty"])
def test_round_trip_handles_special_paths_and_leaves_no_catalog_tables(
    spark, tmp_path, rows
):
    table = make_keyed_table(
        spark, os.path.relpath(tmp_path / "it's 100% new"), n_buckets=4
    )
    assert table.replace(create_local_df(spark, rows, KEY_VALUE_SCHEMA)) == {
        "n_rows": len(rows)
    }
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.schema(KEY_VALUE_SCHEMA).parquet(table.path))
        == rows
    )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_bucket_count_persists_unless_overridden(spark, tmp_path):
    bucket_counts = []
    for n_buckets in (None, 4, None, 2, 0):
        make_keyed_table(spark, tmp_path, n_buckets).replace(
            create_local_df(spark, ROWS, KEY_VALUE_SCHEMA)
        )
        bucket_counts.append(buckets.read_bucket_count(spark, str(tmp_path)))
        assert collect_sorted_rows(
            make_keyed_table(spark, tmp_path, n_buckets=7).read().filter("key = 'k007'")
        ) == [("k007", 7)]
    assert bucket_counts == [0, 4, 4, 2, 0]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, n_buckets=8)
    table.replace(create_local_df(spark, ROWS, KEY_VALUE_SCHEMA))
    table.upsert(create_local_df(spark, [("k001", -1), ("k002", -2)], KEY_VALUE_SCHEMA))
    lookup_keys = {"k000", "k001"}
    other_files = [
        path
        for path in tmp_path.glob("part-*")
        if not lookup_keys & set(pq.read_table(path)["key"].to_pylist())
    ]
    assert len(other_files) >= 6
    # Deliberately corrupt the other buckets so that reading any of them fails the test.
    for path in other_files:
        path.write_bytes(b"not Parquet")
    assert collect_sorted_rows(
        table.read_keys_of(create_local_df(spark, ROWS[:2], KEY_VALUE_SCHEMA))
    ) == [("k000", 0), ("k001", -1)]
    assert (
        collect_sorted_rows(
            table.read_keys_of(create_local_df(spark, [], KEY_VALUE_SCHEMA))
        )
        == []
    )


def test_bucketed_warehouse_joins_facts_without_shuffle_and_merges_deliveries(
    spark, tmp_path, odd_dir
):
    lakehouse = Lakehouse(spark, tmp_path, track_buckets=3)
    extract.store_bronze(lakehouse, read_input(spark, odd_dir, "raw_tracks"))
    write_json_lines(
        read_input(spark, odd_dir, "artist_lookup"), lakehouse.artist_lookup
    )
    transform.transform(lakehouse, run_date=DAY)
    load.load(lakehouse, DAY)

    reopened = Lakehouse(spark, tmp_path)
    assert_matches_sql(reopened.star().fact_track, TRACK_FACT_SQL, odd_dir)
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = reopened.star().with_popularity()
        assert "Exchange" not in physical_plan(joined_df)
        expected_df = lakehouse.tracks.read().filter("popularity IS NOT NULL")
        assert collect_sorted_rows(
            joined_df, "track_id", "popularity"
        ) == collect_sorted_rows(expected_df, "track_id", "popularity")

    increments.refresh_all(
        reopened, read_input(spark, odd_dir, "csv_deliveries"), run_date=DAY
    )
    expected_sql = f"SELECT track_id, popularity FROM ({MERGED_TRACKS_SQL}) WHERE popularity IS NOT NULL"
    assert_matches_sql(
        reopened.star().with_popularity().select("track_id", "popularity"),
        expected_sql,
        odd_dir,
    )


def test_stream_merges_into_bucketed_table(spark, tmp_path):
    lakehouse = Lakehouse(spark, tmp_path / "house", track_buckets=8)
    lakehouse.tracks_matched.replace(
        tracks(spark, *[{"track_id": track_id, "popularity": 5} for track_id in "abc"])
    )
    raw_rows = [
        {"row_idx": 0, "track_id": track_id, "popularity": value}
        for track_id, value in zip("abd", "912")
    ]
    stream = read_input_stream(
        spark, write_inputs(tmp_path, {"raw_tracks": raw_rows}), "raw_tracks"
    )
    merged_df = maintain_matched_tracks(
        lakehouse, stream, lakehouse.origins.read_or_empty()
    ).finish()
    assert collect_sorted_rows(merged_df, "track_id", "popularity") == [
        ("a", 9),
        ("b", 5),
        ("c", 5),
        ("d", 2),
    ]


def test_cli_bucket_option_applies_only_to_track_tables(spark, house):
    house.tracks_matched.replace(tracks(spark, {"genre": "pop"}))
    assert cli.main(["--root", house.root, "--track-buckets", "-1", "load"]) == 1
    assert cli.main(["--root", house.root, "--track-buckets", "2", "load"]) == 0
    bucketed_tables = [
        name
        for name, table in house.gold.items()
        if Path(table.path, buckets.BUCKET_COUNT_FILE).exists()
    ]
    assert bucketed_tables == ["fact_track", "fact_track_popularity"]
