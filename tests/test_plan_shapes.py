"""Check the physical plan properties that determine whether a query scales to large tables."""

import re
from itertools import pairwise

import pytest

from cratehouse.operators.merges import is_more_popular
from cratehouse.plans.increments import get_pending_changes
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.transform import store_matched_tracks
from cratehouse.queries import (
    analysis,
    dashboard,
    extraction,
    popularity,
    quality,
    silver,
)
from cratehouse.queries.layers import tracks_in
from cratehouse.runtime import materialize
from cratehouse.sources.inputs import read_input
from cratehouse.sources.json_lines import write_json_lines
from tests.support import (
    LARGE_DATA_SETTINGS,
    physical_plan,
    recorded_plans,
    settings,
    tracks,
)


def test_dashboard_query_prunes_columns_and_shuffles_tracks_once(spark, sample_dir):
    plan = physical_plan(dashboard.genre_ranking(spark, sample_dir))
    (scan_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scan_columns)) == {
        "row_idx",
        "track_id",
        "popularity",
        "genre",
        "danceability",
    }
    assert "PushedFilters: [IsNotNull(track_id)]" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [
        "genre_name",
        "track_id",
    ]


def test_csv_records_are_split_once_regardless_of_fields_used(spark, sample_dir):
    assert (
        physical_plan(
            extraction.parse_csv_deliveries(spark, sample_dir).filter("genre = year")
        ).count("split(")
        == 1
    )


def test_small_merge_filters_target_table_before_shuffle(spark, house):
    house.tracks.replace(tracks(spark, *[{}] * 20_000))
    for _ in range(2):
        house.tracks.upsert(tracks(spark, *[{}] * 10_000))
    incoming_df = materialize(tracks(spark, {}).coalesce(1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = physical_plan(
            get_pending_changes(house.tracks, incoming_df, is_more_popular)
        )
    nodes = re.findall(r"Exchange hash|BroadcastHashJoin .*LeftSemi|FileScan", plan)
    assert (
        sum(
            "LeftSemi" in node and next_node == "FileScan"
            for node, next_node in pairwise(nodes)
        )
        >= 3
    )


@pytest.mark.parametrize(
    "query",
    [
        silver.matched_tracks,
        silver.featured_artist_rematch,
        extraction.resolve_track_ids,
        quality.ambiguous_artists,
        quality.duplicate_conflicts,
        dashboard.overview_kpis,
        dashboard.top_tracks,
        analysis.artist_profiles,
        analysis.country_signature_adjusted,
        analysis.genre_distances,
        analysis.live_feature_crosscheck,
        popularity.track_isrc,
    ],
)
def test_large_table_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, query
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = physical_plan(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def stored_matched_tracks(spark, folder):
    lakehouse = Lakehouse.scratch(spark)
    write_json_lines(
        read_input(spark, folder, "artist_lookup"), lakehouse.artist_lookup
    )
    store_matched_tracks(lakehouse, tracks_in(spark, folder))
    return lakehouse.tracks_matched.read()


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (stored_matched_tracks, "raw_tracks"),
        (silver.featured_artist_rematch, "raw_tracks"),
        (popularity.audience_fact, "raw_tracks"),
        (popularity.popularity_vs_audience, "raw_tracks"),
        (extraction.extract_live_features, "track_resolutions"),
        (analysis.live_feature_crosscheck, "track_resolutions"),
    ],
)
def test_hot_key_detection_does_not_recompute_join_input(spark, odd_dir, query, table):
    with settings(spark, LARGE_DATA_SETTINGS), recorded_plans(spark) as plans:
        query(spark, odd_dir).collect()
    assert sum(f"/{table}.parquet" in plan for plan in plans) == 1
