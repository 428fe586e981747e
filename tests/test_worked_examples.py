"""Tests for tie-breaking, null handling and boundary rules, using small synthetic inputs with hand-computed results."""

import math
from datetime import date, datetime

import pytest

from cratehouse.analytics.dashboard import yearly_trend
from cratehouse.operators import audits, worklists
from cratehouse.queries import analysis, dashboard, linkage, popularity, quality
from cratehouse.sources.inputs import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    raw_tracks,
    collect_sorted_rows,
    tracks,
    write_inputs,
)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_raw_records(columns: str, *values: tuple) -> list[dict]:
    """Build raw records, giving each a unique track_id unless one is provided."""
    return [
        {"row_idx": n, "track_id": f"t{n:02d}", **row}
        for n, row in enumerate(rows(columns, *values))
    ]


def march_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given input tables, with all other inputs empty."""
    return lambda query, **tables: query(
        spark, write_inputs(tmp_path, dict.fromkeys(INPUT_SCHEMAS, []) | tables)
    )


def test_reconciliation_counts_dropped_duplicate_in_its_own_decade(answer):
    records = [(1, "a", "5", "1999")] * 2 + [
        (2, "a", "6", "2000"),
        (3, None, "1", "x"),
        (3, None, "1", "x"),
    ]
    result = answer(
        quality.layer_reconciliation,
        raw_tracks=rows("row_idx track_id popularity year", *records),
    )
    assert collect_sorted_rows(result) == [
        (None, 2, 1, 1, 0, 0),
        (1990, 2, 1, 0, 1, 0),
        (2000, 1, 0, 0, 0, 1),
    ]


def test_duplicate_conflicts_treat_null_popularity_as_tie_and_ignore_exact_duplicates(
    answer,
):
    records = [
        (2, "a", None, "dub"),
        (1, "a", "n/a", "Dub"),
        (3, "b", "7", None),
        (4, "b", "9", None),
    ]
    records += [(5, "c", "1", None)] * 2
    result = answer(
        quality.duplicate_conflicts,
        raw_tracks=rows("row_idx track_id popularity genre", *records),
    )
    assert collect_sorted_rows(result) == [
        ("a", 2, 1, None, None, 2, 0, True),
        ("b", 2, 4, 7, 9, 0, 0, False),
    ]


def test_artist_is_ambiguous_only_with_multiple_mbids(answer):
    lookup = [
        ("Orb", "1", "XA"),
        ("ORB", "2", "XA"),
        ("汉", "3", "XA"),
        ("字", None, "XB"),
        (None, "4", "XC"),
    ]
    result = answer(
        quality.ambiguous_artists,
        artist_lookup=rows("artist_name mb_artist_mbid country", *lookup),
        raw_tracks=make_raw_records("artist_name", ("Órb",)),
    )
    assert collect_sorted_rows(result) == [
        ("", 2, 1, 2, False, 0),
        ("orb", 2, 2, 1, True, 1),
    ]


def test_lookup_gaps_break_ties_by_key_and_name_and_report_share_of_all_tracks(answer):
    names = zip(["zed", "Zed", "abe", "abe", "Known", "汉", None, "Known"])
    result = answer(
        quality.lookup_gaps,
        raw_tracks=make_raw_records("artist_name", *names),
        artist_lookup=[{"artist_name": "KNOWN"}],
    )
    assert collect_sorted_rows(result) == [
        (1, "abe", "abe", 2, 25.0),
        (2, "zed", "Zed", 2, 50.0),
    ]


def test_worklists_skip_nulls_and_deduplicate_only_artists(spark):
    raw_df = raw_tracks(
        spark,
        *rows("artist_name track_id", (None, None), ("b", "x"), ("b", "x"), ("B", "y")),
    )
    expected = [
        ("artist", 1, "B"),
        ("artist", 2, "b"),
        ("track", 1, "x"),
        ("track", 2, "x"),
    ]
    assert (
        collect_sorted_rows(worklists.build_worklists(raw_df, n_artists=3, n_tracks=2))
        == expected
    )


def test_column_profile_range_bounds_are_inclusive(answer):
    profile_df = answer(
        quality.column_profile,
        raw_tracks=make_raw_records("popularity", *zip(["0", "100", "101", "?"])),
    )
    assert collect_sorted_rows(profile_df.filter("column_name = 'popularity'")) == [
        ("popularity", 1, 25.0, 0.0, 101.0, 1)
    ]


def test_stale_dimension_audit_finds_mismatched_and_orphaned_keys_after_new_genre(
    spark,
):
    before_df = tracks(spark, *rows("genre", *zip("ac")))
    after_df = tracks(spark, *rows("genre", *zip([*"abbc", None])))
    expected = [("artist", 5, 0, 0, 0), ("genre", 1, 1, 2, 1), ("time", 5, 0, 0, 0)]
    assert (
        collect_sorted_rows(audits.audit_stale_dimensions(before_df, after_df))
        == expected
    )


def test_popularity_history_spans_gaps_and_breaks_ties_by_highest_poll_id(answer):
    polls = [
        (1, march_timestamp(1), 10),
        (2, march_timestamp(4), 99),
        (3, march_timestamp(4), 10),
        (4, march_timestamp(4, 9), 255),
        (5, march_timestamp(6), 100),
    ]
    records = [
        {"track_id": "a", **poll}
        for poll in rows("poll_id polled_at popularity", *polls)
    ]
    expected = [
        ("a", date(2024, 3, 1), date(2024, 3, 6), 10, 2),
        ("a", date(2024, 3, 6), None, 100, 1),
    ]
    assert (
        collect_sorted_rows(
            answer(popularity.popularity_history, popularity_polls=records)
        )
        == expected
    )


def test_track_isrc_keeps_latest_valid_code_and_counts_empty_string_as_invalid(answer):
    polls = [
        (1, "a", "XAABC2400001"),
        (2, "a", "xa-abc-24 00002"),
        (3, "a", ""),
        (3, "a", ""),
        (4, "b", None),
    ]
    records = [
        {"polled_at": march_timestamp(1), **poll}
        for poll in rows("poll_id track_id isrc", *polls)
    ]
    expected = [("a", "XAABC2400002", 2, 1), ("b", None, 0, 0)]
    assert (
        collect_sorted_rows(answer(popularity.track_isrc, popularity_polls=records))
        == expected
    )


def test_audience_fact_requires_artist_and_title_keys_and_ignores_negative_counts(
    answer,
):
    readings = [
        (1, "Orb", "Glow", 5, 9),
        (2, "ORB", "Glow (Live)", 0, -1),
        (3, "Orb", "Glow", -1, 7),
    ]
    records = rows(
        "reading_id artist_name track_name listeners playcount",
        *readings,
        (4, "汉", "x", 1, 1),
    )
    result = answer(
        popularity.audience_fact,
        raw_tracks=make_raw_records(
            "artist_name track_name", ("Órb", "glow"), ("Orb", "Glow!"), ("汉", "x")
        ),
        listener_counts=[
            {"fetched_at": march_timestamp(1), **record} for record in records
        ],
    )
    assert collect_sorted_rows(result) == [
        ("t00", None, 0, None),
        ("t01", None, 0, None),
        ("t02", None, None, None),
    ]


def test_tied_audience_counts_get_average_rank(answer):
    songs = list(zip("aaa", "xyz"))
    counts = [
        (n, march_timestamp(1), *song, listeners, 4)
        for n, (song, listeners) in enumerate(zip(songs, [0, 0, 8]))
    ]
    result = answer(
        popularity.popularity_vs_audience,
        raw_tracks=make_raw_records(
            "artist_name track_name popularity",
            *[(*song, p) for song, p in zip(songs, "015")],
        ),
        listener_counts=rows(
            "reading_id fetched_at artist_name track_name listeners playcount", *counts
        ),
    )
    pearson = 3 / math.sqrt(14 * 2 / 3)
    expected = [
        ("listeners", 3, pearson, pearson, math.sqrt(3) / 2),
        ("playcount", 3, None, None, None),
    ]
    assert_same_rows(result.collect(), expected)


def test_cube_distinguishes_null_genre_from_grand_total(answer):
    records = make_raw_records(
        "genre artist_name popularity",
        ("dub", "汉", "10"),
        (None, None, "200"),
        (None, "Orb", None),
    )
    cube_df = answer(dashboard.dashboard_cube, raw_tracks=records).filter(
        "level IN (3, 7)"
    )
    expected = [(3, None, 2, 1, 200.0), (3, "dub", 1, 1, 10.0), (7, None, 3, 2, 105.0)]
    assert (
        collect_sorted_rows(
            cube_df, "level", "genre", "n_tracks", "n_artists", "popularity"
        )
        == expected
    )


def test_top_tracks_breaks_ties_by_lowest_track_id(answer):
    records = make_raw_records(
        "genre year popularity",
        *[("dub", "2000", value) for value in ["5"] * 10 + ["101", None]],
    )
    expected = list(enumerate(["t10", *(f"t{n:02d}" for n in range(9))], start=1))
    assert (
        collect_sorted_rows(
            answer(dashboard.top_tracks, raw_tracks=records), "position", "track_id"
        )
        == expected
    )


def test_decade_trend_computes_change_only_between_consecutive_decades(answer):
    records = make_raw_records(
        "year tempo",
        ("1959", "1"),
        ("1960", "2"),
        ("1969", "4"),
        ("1970", "7"),
        ("1990", "9"),
    )
    trend_df = (
        answer(analysis.decade_trend, raw_tracks=records)
        .filter("feature = 'tempo'")
        .drop("feature")
    )
    expected = [
        (1960, 2, 3.0, math.sqrt(2), None),
        (1970, 1, 7.0, None, 4.0),
        (1990, 1, 9.0, None, None),
    ]
    assert_same_rows(trend_df.collect(), expected)


def test_slope_is_null_for_genre_with_constant_popularity(answer):
    values = [
        ("dub", "1", "10"),
        ("dub", "3", "4"),
        ("dub", None, "9"),
        ("ska", "1", "5"),
        ("ska", "2", "5"),
    ]
    result = answer(
        analysis.correlation_by_genre,
        raw_tracks=make_raw_records("genre tempo popularity", *values),
    )
    expected = [("dub", "tempo", 2, -1.0, -3.0), ("ska", "tempo", 2, None, None)]
    assert_same_rows(result.filter("n > 0").collect(), expected)


def test_area_only_origin_counts_as_match_but_not_toward_country_coverage(answer):
    result = answer(
        analysis.origin_coverage_bias,
        raw_tracks=make_raw_records(
            "artist_name popularity", ("a", "10"), ("b", "20"), ("c", "40"), ("c", None)
        ),
        artist_lookup=rows(
            "artist_name country area", ("a", "XA", None), ("b", None, "Port")
        ),
    )
    assert collect_sorted_rows(result) == [(None, 4, 2, 1, 50.0, 25.0, 10.0, 30.0)]


def test_country_signature_requires_thirty_tracks_and_uses_genre_wide_baseline(answer):
    values = (
        [("a", "dub", "3")] * 30
        + [("b", "dub", "1")] * 29
        + [("c", "dub", "1"), ("b", None, "1")]
    )
    result = answer(
        analysis.country_signature_adjusted,
        raw_tracks=make_raw_records("artist_name genre tempo", *values),
        artist_lookup=rows("artist_name country", ("a", "XA"), ("b", "XB")),
    )
    assert collect_sorted_rows(result) == [("XA", "tempo", 30, 1, 3.0, 1.0)]


def test_artist_key_is_frequent_at_exactly_one_thousandth_of_non_null_rows(answer):
    names = zip(["汉"] * 2996 + ["Orb", "ORB", "Órb", "Lone", None])
    result = answer(
        analysis.heavy_artist_keys, raw_tracks=make_raw_records("artist_name", *names)
    )
    assert collect_sorted_rows(result) == [("", 2996, 3000), ("orb", 3, 3000)]


def make_successful_requests(key: str, *requests: tuple) -> list[dict]:
    return [
        {"fetched_at": march_timestamp(1), "http_status": 200, **row}
        for row in rows(f"request_id {key} body", *requests)
    ]


def test_live_feature_crosscheck_compares_track_once_per_live_record(answer):
    resolution_body = '[{"id": "r", "href": "/t00"}, {"id": "r", "href": "/t00?x"}, {"id": "s", "href": "t00"}]'
    result = answer(
        analysis.live_feature_crosscheck,
        raw_tracks=make_raw_records("tempo energy", ("10", "1")),
        track_resolutions=make_successful_requests(
            "track_ids", (1, "t00", resolution_body)
        ),
        feature_responses=make_successful_requests(
            "resource_id",
            (1, "r", '{"tempo": 13, "energy": "1"}'),
            (2, "s", '{"tempo": 9}'),
        ),
    )
    expected = [
        ("energy", 0, None, None, None, None),
        ("tempo", 2, 1.0, 2.0, 3.0, None),
    ]
    assert (
        collect_sorted_rows(result.filter("feature IN ('energy', 'tempo')")) == expected
    )


def test_catalog_feature_crosscheck_skips_non_finite_values_and_null_years(answer):
    entries = [(1, "t00", 6), (2, "t00", 12), (3, "t00", math.nan), (4, "t01", 1)]
    result = answer(
        analysis.catalog_feature_crosscheck,
        raw_tracks=make_raw_records("year tempo", ("1999", "10"), (None, "10")),
        second_catalog=rows("entry_id track_id tempo", *entries),
    )
    assert collect_sorted_rows(result) == [(1990, "tempo", 2, -1.0, 3.0, None)]


def test_artist_clusters_link_transitively_by_mbid_but_not_by_empty_key(answer):
    lookup = [
        ("c", "b", "1"),
        ("b", "a", "2"),
        ("a", "汉", "3"),
        ("z", "字", "4"),
        ("y", "a", None),
    ]
    result = answer(
        linkage.artist_identity_clusters,
        raw_tracks=make_raw_records("artist_name", ("A",), ("C",)),
        artist_lookup=rows("artist_name mb_name mb_artist_mbid", *lookup),
    )
    assert collect_sorted_rows(result) == [
        *[(key, "a", 3, 2) for key in "abc"],
        ("y", "y", 1, 0),
        ("z", "z", 1, 0),
    ]


def test_consolidation_repairs_features_from_latest_live_record_and_treats_missing_sources_as_empty(
    spark, tmp_path
):
    resolution_body = '[{"id": "r", "href": "t00"}, {"id": "s", "href": "t00"}]'
    tables = {
        "raw_tracks": make_raw_records(
            "track_name popularity energy valence acousticness",
            (" x\t ", "101", "1", "2", "-1"),
        ),
        "track_resolutions": make_successful_requests(
            "track_ids", (1, "t00", resolution_body)
        ),
        "feature_responses": make_successful_requests(
            "resource_id",
            (1, "r", '{"tempo": 1}'),
            (2, "s", '{"energy": 0, "valence": 0, "acousticness": 3}'),
        ),
    }
    result = popularity.consolidate_sources(spark, write_inputs(tmp_path, tables))
    features = (None, 1.0, 0.0, None, None, None)
    assert collect_sorted_rows(result) == [
        ("t00", None, "x\t", *features, 1, None, date(2024, 3, 1), None, None)
    ]


def test_yearly_trend_is_empty_when_no_features_are_selected(spark):
    trend_df = yearly_trend(tracks(spark, {"year": 2000}), features=[])
    assert trend_df.columns == ["year", "feature", "mean"] and trend_df.isEmpty()
