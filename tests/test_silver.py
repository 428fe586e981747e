"""Tests for the silver layer's cleaning and matching rules, using small handwritten inputs."""

from cratehouse.operators.cleaning import clean_tracks
from cratehouse.operators.origins import (
    attach_origins,
    deduplicate_lookup,
    rematch_lead_artists,
)
from cratehouse.schemas import ARTIST_LOOKUP_SCHEMA
from tests.support import make_df, raw_tracks, collect_sorted_rows


def test_deduplication_keeps_most_popular_row_and_breaks_ties_by_file_order(spark):
    records = [
        ("a", "9"),
        ("a", None),
        ("a", "80"),
        ("a", "79.5"),
        ("b", "n/a"),
        ("b", None),
        ("B", "1"),
        (None, "9"),
    ]
    rows = [
        {"track_id": key, "popularity": value, "genre": str(n)}
        for n, (key, value) in enumerate(records)
    ]
    cleaned_df = clean_tracks(raw_tracks(spark, *rows).repartition(4))
    assert collect_sorted_rows(cleaned_df, "track_id", "popularity", "genre") == [
        ("B", 1, "6"),
        ("a", 80, "2"),
        ("b", None, "4"),
    ]


def make_tracks_with_artists(spark, *names):
    return clean_tracks(
        raw_tracks(
            spark,
            *[{"track_id": str(n), "artist_name": name} for n, name in enumerate(names)]
        )
    )


def lookup(spark):
    return make_df(
        spark,
        ARTIST_LOOKUP_SCHEMA,
        {"artist_name": "Órb", "country": "XB", "area": "Cove"},
        {"artist_name": "ORB (band)", "country": "XA", "mb_artist_mbid": "1"},
        {"artist_name": "Nobody", "mb_artist_mbid": "2"},
        {"artist_name": "東京", "area": "Port"},
        {"country": "XC"},
    )


def test_origins_are_merged_per_column(spark):
    matched_df = attach_origins(
        make_tracks_with_artists(spark, "Orb", "Nobody", "!!!", None, "Else"),
        deduplicate_lookup(lookup(spark)),
    )
    assert collect_sorted_rows(
        matched_df, "track_id", "country", "mb_artist_mbid", "area", "match_method"
    ) == [
        ("0", "XA", "1", "Cove", "mb_artist_key"),
        ("1", None, "2", None, "no_match"),
        ("2", None, None, "Port", "mb_artist_key"),
        ("3", None, None, None, "no_match"),
        ("4", None, None, None, "no_match"),
    ]


def test_deduplicate_lookup_can_drop_empty_join_key(spark):
    assert collect_sorted_rows(
        deduplicate_lookup(lookup(spark), keep_empty_key=False), "artist_key"
    ) == [("nobody",), ("orb",)]


def test_rematch_uses_only_lead_artist_origin(spark):
    tracks_df = make_tracks_with_artists(spark, "Orb", "Orb feat. Else", "Else ft. Orb")
    assert collect_sorted_rows(
        rematch_lead_artists(tracks_df, deduplicate_lookup(lookup(spark)))
    ) == [
        ("0", "orb", "XA", "Cove", "mb_artist_key"),
        ("1", "orb", "XA", "Cove", "mb_lead_key"),
        ("2", "else", None, None, "no_match"),
    ]
