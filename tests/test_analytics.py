"""Tests for the accuracy of approximate analytics and for edge cases in the exact analytics."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from cratehouse.analytics import countries, dashboard, genres
from cratehouse.analytics.artists import artist_profiles
from cratehouse.analytics.profiling import QUANTILES, with_inferred_types
from cratehouse.queries import analysis
from cratehouse.queries.dashboard import COUNTRY_SIGNATURE_SQL, scatter_sample
from cratehouse.queries.layers import WITH_MATCHED_SQL, WITH_TRACKS_SQL
from cratehouse.queries.warehouse import POPULARITY_PAIRS_SQL
from cratehouse.schemas import FEATURES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    raw_tracks,
    collect_sorted_rows,
    run_sql,
    tracks,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_scatter_sample_is_uniform_over_complete_pairs(spark, folder):
    population = run_sql(POPULARITY_PAIRS_SQL, folder).fetchall()
    sample = collect_sorted_rows(scatter_sample(spark, folder))
    assert len(set(sample)) == len(sample) == min(5000, len(population)) and set(
        sample
    ) <= set(population)
    if sample:
        all_values, sample_values = (
            np.array([pair[1:] for pair in pairs]) for pairs in (population, sample)
        )
        assert (
            abs(sample_values.mean(axis=0) - all_values.mean(axis=0))
            <= 4 * all_values.std(axis=0) / 5000**0.5
        ).all()


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    counts_sql = (
        "count(*), count(DISTINCT track_id), count(DISTINCT artist_key) FROM listings"
    )
    sql = f"{WITH_TRACKS_SQL} SELECT genre, {counts_sql} WHERE genre IS NOT NULL GROUP BY genre UNION SELECT NULL, {counts_sql}"
    exact_counts = {genre: counts for genre, *counts in run_sql(sql, folder).fetchall()}
    estimates = analysis.approx_catalog_counts(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for genre, n_rows, *distinct_counts in estimates:
        assert n_rows == exact_counts[genre][0] and distinct_counts == pytest.approx(
            exact_counts[genre][1:], rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = f"""{WITH_TRACKS_SQL}
    SELECT genre, feature, list(value ORDER BY value) FROM track_values
    WHERE genre IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    groups = {
        (genre, feature): values
        for genre, feature, values in run_sql(sql, folder).fetchall()
    }
    estimates = analysis.approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for genre, feature, n, *quantiles in estimates:
        values, tolerance = groups[genre, feature], 1 + n / 100
        assert (
            n == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        for probability, quantile in zip(QUANTILES.values(), quantiles):
            assert (
                bisect_left(values, quantile) + 1 - tolerance
                <= probability * n
                <= bisect_right(values, quantile) + tolerance
            )


def test_confidence_intervals_match_reference_bootstrap(spark, folder):
    intervals_df = analysis.country_mean_intervals(spark, folder)
    expected_sql = f"SELECT country_code, mean FROM ({COUNTRY_SIGNATURE_SQL}) WHERE mean IS NOT NULL"
    assert_matches_sql(
        intervals_df.select("country_code", "mean"), expected_sql, folder
    )
    sql = f"""{WITH_MATCHED_SQL}
    SELECT country, sum(danceability), count(*) FROM matched WHERE danceability IS NOT NULL GROUP BY 1, artist_key"""
    artist_totals = run_sql(sql, folder).fetchall()
    for country, n_artists, _, low, high in intervals_df.collect():
        sums, counts = np.array(
            [row[1:] for row in artist_totals if row[0] == country]
        ).T
        assert (
            n_artists == len(sums)
            and min(sums / counts) - 1e-12 <= low <= high <= max(sums / counts) + 1e-12
        )
        resamples = np.random.default_rng(0).integers(
            n_artists, size=(20_000, n_artists)
        )
        percentiles = np.percentile(
            sums[resamples].sum(axis=1) / counts[resamples].sum(axis=1),
            [0.5, 7, 93, 99.5],
        )
        assert n_artists < 20 or (
            percentiles[0] <= low <= percentiles[1]
            and percentiles[2] <= high <= percentiles[3]
        )


def test_single_artist_country_has_zero_width_interval(spark):
    df = tracks(
        spark,
        *[
            {"country": "XA", "artist_key": "a", "danceability": n / 100}
            for n in range(31)
        ],
    )
    assert_same_rows(
        countries.country_mean_intervals(df).collect(), [("XA", 1, 0.15, 0.15, 0.15)]
    )


def test_country_signature_requires_at_least_thirty_tracks(spark):
    df = tracks(
        spark, *[{"country": "XA", "danceability": 0.5}] * 29, *[{"country": "XB"}] * 30
    )
    assert collect_sorted_rows(dashboard.country_signature(df)) == [("XB", 30, None, 1)]


def test_largest_genres_are_selected_before_ranking_and_scaling(spark):
    track_counts = {("a", 0.75): 7, ("b", None): 3, ("c", 0.25): 3, ("d", 9.0): 3}
    rows = [
        {"genre": genre, "energy": value, "tempo": 0.1}
        for (genre, value), n in track_counts.items()
        for _ in range(n)
    ]
    df = tracks(spark, *rows)
    ranking_df = dashboard.genre_ranking(df, "energy", k=3)
    assert collect_sorted_rows(ranking_df, "position", "genre_name") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
    heatmap = collect_sorted_rows(
        dashboard.genre_heatmap(df, k=3), "genre_name", "energy", "tempo"
    )
    assert heatmap == [("a", 1.0, None), ("b", None, None), ("c", 0.0, None)]


def test_undefined_correlations_are_excluded(spark):
    rows = [{"popularity": n, "energy": -n / 10, "tempo": 0.1} for n in range(9)] + [
        {"popularity": 1, "valence": 0.5}
    ]
    assert collect_sorted_rows(dashboard.feature_correlation(tracks(spark, *rows))) == [
        ("energy", -1.0, 1)
    ]


def test_constant_features_do_not_contribute_to_genre_separation(spark):
    constant_features = dict.fromkeys(FEATURES, 0.1)
    df = tracks(
        spark,
        *[{**constant_features, "genre": "a"}] * 7,
        *[{**constant_features, "genre": "b", "tempo": 0.7}] * 7,
    )
    separability = {
        row.feature: row[3:] for row in genres.genre_separability(df).collect()
    }
    assert separability == dict.fromkeys(FEATURES, (None, None)) | {
        "tempo": (1.0, None)
    }
    assert_same_rows(genres.genre_distances(df).collect(), [("a", "b", 7, 7, 2.0)])


def test_artist_profiles_compute_medians_and_break_ties(spark):
    popularity_by_artist = {
        "even": [1, 1, 4, 9, None],
        "odd": [5, 5, 1],
        "unrated": [None, None],
    }
    rows = [
        {"artist_key": key, "popularity": value}
        for key, values in popularity_by_artist.items()
        for value in values
    ]
    profiles = collect_sorted_rows(
        artist_profiles(tracks(spark, *rows)),
        "artist_key",
        "median_popularity",
        "top_track_id",
    )
    assert profiles == [
        ("even", 2.5, "t00003"),
        ("odd", 5.0, "t00005"),
        ("unrated", None, "t00008"),
    ]


def test_single_value_widens_inferred_type(spark):
    rows = [{"year": " 1999", "tempo": "90", "energy": "0.5"}] * 50 + [
        {"tempo": "9e1", "energy": "NaN"}
    ]
    typed_df = (
        with_inferred_types(raw_tracks(spark, *rows))
        .select("year", "tempo", "energy", "genre")
        .distinct()
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(typed_df) == [
        (None, 90.0, "NaN", None),
        (1999, 90.0, "0.5", None),
    ]
