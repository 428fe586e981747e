"""Compare models with NumPy reference implementations and evaluate them on held-out rows."""

import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnull, when

from cratehouse.models import (
    fixed_effects,
    genre_model,
    kmeans,
    linear,
    match_model,
    neighbors,
    popularity_model,
)
from cratehouse.models.cells import Cells
from cratehouse.models.holdout import is_held_out
from cratehouse.plans import training
from cratehouse.queries import learning
from cratehouse.queries.layers import tracks_in
from cratehouse.runtime import materialize
from cratehouse.schemas import FEATURES
from cratehouse.sources.inputs import read_input
from tests.support import assert_same_rows, collect_sorted_rows, tracks

AUDIO_FEATURES = list(FEATURES)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def clean(spark, request):
    return materialize(tracks_in(spark, request.getfixturevalue(request.param)))


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return materialize(tracks_in(spark, sample_dir))


def collect_complete_rows(df, *extra_columns):
    return (
        df.toPandas()
        .dropna(subset=[*AUDIO_FEATURES, *extra_columns])
        .set_index("track_id")
    )


def standardise_features(pdf):
    return (
        (pdf[AUDIO_FEATURES] - pdf[AUDIO_FEATURES].mean())
        / pdf[AUDIO_FEATURES].std(ddof=0)
    ).fillna(0)


def held_out(pdf):
    return np.array([zlib.crc32(track_id.encode()) % 5 == 0 for track_id in pdf.index])


def make_tracks_from_points(spark, points, **columns):
    return tracks(
        spark,
        *pd.DataFrame(points, columns=AUDIO_FEATURES)
        .assign(**columns)
        .to_dict("records"),
    )


def random_points(n):
    return np.random.default_rng(0).normal(size=(n, len(AUDIO_FEATURES)))


def read_report(house, name):
    return next(Path(house.root).glob(f"reports/{name}/*.md")).read_text()


def test_regression_matches_least_squares(clean):
    pdf = collect_complete_rows(clean, "popularity")
    design = np.column_stack([np.ones(len(pdf)), pdf[AUDIO_FEATURES]])
    target = pdf.popularity.to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(pdf) - 7)
    )
    r_squared = 1 - rss / target.var() / len(pdf)
    expected = [
        (*term, r_squared, len(pdf))
        for term in zip(["intercept", *AUDIO_FEATURES], coefficients, std_errors)
    ]
    assert_same_rows(linear.popularity_regression(clean).collect(), expected)


def test_adjusted_effects_match_least_squares_with_dummy_variables(clean):
    pdf = collect_complete_rows(clean, "popularity", "artist_key", "genre", "year")
    dummies = pd.get_dummies(pdf[["artist_key", "genre", "year"]].astype(str))
    design = np.column_stack([pdf[AUDIO_FEATURES], dummies]).astype(float)
    coefficients = np.linalg.lstsq(design, pdf.popularity.to_numpy(float), rcond=1e-10)[
        0
    ]
    expected = [(*term, len(pdf)) for term in zip(AUDIO_FEATURES, coefficients)]
    assert_same_rows(fixed_effects.adjusted_feature_effects(clean).collect(), expected)


def test_adjusted_effects_are_invariant_to_artist_offsets_and_singletons(spark, sample):
    shifted_popularity = col("popularity") + when(
        col("artist_key") == "sundry acts", 10**6
    ).otherwise(0)
    outlier_df = make_tracks_from_points(
        spark, [[3e9] * 6], artist_key="lone", genre="lone", year=2000, popularity=1
    )
    modified_df = sample.withColumn("popularity", shifted_popularity).unionByName(
        outlier_df.select(*sample.columns)
    )
    expected_df = fixed_effects.adjusted_feature_effects(sample).withColumn(
        "n", col("n") + 1
    )
    assert_same_rows(
        fixed_effects.adjusted_feature_effects(modified_df).collect(),
        expected_df.collect(),
    )


def test_adjusted_effects_are_unchanged_without_extra_search_directions(spark):
    artist, genre, year, popularity = np.random.default_rng(1).integers(
        12, size=(4, 2000)
    )
    factors = {
        "artist_key": artist.astype(str),
        "genre": genre.astype(str),
        "year": year,
    }
    df = materialize(
        make_tracks_from_points(
            spark,
            random_points(2000),
            popularity=popularity + 5 * artist * genre,
            **factors,
        )
    )
    actual_df = fixed_effects.adjusted_feature_effects(df, extra_directions=0)
    assert_same_rows(
        actual_df.collect(), fixed_effects.adjusted_feature_effects(df).collect()
    )


@pytest.mark.parametrize(
    "flaw", ["too few", "constant popularity", "constant feature", "dependent features"]
)
def test_regression_returns_nulls_for_degenerate_input(spark, flaw):
    points = random_points(7 if flaw == "too few" else 40)
    points[:, 0] = {
        "constant feature": 0.1,
        "dependent features": 3 * points[:, 1] - 1,
    }.get(flaw, points[:, 0])
    df = make_tracks_from_points(
        spark,
        points,
        popularity=5 if flaw == "constant popularity" else range(len(points)),
    )
    assert {
        row[1:] for row in collect_sorted_rows(linear.popularity_regression(df))
    } == {(None, None, None, len(points))}


@pytest.mark.parametrize("factor", ["artist_key", "genre"])
def test_adjusted_effects_are_null_when_feature_is_collinear_with_factor(spark, factor):
    points = random_points(60)
    level = np.arange(60) % 4
    points[:, 0] = level / 7
    columns = {
        "artist_key": "a",
        "genre": "g",
        factor: level.astype(str),
        "year": 2000,
        "popularity": range(60),
    }
    effects_df = fixed_effects.adjusted_feature_effects(
        make_tracks_from_points(spark, points, **columns)
    )
    assert collect_sorted_rows(effects_df, "coefficient", "n") == [(None, 60)] * 6


def test_principal_components_are_eigenvectors_of_correlation_matrix(clean):
    result = linear.principal_components(clean).toPandas()
    loadings = (
        result.pivot(index="feature", columns="component", values="loading")
        .loc[AUDIO_FEATURES]
        .to_numpy()
    )
    variances = 6 * result.groupby("component").variance_share.first().to_numpy()
    assert loadings * variances @ loadings.T == pytest.approx(
        collect_complete_rows(clean)[AUDIO_FEATURES].corr().to_numpy()
    )
    assert loadings.T @ loadings == pytest.approx(np.eye(6))
    assert (np.diff(variances) <= 0).all() and (
        loadings.max(axis=0) == np.abs(loadings).max(axis=0)
    ).all()


def test_principal_components_are_empty_with_constant_feature(spark):
    assert linear.principal_components(
        make_tracks_from_points(spark, random_points(30), tempo=0.1)
    ).isEmpty()


def reference_kmeans_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 12, replace=False)
    ]
    labels = None
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(labels, distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        labels = distances.argmin(axis=1)
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()


def test_kmeans_converges_with_cost_close_to_reference(clean):
    points = standardise_features(collect_complete_rows(clean))
    labels = (
        kmeans.cluster_by_audio_features(clean).toPandas().set_index("track_id").cluster
    )
    assert sorted(labels.index) == sorted(points.index) and set(labels) == set(
        range(12)
    )
    labels, points = labels[points.index].to_numpy(), points.to_numpy()
    distances = (
        (points[:, None] - pd.DataFrame(points).groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    cost = distances[np.arange(len(points)), labels].sum()
    assert cost <= 1.1 * min(reference_kmeans_cost(points, seed) for seed in range(5))


@pytest.mark.parametrize("n_distinct", [1, 5, 12])
def test_kmeans_assigns_rare_points_to_separate_clusters(spark, n_distinct):
    distinct_points = random_points(n_distinct)
    clusters_df = kmeans.cluster_by_audio_features(
        make_tracks_from_points(
            spark, np.vstack([distinct_points, distinct_points[[0] * 500]])
        )
    )
    assert {row.cluster for row in clusters_df.collect()} == set(range(n_distinct))


def assert_exact_neighbors(df, **options):
    pdf = collect_complete_rows(df)
    points = standardise_features(pdf)
    actual = neighbors.find_similar_tracks(df, **options).toPandas()
    assert (actual.track_id != actual.neighbor_id).all() and not actual.duplicated(
        ["track_id", "neighbor_id"]
    ).any()
    offsets = (
        points.loc[actual.track_id].to_numpy()
        - points.loc[actual.neighbor_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    genre_pairs = zip(pdf.genre[actual.track_id], pdf.genre[actual.neighbor_id])
    assert actual.same_genre.tolist() == [
        None if None in pair else pair[0] == pair[1] for pair in genre_pairs
    ]

    matrix = points.to_numpy()
    expected_distances = [
        np.sort(np.linalg.norm(matrix - point, axis=1))[1:6] for point in matrix
    ]
    actual_distances = actual.pivot(
        index="track_id", columns="position", values="distance"
    ).loc[points.index]
    np.testing.assert_allclose(actual_distances, expected_distances, atol=1e-8)


def test_neighbors_match_brute_force_search(clean):
    assert_exact_neighbors(clean)


def test_neighbors_are_exact_with_small_cells_and_duplicate_points(spark):
    points = random_points(1200)
    points[:400], points[400:403], points[-1] = points[0], points[400], 50
    assert_exact_neighbors(make_tracks_from_points(spark, points), cell_points=40)


def test_large_cell_search_has_bounded_peak_memory():
    n, rng = 60_000, np.random.default_rng(0)
    points = rng.normal(size=(n, len(FEATURES)))
    ids = [str(i) for i in range(n)]
    cell = pa.table(
        {
            "track_id": ids,
            "genre": ids,
            "point": list(points),
            "hash": range(n),
            "cell": [1] * n,
        }
    )
    tracemalloc.start()
    try:
        result = neighbors._search_local_cell(cell, Cells.around(points, 1), 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result["neighbors"].combine_chunks().flatten()) == 5 * n
    assert peak_bytes < 6 * cell.nbytes


def test_neighbors_include_all_other_tracks_for_small_input(spark):
    assert_exact_neighbors(
        make_tracks_from_points(spark, random_points(4), tempo=0.5), cell_points=1
    )
    assert neighbors.find_similar_tracks(
        make_tracks_from_points(spark, random_points(1))
    ).isEmpty()


def test_popularity_model_beats_genre_mean_baseline(sample, house):
    pdf = sample.toPandas().set_index("track_id")
    train = pdf[~held_out(pdf)].dropna(subset="popularity")
    result = training.score_popularity(house, sample).toPandas().set_index("track_id")
    assert (
        sorted(result.index) == sorted(pdf.index.difference(train.index))
        and result.predicted.between(0, 100).all()
    )
    baseline = (
        pdf.genre[result.index]
        .map(train.groupby("genre").popularity.mean())
        .fillna(train.popularity.mean())
    )
    np.testing.assert_allclose(result.baseline, baseline)
    model_mse, baseline_mse = (
        ((y_pred - result.popularity) ** 2).mean()
        for y_pred in (result.predicted, baseline)
    )
    assert np.sqrt(model_mse / baseline_mse) <= 0.9
    assert f"| baseline_rmse | {str(np.sqrt(baseline_mse))[:8]}" in read_report(
        house, "popularity_model"
    )


def test_genre_model_beats_nearest_centroid_baseline(sample, house):
    pdf = collect_complete_rows(sample)
    train = pdf[~held_out(pdf)].dropna(subset="genre")
    test = pdf[held_out(pdf)].dropna(subset="genre")
    result = training.score_genres(house, sample).toPandas().set_index("track_id")
    assert sorted(result.index) == sorted(pdf.index.difference(train.index))
    assert set(result.predicted_genre) <= set(train.genre)
    centroids = train.groupby("genre")[AUDIO_FEATURES].mean()
    offsets = (test[AUDIO_FEATURES].to_numpy()[:, None] - centroids.to_numpy()) / train[
        AUDIO_FEATURES
    ].std().to_numpy()
    baseline_accuracy = (
        centroids.index[(offsets**2).sum(axis=2).argmin(axis=1)] == test.genre
    ).mean()
    accuracy = (result.predicted_genre[test.index] == test.genre).mean()
    assert accuracy > baseline_accuracy
    report = read_report(house, "genre_model")
    assert f"| accuracy | {accuracy}" in report and all(
        f"- {genre}: " in report for genre in test.genre
    )


def test_held_out_labels_do_not_leak_into_predictions(sample):
    def corrupt_held_out(label, value):
        return sample.withColumn(
            label, when(is_held_out(), value).otherwise(col(label))
        )

    for predict, label, value in [
        (popularity_model.predict_popularity, "popularity", 100),
        (genre_model.predict_genres, "genre", "spoilt"),
    ]:
        assert_same_rows(
            *(
                predict(df).drop(label).collect()
                for df in (sample, corrupt_held_out(label, value))
            )
        )


def test_match_model_predicts_held_out_labels_without_leakage(
    spark, sample, sample_dir, house
):
    reviews_df, entries_df = (
        read_input(spark, sample_dir, name)
        for name in ("match_reviews", "second_catalog")
    )
    scored_df = training.score_reviews(house, reviews_df, entries_df, sample)
    assert match_model.match_quality(scored_df).first().accuracy >= 0.9
    assert "| precision | " in read_report(
        house, "match_model"
    ) and "| recall | " in read_report(house, "match_model")
    valid_df = reviews_df.join(entries_df, "entry_id", "left_semi").join(
        sample, "track_id", "left_semi"
    )
    expected_df = valid_df.where(is_held_out() | isnull("same_recording"))
    assert collect_sorted_rows(
        scored_df, "review_id", "same_recording"
    ) == collect_sorted_rows(expected_df, "review_id", "same_recording")

    flipped_df = reviews_df.withColumn(
        "same_recording", col("same_recording") != is_held_out()
    )
    rescored_df = match_model.predict_matches(flipped_df, entries_df, sample)
    assert_same_rows(
        *(df.drop("same_recording").collect() for df in (scored_df, rescored_df))
    )


def test_predictions_are_valid_for_edge_case_rows(spark, odd_dir):
    assert all(
        0 <= row.predicted <= 100
        for row in learning.popularity_prediction(spark, odd_dir).collect()
    )
    assert all(
        row.predicted_genre is not None
        for row in learning.genre_classifier(spark, odd_dir).collect()
    )
    assert all(
        0 <= row.probability <= 1
        for row in learning.learned_track_matcher(spark, odd_dir).collect()
    )


def test_predictions_with_empty_training_set(spark):
    unlabelled_df = make_tracks_from_points(spark, random_points(3))
    assert all(
        0 <= row.predicted <= 100
        for row in popularity_model.predict_popularity(unlabelled_df).collect()
    )
    assert (
        collect_sorted_rows(
            genre_model.predict_genres(unlabelled_df), "predicted_genre"
        )
        == [(None,)] * 3
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (learning.popularity_regression, 7),
        (learning.adjusted_feature_effects, 6),
        (learning.feature_components, 0),
        (learning.sound_clusters, 0),
        (learning.similar_tracks, 0),
        (learning.popularity_prediction, 0),
        (learning.genre_classifier, 0),
        (learning.learned_track_matcher, 0),
    ],
)
def test_models_run_on_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
