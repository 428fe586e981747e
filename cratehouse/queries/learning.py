"""Queries that fit models to the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.models import fixed_effects, kmeans, linear, neighbors
from cratehouse.plans import training
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.layers import RUN_DATE, tracks_in
from cratehouse.sources.inputs import read_input


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress popularity on all six features jointly to separate the effects of correlated features."""
    return linear.popularity_regression(tracks_in(spark, data_dir))


def adjusted_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's association with popularity, controlling for artist, genre and release year."""
    return fixed_effects.adjusted_feature_effects(tracks_in(spark, data_dir))


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the audio features."""
    return linear.principal_components(tracks_in(spark, data_dir))


def sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into 12 k-means clusters using only audio features, reporting genres for comparison."""
    return kmeans.cluster_by_audio_features(tracks_in(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features and flag those in the same genre."""
    return neighbors.find_similar_tracks(tracks_in(spark, data_dir))


def popularity_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for held-out tracks and tracks with no popularity score."""
    return training.score_popularity(
        Lakehouse.scratch(spark), tracks_in(spark, data_dir), RUN_DATE
    ).drop("baseline")


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre of each held-out or unlabelled track from its audio features."""
    return training.score_genres(
        Lakehouse.scratch(spark), tracks_in(spark, data_dir), RUN_DATE
    )


def learned_track_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out or unlabelled entry-track pair is the same recording."""
    reviews_df = read_input(spark, data_dir, "match_reviews")
    entries_df = read_input(spark, data_dir, "second_catalog")
    return training.score_reviews(
        Lakehouse.scratch(spark),
        reviews_df,
        entries_df,
        tracks_in(spark, data_dir),
        RUN_DATE,
    )
