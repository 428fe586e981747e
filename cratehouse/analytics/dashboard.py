"""Dashboard queries: audio features against popularity, over time, by country and by genre.

Each function takes tracks with silver column names. :class:`Dashboard` runs the same queries on a star schema.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnotnull,
    struct,
    try_divide,
    when,
)

from cratehouse.functions.predicates import all_not_null
from cratehouse.functions.statistics import correlation, means
from cratehouse.operators.origins import coverage_metrics, has_location
from cratehouse.operators.ranking import sample_rows, top_k_per_key, top_k_rows
from cratehouse.operators.reshaping import unpivot_features, combine_summaries
from cratehouse.operators.star import StarSchema
from cratehouse.schemas import FEATURES

# Dashboard defaults.
DEFAULT_FEATURE = "danceability"
TREND_FEATURES = ("danceability", "energy", "acousticness")
SCATTER_POINTS = 5000
TOP_COUNTRIES = 10
TOP_GENRES = 15
MIN_COUNTRY_TRACKS = 30

# Relative tolerance for comparing means; smaller differences are floating-point error from summation order.
MEAN_PRECISION = 1e-12


def overview(matched: DataFrame) -> DataFrame:
    """Return summary metrics: track, artist, genre and region counts, year range and origin coverage."""
    return matched.agg(
        count("*").alias("n_tracks"),
        count_distinct("artist_key").alias("n_artists"),
        count_distinct("genre").alias("n_genres"),
        count_distinct(when(has_location(), struct("country", "area"))).alias(
            "n_regions"
        ),
        F.min("year").alias("y0"),
        F.max("year").alias("y1"),
        *coverage_metrics(),
    )


def feature_correlation(
    tracks: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank features by ascending correlation with popularity, rounded to three decimals; omit undefined results."""
    pearson = F.round(correlation(col("value"), col("popularity")), 3).alias(
        "correlation"
    )
    correlations = (
        unpivot_features(tracks, ["popularity"], features)
        .groupBy("feature")
        .agg(pearson)
    )
    return top_k_rows(
        correlations.filter(isnotnull("correlation")),
        ["correlation", "feature"],
        len(features),
    )


def popularity_pairs(tracks: DataFrame, feature: str = DEFAULT_FEATURE) -> DataFrame:
    """Return ``feature`` as ``x`` and popularity as ``y`` for tracks where both are non-null."""
    pairs = tracks.filter(all_not_null(feature, "popularity")).select(
        "track_id", feature, "popularity"
    )
    return pairs.toDF("track_sk", "x", "y")


def scatter_sample(
    tracks: DataFrame,
    feature: str = DEFAULT_FEATURE,
    n: int = SCATTER_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of :func:`popularity_pairs` that is small enough to plot."""
    return sample_rows(popularity_pairs(tracks, feature), "track_sk", n, seed)


def yearly_trend(
    tracks: DataFrame, features: Sequence[str] = TREND_FEATURES
) -> DataFrame:
    """Return each feature's ``mean`` per release year in long format, or no rows if ``features`` is empty."""
    if not features:
        return yearly_trend(tracks).limit(0)
    yearly_means = (
        tracks.filter(isnotnull("year")).groupBy("year").agg(*means(features))
    )
    return unpivot_features(yearly_means, ["year"], features, "mean")


def country_signature(
    tracks: DataFrame,
    feature: str = DEFAULT_FEATURE,
    k: int = TOP_COUNTRIES,
    min_tracks: int = MIN_COUNTRY_TRACKS,
) -> DataFrame:
    """Return the top ``k`` countries by track count (at least ``min_tracks``), ranked by ascending feature mean."""
    return _ranked_means(
        tracks.withColumnRenamed("country", "country_code"),
        "country_code",
        feature,
        k,
        min_tracks,
    )


def genre_ranking(
    tracks: DataFrame, feature: str = DEFAULT_FEATURE, k: int = TOP_GENRES
) -> DataFrame:
    """Return the top ``k`` genres by track count, ranked by ascending feature mean."""
    return _ranked_means(
        tracks.withColumnRenamed("genre", "genre_name"), "genre_name", feature, k
    )


def _ranked_means(
    tracks: DataFrame, group: str, feature: str, k: int, min_tracks: int = 1
) -> DataFrame:
    stats = (
        tracks.filter(isnotnull(group))
        .groupBy(group)
        .agg(count("*").alias("n"), avg(feature).alias("mean"))
    )
    eligible_groups = stats.filter(col("n") >= min_tracks)
    return top_k_rows(
        eligible_groups, [desc("n"), group], k, rank_by=[asc_nulls_last("mean"), group]
    )


def genre_profile(tracks: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Return the six feature means for the top ``k`` genres by track count."""
    by_genre = tracks.filter(isnotnull("genre")).groupBy(
        col("genre").alias("genre_name")
    )
    genre_stats = by_genre.agg(count("*").alias("n"), *means(FEATURES))
    return genre_stats.orderBy(desc("n"), "genre_name").limit(k).drop("n")


def genre_heatmap(tracks: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Min-max scale each feature of :func:`genre_profile` over its ``k`` rows; constant features become null."""
    global_window = Window.partitionBy()

    def min_max_scale(feature: str) -> Column:
        low = F.min(feature).over(global_window)
        high = F.max(feature).over(global_window)
        return when(
            high - low > MEAN_PRECISION * F.abs(high),
            (col(feature) - low) / (high - low),
        ).alias(feature)

    return genre_profile(tracks, k).select("genre_name", *map(min_max_scale, FEATURES))


def top_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular tracks per genre and year."""
    valid_tracks = tracks.filter(all_not_null("genre", "year", "popularity"))
    ranked = top_k_per_key(
        valid_tracks, ["genre", "year"], [desc("popularity"), "track_id"], k
    )
    return ranked.select(
        "genre",
        "year",
        "position",
        "track_id",
        "track_name",
        "artist_name",
        "popularity",
    )


def summary_cube(matched: DataFrame) -> DataFrame:
    """Build a cube of track counts, exact distinct artist counts and means over genre, year and country.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for year and 1 for country. An artist has a
    single country, so the per-artist aggregation needs only the four grouping sets of genre and year; countries are
    rolled up from its much smaller result.
    """
    measures = ("popularity", *FEATURES)
    groupings = [
        [*genre, *year, "country", "artist_key"]
        for genre, year in product(([], ["genre"]), ([], ["year"]))
    ]
    per_artist = matched.groupingSets(
        groupings, "genre", "year", "country", "artist_key"
    ).agg(
        (4 * grouping("genre") + 2 * grouping("year")).alias("mix"),
        count("*").alias("n_tracks"),
        *[F.sum(name).alias(f"sum_{name}") for name in measures],
        *[count(name).alias(f"n_{name}") for name in measures],
    )
    group_cols = ["mix", "genre", "year"]
    cube = per_artist.groupingSets(
        [group_cols, [*group_cols, "country"]], *group_cols, "country"
    ).agg(
        (col("mix") + grouping("country")).alias("level"),
        F.sum("n_tracks").alias("n_tracks"),
        count("artist_key").alias("n_artists"),
        *[
            try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(name)
            for name in measures
        ],
    )
    return cube.select(
        "level", "genre", "year", "country", "n_tracks", "n_artists", *measures
    )


@dataclass(frozen=True)
class Dashboard:
    """Dashboard queries over a star schema. Methods take the same options as the functions of the same name."""

    star: StarSchema

    def overview(self) -> DataFrame:
        """Return the summary metrics, using dimension table row counts instead of distinct counts."""
        star = self.star
        return combine_summaries(
            star.fact_track.agg(count("*").alias("n_tracks")),
            star.dim_artist.agg(count("*").alias("n_artists")),
            star.dim_genre.agg(count("*").alias("n_genres")),
            star.dim_region.agg(count("*").alias("n_regions")),
            star.dim_time.agg(F.min("year").alias("y0"), F.max("year").alias("y1")),
            star.fact_track.agg(*coverage_metrics()),
        )

    def feature_correlation(self, **options) -> DataFrame:
        return feature_correlation(self.star.with_popularity(), **options)

    def scatter_sample(self, **options) -> DataFrame:
        return scatter_sample(self.star.with_popularity(), **options)

    def yearly_trend(self, **options) -> DataFrame:
        return yearly_trend(self.star.with_year(), **options).orderBy("year", "feature")

    def country_signature(self, **options) -> DataFrame:
        return country_signature(self.star.with_country(), **options)

    def genre_ranking(self, **options) -> DataFrame:
        return genre_ranking(self.star.with_genre(), **options)

    def genre_profile(self, **options) -> DataFrame:
        return genre_profile(self.star.with_genre(), **options)

    def genre_heatmap(self, **options) -> DataFrame:
        return genre_heatmap(self.star.with_genre(), **options)
