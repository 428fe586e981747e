"""Per-artist summary statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from cratehouse.schemas import FEATURES


def artist_profiles(tracks: DataFrame) -> DataFrame:
    """Return each artist's track count, active years, main genre, top track, exact median popularity and feature means.

    All metrics are derived from two per-artist histograms, by popularity and by genre, built in a single pass. Map-side
    aggregation reduces a skewed key, such as a catch-all artist credit, to its histogram bins before the shuffle.
    """
    grouping_sets = [["artist_key", "popularity"], ["artist_key", "genre"]]
    grouped = tracks.filter(isnotnull("artist_key")).groupingSets(
        grouping_sets, "artist_key", "popularity", "genre"
    )
    bins = grouped.agg(
        (grouping("genre") == 1).alias("by_popularity"),
        count("*").alias("n"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("track_id").alias("first_track_id"),
        *[F.sum(feature).alias(f"sum_{feature}") for feature in FEATURES],
        *[count(feature).alias(f"n_{feature}") for feature in FEATURES],
    )

    n_rated = F.sum(when(isnotnull("popularity"), col("n")))
    running_window = Window.partitionBy("artist_key").orderBy("popularity")
    artist_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_bins = bins.withColumn(
        "past_middle", 2 * n_rated.over(running_window) - n_rated.over(artist_window)
    )

    def min_popularity_if(condition: Column) -> Column:
        return F.min(when(condition, col("popularity").cast("double")))

    median = (
        min_popularity_if(col("past_middle") >= 0)
        + min_popularity_if(col("past_middle") > 0)
    ) / 2
    is_popularity_bin = col("by_popularity")
    return cumulative_bins.groupBy("artist_key").agg(
        F.sum(when(is_popularity_bin, col("n"))).alias("n_tracks"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        min_by("genre", when(isnotnull("genre"), struct(-col("n"), "genre"))).alias(
            "main_genre"
        ),
        max_by("first_track_id", when(is_popularity_bin, struct("popularity"))).alias(
            "top_track_id"
        ),
        median.alias("median_popularity"),
        *[
            try_divide(F.sum(f"sum_{feature}"), F.sum(f"n_{feature}")).alias(feature)
            for feature in FEATURES
        ],
    )
