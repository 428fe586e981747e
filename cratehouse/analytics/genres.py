"""Audio feature comparisons across genres. Tracks are aggregated once; later steps use one row per genre and feature."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    regr_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cratehouse.functions.predicates import all_not_null
from cratehouse.functions.statistics import correlation, slope, total, varies
from cratehouse.operators.reshaping import unpivot_features, pad_with_labels
from cratehouse.schemas import FEATURES


def correlation_by_genre(tracks: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope of popularity against each feature, per genre."""
    values = unpivot_features(
        tracks.filter(isnotnull("genre")), ["genre", "popularity"]
    )
    value = col("value")
    popularity = col("popularity")
    return values.groupBy("genre", "feature").agg(
        regr_count(popularity, value).alias("n"),
        correlation(value, popularity).alias("correlation"),
        slope(value, popularity).alias("slope"),
    )


def genre_separability(tracks: DataFrame) -> DataFrame:
    """Run a one-way ANOVA per feature to measure the share of its variance explained by genre."""
    n = total("n")
    n_genres = count("genre")
    ss_between = F.sum("between")
    ss_within = F.sum("within")
    by_feature = pad_with_labels(
        _genre_variance_stats(tracks), "feature", FEATURES
    ).groupBy("feature")
    return by_feature.agg(
        n.alias("n"),
        n_genres.alias("n_genres"),
        try_divide(ss_between, ss_between + ss_within).alias("eta_squared"),
        try_divide(
            try_divide(ss_between, n_genres - 1), try_divide(ss_within, n - n_genres)
        ).alias("f_ratio"),
    )


def genre_distances(tracks: DataFrame) -> DataFrame:
    """Compute pairwise Euclidean distances between genre centroids of the standardised features."""
    genre_stats = _genre_variance_stats(tracks.filter(all_not_null(*FEATURES)))
    variance = _over_feature_window(
        F.sum(col("between") + col("within"))
    ) / _over_feature_window(F.sum("n"))
    z_scores = genre_stats.select(
        "feature",
        row_number().over(Window.partitionBy("feature").orderBy("genre")).alias("nth"),
        struct(
            "genre",
            "n",
            coalesce(try_divide("offset", sqrt(variance)), lit(0.0)).alias("z"),
        ).alias("a"),
    )
    # Build only the upper triangle of the distance matrix by equi-joining each genre to all lower row numbers.
    lower_index = explode(sequence(lit(0), col("nth") - 1)).alias("nth")
    pairs = z_scores.join(
        z_scores.select("feature", lower_index, col("a").alias("b")), ["feature", "nth"]
    )
    pair_cols = [
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("genre", "n")
        for side in "ab"
    ]
    return pairs.groupBy(*pair_cols).agg(
        sqrt(F.sum((col("a.z") - col("b.z")) ** 2)).alias("distance")
    )


def _genre_variance_stats(tracks: DataFrame) -> DataFrame:
    """Return ``n``, the mean's ``offset`` from the overall mean and both sums of squares, per feature and genre.

    For constant values, the offset and sums of squares are exactly 0, with no floating-point rounding error.
    """
    values = unpivot_features(tracks.filter(isnotnull("genre")), ["genre"]).filter(
        isnotnull("value")
    )
    genre_stats = values.groupBy("feature", "genre").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        when(varies(col("value")), var_pop("value") * count("*"))
        .otherwise(0.0)
        .alias("within"),
    )
    overall_mean = _over_feature_window(
        F.sum(col("n") * col("mean"))
    ) / _over_feature_window(F.sum("n"))
    can_differ = (
        _over_feature_window(F.min("low")) < _over_feature_window(F.max("high"))
    ) & (_over_feature_window(count("*")) > 1)
    centred = genre_stats.withColumn(
        "offset", when(can_differ, col("mean") - overall_mean).otherwise(0.0)
    )
    return centred.withColumn("between", col("n") * col("offset") ** 2)


def _over_feature_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("feature"))
