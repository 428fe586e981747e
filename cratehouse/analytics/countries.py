"""Robustness checks for the country signatures: coverage bias, genre mix and sensitivity to individual artists."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from cratehouse.analytics.dashboard import (
    DEFAULT_FEATURE,
    MIN_COUNTRY_TRACKS,
    TOP_COUNTRIES,
)
from cratehouse.functions.statistics import percentage
from cratehouse.operators.origins import is_matched
from cratehouse.operators.reshaping import unpivot_features
from cratehouse.runtime import materialize

# CDF of Poisson(1) at 0, 1, ... 16; the next value is indistinguishable from 1 in double precision.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
)


def origin_coverage_bias(matched: DataFrame) -> DataFrame:
    """Return each genre's origin coverage and the mean popularity of its tracks with and without a country."""
    n_tracks = F.count("*")
    n_matched = count_if(is_matched())
    n_with_country = F.count("country")
    return matched.groupBy("genre").agg(
        n_tracks.alias("n_tracks"),
        n_matched.alias("n_matched"),
        n_with_country.alias("n_with_country"),
        percentage(n_matched, n_tracks).alias("matched_pct"),
        percentage(n_with_country, n_tracks).alias("country_pct"),
        avg(when(isnotnull("country"), col("popularity"))).alias("popularity_with"),
        avg(when(isnull("country"), col("popularity"))).alias("popularity_without"),
    )


def country_signature_adjusted(
    matched: DataFrame, min_tracks: int = MIN_COUNTRY_TRACKS
) -> DataFrame:
    """Return each country's feature means and their ``mean_excess`` over the means expected from its genre mix.

    The excess is computed from sums per genre and country, which avoids joining the tracks back to the genre means.
    """
    values = unpivot_features(
        matched.filter(isnotnull("genre")), ["country", "genre", "artist_key"]
    )
    by_genre = ["feature", "country", "genre"]
    by_artist = ["feature", "country", "artist_key"]
    grouped = values.filter(isnotnull("value")).groupingSets(
        [by_genre, by_artist], *by_genre, "artist_key"
    )
    sums = grouped.agg(F.count("*").alias("n"), F.sum("value").alias("sum"))
    # After this aggregation, rows with a null genre hold the country's totals and artist count.
    genre_totals = sums.groupBy(*by_genre).agg(
        F.sum("n").alias("n"),
        F.sum("sum").alias("sum"),
        F.count("artist_key").alias("n_artists"),
    )
    genre_window = Window.partitionBy("feature", "genre")
    expected_sum = (
        col("n") * F.sum("sum").over(genre_window) / F.sum("n").over(genre_window)
    )
    with_excess = genre_totals.withColumn("excess", col("sum") - expected_sum).filter(
        isnotnull("country")
    )

    def sum_over_genres(col_name: str) -> Column:
        return F.sum(when(isnotnull("genre"), col(col_name)))

    country_stats = with_excess.groupBy(
        col("country").alias("country_code"), "feature"
    ).agg(
        sum_over_genres("n").alias("n"),
        F.sum("n_artists").alias("n_artists"),
        (sum_over_genres("sum") / sum_over_genres("n")).alias("mean"),
        (sum_over_genres("excess") / sum_over_genres("n")).alias("mean_excess"),
    )
    return country_stats.filter(col("n") >= min_tracks)


def country_mean_intervals(
    matched: DataFrame,
    feature: str = DEFAULT_FEATURE,
    k: int = TOP_COUNTRIES,
    min_tracks: int = MIN_COUNTRY_TRACKS,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the country means, resampling artists rather than tracks.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): in each resample, every artist gets a Poisson weight
    derived from a hash. Artists are therefore weighted independently regardless of partitioning, and each task
    shuffles only its partial sums per country and resample.
    """
    by_artist = matched.filter(isnotnull("country")).groupBy(
        col("country").alias("country_code"), "artist_key"
    )
    artist_stats = materialize(
        by_artist.agg(
            F.count("*").alias("n_tracks"),
            F.count(feature).alias("n"),
            F.sum(feature).alias("sum"),
        )
    )
    artist_mean = try_divide("sum", "n")
    country_stats = artist_stats.groupBy("country_code").agg(
        F.sum("n_tracks").alias("n_tracks"),
        F.count("sum").alias("n_artists"),
        try_divide(F.sum("sum"), F.sum("n")).alias("mean"),
        F.min(artist_mean).alias("lowest"),
        F.max(artist_mean).alias("highest"),
    )
    top_k = (
        country_stats.filter(col("n_tracks") >= min_tracks)
        .orderBy(desc("n_tracks"), "country_code")
        .limit(k)
    )
    top_countries = broadcast(top_k.filter(isnotnull("mean")))

    eligible_artists = artist_stats.filter(col("n") > 0).join(
        top_countries, "country_code", "left_semi"
    )
    replicated = eligible_artists.withColumn(
        "resample", explode(sequence(lit(1), lit(resamples)))
    )
    weighted = replicated.withColumn(
        "times", _poisson_sample(xxhash64(lit(seed), "artist_key", "resample"))
    )
    weighted_mean = try_divide(
        F.sum(col("times") * col("sum")), F.sum(col("times") * col("n"))
    )
    resample_means = weighted.groupBy("country_code", "resample").agg(
        weighted_mean.alias("figure")
    )
    bounds = resample_means.groupBy("country_code").agg(
        percentile("figure", [0.025, 0.975]).alias("ends")
    )

    low, high = (
        least(greatest(col("ends")[index], "lowest"), "highest") for index in (0, 1)
    )
    intervals = bounds.join(top_countries, "country_code")
    return intervals.select(
        "country_code", "n_artists", "mean", low.alias("low"), high.alias("high")
    )


def _poisson_sample(random_bits: Column) -> Column:
    """Convert 64 random bits to a Poisson(1) variate by inverse transform sampling."""
    return sum(
        (random_bits > int((cdf_value - 0.5) * 2**64)).cast("int")
        for cdf_value in POISSON_CDF
    )
