"""Cross-checks of catalogue values against independent sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    log1p,
)

from cratehouse.functions.numbers import is_finite
from cratehouse.functions.predicates import all_not_null
from cratehouse.functions.statistics import correlation
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.numbering import add_running_total
from cratehouse.operators.reshaping import pad_with_labels
from cratehouse.operators.responses import (
    attach_feature_records,
    extract_feature_columns,
)
from cratehouse.runtime import materialize
from cratehouse.schemas import FEATURES

AUDIENCE_MEASURES = ("listeners", "playcount")


def live_feature_crosscheck(
    tracks: DataFrame, items: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compare the feature service's values for the resolved ``items`` with the catalogue's, per feature."""
    records = attach_feature_records(
        items.select("track_id", "resource_id").distinct(), responses
    )
    pairs = _join_feature_values(
        tracks,
        records.select("track_id", "resource_id", *extract_feature_columns()),
        "resource_id",
    )
    n, bias, mae, pearson = _agreement_metrics()
    max_abs_error = F.max(F.abs("gap")).alias("max_abs_error")
    return (
        pad_with_labels(pairs, "feature", FEATURES)
        .groupBy("feature")
        .agg(n, bias, mae, max_abs_error, pearson)
    )


def catalog_feature_crosscheck(
    tracks: DataFrame, second_catalog: DataFrame
) -> DataFrame:
    """Compare a second catalogue's values with the main catalogue's, joined on track id, per decade and feature."""
    pairs = _join_feature_values(tracks, second_catalog, "entry_id")
    return (
        pairs.filter(isnotnull("decade"))
        .groupBy("decade", "feature")
        .agg(*_agreement_metrics())
    )


def _join_feature_values(
    tracks: DataFrame, external: DataFrame, external_id_col: str
) -> DataFrame:
    """Join on track id and return one row per ``external`` row and feature where both values are finite."""
    external_features = external.select(
        "track_id", external_id_col, array(*FEATURES).alias("theirs")
    )
    catalog_features = tracks.select(
        "track_id", "decade", array(*FEATURES).alias("ours")
    )
    joined = lookup_join(
        external_features,
        catalog_features,
        ["track_id"],
        spread_by=[external_id_col],
        how="inner",
    )
    pairs = joined.select(
        "decade",
        inline(arrays_zip(lit(list(FEATURES)).alias("feature"), "ours", "theirs")),
    )
    finite_pairs = pairs.filter(is_finite(col("ours")) & is_finite(col("theirs")))
    return finite_pairs.withColumn("gap", col("theirs") - col("ours"))


def _agreement_metrics() -> list[Column]:
    return [
        count("gap").alias("n"),
        avg("gap").alias("bias"),
        avg(F.abs("gap")).alias("mean_abs_error"),
        correlation(col("ours"), col("theirs")).alias("correlation"),
    ]


def popularity_vs_audience(tracks: DataFrame) -> DataFrame:
    """Correlate popularity with ``listeners`` and ``playcount``: Pearson, Pearson on log counts, and Spearman."""
    counts = tracks.unpivot(
        ["track_id", "popularity"], list(AUDIENCE_MEASURES), "measure", "audience"
    )
    pairs = materialize(counts.filter(all_not_null("popularity", "audience")))

    # Rank the distinct values of all four series together. This offsets each series' ranks by a constant,
    # which does not affect the correlation.
    rank_keys = ["measure", "side", "value"]
    value_counts = (
        pairs.unpivot("measure", ["popularity", "audience"], "side", "value")
        .groupBy(*rank_keys)
        .count()
    )
    mean_rank = col("last_rank") - (col("count") - 1) / 2
    ranks = add_running_total(value_counts, rank_keys, "count", "last_rank")
    for side in ("popularity", "audience"):
        side_ranks = ranks.filter(col("side") == side)
        side_ranks = side_ranks.select(
            "measure", col("value").alias(side), mean_rank.alias(f"{side}_rank")
        )
        pairs = lookup_join(
            pairs, side_ranks, ["measure", side], spread_by=["track_id"]
        )

    popularity = col("popularity")
    audience = col("audience")
    by_measure = pad_with_labels(pairs, "measure", AUDIENCE_MEASURES).groupBy("measure")
    return by_measure.agg(
        count(audience).alias("n"),
        correlation(popularity, audience).alias("pearson"),
        correlation(popularity, log1p(audience)).alias("pearson_log"),
        correlation(col("popularity_rank"), col("audience_rank")).alias("spearman"),
    )
