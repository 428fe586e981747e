"""Catalogue profiling: type inference, distinct counts, heavy hitters and quantiles, each in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from cratehouse.functions.names import name_key
from cratehouse.functions.numbers import value_kind
from cratehouse.functions.statistics import total
from cratehouse.operators.audits import count_tracks_per_artist
from cratehouse.operators.reshaping import pad_with_labels
from cratehouse.schemas import CATALOG_FIELDS, FEATURES

VALUE_TYPES = ("null", "integer", "decimal", "text")
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8% and is exact for small sets.
SKETCH_BITS = 14


def infer_types(
    records: DataFrame, fields: Sequence[str] = CATALOG_FIELDS
) -> DataFrame:
    """Infer the narrowest lossless type for each string column and count its values by type."""
    values = records.unpivot([], list(fields), "column_name", "value")
    type_counts = values.groupBy(
        "column_name", value_kind(col("value")).alias("kind")
    ).count()
    totals = {
        kind: total(when(col("kind") == kind, col("count"))) for kind in VALUE_TYPES
    }
    data_type = (
        when(totals["text"] > 0, "string")
        .when(totals["decimal"] > 0, "double")
        .when(totals["integer"] > 0, "bigint")
        .otherwise("string")
    )
    by_field = pad_with_labels(type_counts, "column_name", fields).groupBy(
        "column_name"
    )
    return by_field.agg(
        data_type.alias("inferred_type"),
        *[totals[kind].alias(f"n_{kind}") for kind in VALUE_TYPES],
    )


def with_inferred_types(
    records: DataFrame, fields: Sequence[str] = CATALOG_FIELDS
) -> DataFrame:
    """Cast each string column to the type inferred by :func:`infer_types`."""
    types = (
        infer_types(records, fields).select("column_name", "inferred_type").collect()
    )
    return records.withColumns(
        {name: col(name).cast(data_type) for name, data_type in types}
    )


def approx_catalog_counts(records: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct track ids and artist keys per genre; the null-genre row is the grand total.

    The total merges the per-genre sketches, so the records are scanned once and only sketches are shuffled.
    """

    def build_sketch(value: Column, source_col: str) -> Column:
        # HLL sketches ignore empty strings, which are valid keys here, so hash the value first.
        return hll_sketch_agg(when(isnotnull(source_col), xxhash64(value)), SKETCH_BITS)

    genre_sketches = records.groupBy("genre").agg(
        count("*").alias("n_rows"),
        build_sketch(col("track_id"), "track_id").alias("n_track_ids"),
        build_sketch(name_key(col("artist_name")), "artist_name").alias("n_artists"),
    )
    grand_total_key = array(lit(None).cast("string"))
    exploded = genre_sketches.withColumn(
        "genre", explode(array_union(array("genre"), grand_total_key))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("n_track_ids", "n_artists")
    ]
    return (
        pad_with_labels(exploded, "genre", [None])
        .groupBy("genre")
        .agg(total("n_rows").alias("n_rows"), *estimates)
    )


def approx_feature_quantiles(tracks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate five quantiles per genre and feature, each an observed value within ``rank_error * n`` of its rank."""

    def summarise(feature: str) -> Column:
        quantiles = percentile_approx(
            feature, list(QUANTILES.values()), int(1 / rank_error)
        )
        return struct(
            lit(feature).alias("feature"),
            count(feature).alias("n"),
            quantiles.alias("quantiles"),
        )

    # Group by genre only to keep cardinality low; with many groups, Spark falls back to sort-based aggregation.
    stats = (
        tracks.filter(isnotnull("genre"))
        .groupBy("genre")
        .agg(array(*map(summarise, FEATURES)).alias("features"))
    )
    q_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        stats.select("genre", inline("features"))
        .filter(col("n") > 0)
        .select("genre", "feature", "n", *q_cols)
    )


def frequent_artist_keys(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return exact counts for artist keys that account for at least ``min_share`` of the raw records with an artist."""
    key_counts = count_tracks_per_artist(records).withColumnRenamed(
        "n_tracks", "n_rows"
    )
    with_total = key_counts.withColumn(
        "total_rows", records.agg(count("artist_name")).scalar()
    )
    return with_total.filter(col("n_rows") / col("total_rows") >= min_share)
