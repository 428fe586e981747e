"""Audit reports on the effects of cleaning, matching and loading, and on the data issues that remain."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from cratehouse.functions.statistics import percentage, total, varies
from cratehouse.operators.cleaning import (
    deduplicate_listings,
    parse_integer_field,
    with_decade,
)
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.origins import with_artist_key
from cratehouse.operators.ranking import top_k_rows
from cratehouse.operators.reshaping import union_all
from cratehouse.operators.star import FACT_DIMENSIONS, Dimension, number_members
from cratehouse.runtime import run_concurrently, materialize, materialize_with_metrics


def reconcile_layers(records: DataFrame) -> DataFrame:
    """Count the raw records per decade that are duplicates, have a null id, are superseded, or reach silver."""
    records_with_decade = with_decade(records)
    listings = records_with_decade.groupBy(
        "row_idx", "decade", isnull("track_id").alias("no_id")
    ).count()
    bronze_counts = listings.groupBy("decade").agg(
        F.sum("count").alias("rows"),
        count("*").alias("listings"),
        count_if("no_id").alias("no_id"),
    )
    silver_counts = (
        deduplicate_listings(records_with_decade)
        .groupBy("decade")
        .agg(count("*").alias("kept"))
    )
    by_decade = union_all([bronze_counts, silver_counts]).groupBy("decade")
    return by_decade.agg(
        total("rows").alias("bronze_rows"),
        (total("rows") - total("listings")).alias("repeated_rows"),
        total("no_id").alias("null_id_rows"),
        (total("listings") - total("no_id") - total("kept")).alias("superseded_rows"),
        total("kept").alias("silver_rows"),
    )


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Report tracks with multiple listings: which is kept, how they differ, and whether file order broke a tie."""
    # Most tracks have one listing. Find duplicates from the key columns first so only they need distinct counts.
    by_track = records.groupBy("track_id").agg(
        varies(col("row_idx")).alias("is_relisted")
    )
    duplicate_ids = materialize(by_track.filter("is_relisted").select("track_id"))
    fields = records.select(
        "track_id",
        "row_idx",
        "genre",
        "year",
        "popularity",
        spark_partition_id().alias("split"),
    )
    joined = lookup_join(
        fields, duplicate_ids, ["track_id"], spread_by=["row_idx", "split"], how="inner"
    )
    listings = joined.withColumns(
        {name: parse_integer_field(name) for name in ("year", "popularity")}
    )
    popularity_sort_key = coalesce(col("popularity").cast("long"), lit(-(2**32)))
    first_best_idx = min_by("row_idx", struct(-popularity_sort_key, "row_idx"))
    last_best_idx = max_by("row_idx", struct(popularity_sort_key, "row_idx"))
    return listings.groupBy("track_id").agg(
        count_distinct("row_idx").alias("n_listings"),
        first_best_idx.alias("kept_row_idx"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        count_distinct("genre").alias("n_genres"),
        count_distinct("year").alias("n_years"),
        (first_best_idx != last_best_idx).alias("tied"),
    )


def count_tracks_per_artist(tracks: DataFrame) -> DataFrame:
    """Return ``n_tracks`` per artist key, pre-aggregating by name so that each name is normalized only once."""
    name_counts = with_artist_key(tracks.groupBy("artist_name").count())
    return name_counts.groupBy("artist_key").agg(F.sum("count").alias("n_tracks"))


def find_ambiguous_artists(tracks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the distinct names, registry ids and countries for each lookup key, along with the tracks affected."""
    by_key = with_artist_key(lookup).groupBy("artist_key")
    distinct_counts = by_key.agg(
        count_distinct("artist_name").alias("n_names"),
        count_distinct("mb_artist_mbid").alias("n_mbids"),
        count_distinct("country").alias("n_countries"),
    )
    flagged = distinct_counts.withColumn("needs_review", col("n_mbids") > 1)
    return flagged.join(count_tracks_per_artist(tracks), "artist_key", "left").fillna(
        0, "n_tracks"
    )


def find_lookup_gaps(tracks: DataFrame, lookup: DataFrame, k: int = 200) -> DataFrame:
    """Return the top ``k`` artists missing from the lookup, by track count, with the cumulative coverage they would add."""
    name_counts, metrics = materialize_with_metrics(
        tracks.groupBy("artist_name").count(), total("count").alias("n_tracks")
    )
    by_key = (
        with_artist_key(name_counts)
        .filter(col("artist_key") != "")
        .groupBy("artist_key")
    )
    artists = by_key.agg(
        min_by("artist_name", struct(-col("count"), "artist_name")).alias(
            "artist_name"
        ),
        F.sum("count").alias("n_tracks"),
    )
    missing = artists.join(
        with_artist_key(lookup).select("artist_key").distinct(),
        "artist_key",
        "left_anti",
    )
    cumulative_tracks = F.sum("n_tracks").over(Window.orderBy("position"))
    cumulative_pct = percentage(cumulative_tracks, lit(metrics["n_tracks"])).alias(
        "cumulative_pct"
    )
    top_missing = top_k_rows(missing, [desc("n_tracks"), "artist_key"], k)
    return top_missing.select(
        "position", "artist_key", "artist_name", "n_tracks", cumulative_pct
    )


def audit_stale_dimensions(old_tracks: DataFrame, new_tracks: DataFrame) -> DataFrame:
    """Check the foreign keys of a track fact built from ``new_tracks`` against dimensions built from ``old_tracks``.

    A full refresh reassigns all surrogate keys, so a partially replaced warehouse contains orphaned keys and, worse,
    keys that reference the wrong member, which orphan checks miss. Returns one row per dimension, counting the fact
    rows whose key is null, orphaned, mismatched or valid. Works on distinct members without building the fact table.
    """

    def assign_surrogate_keys(tracks: DataFrame, dimension: Dimension) -> DataFrame:
        # Nulls sort last, so treating null as a member doesn't change the other members' keys.
        members = (
            tracks.withColumnRenamed("genre", "genre_name")
            .groupBy(*dimension.natural_key)
            .count()
        )
        return number_members(members, dimension).toDF("key", "member", "count")

    def audit_dimension(dimension: Dimension) -> DataFrame:
        old, new = run_concurrently(
            spark,
            *[
                partial(assign_surrogate_keys, df, dimension)
                for df in (old_tracks, new_tracks)
            ]
        )
        key_status = (
            when(isnull("member"), "n_null")
            .when(isnull("found"), "n_orphans")
            .when(col("found") != col("member"), "n_mispointed")
            .otherwise("n_sound")
        )
        statuses = ("n_null", "n_orphans", "n_mispointed", "n_sound")
        counts = [
            total(when(key_status == name, col("count"))).alias(name)
            for name in statuses
        ]
        joined = new.join(
            old.select("key", col("member").alias("found")), "key", "left"
        )
        return joined.agg(lit(dimension.name).alias("dimension"), *counts)

    spark = old_tracks.sparkSession
    return union_all(
        run_concurrently(
            spark,
            *[partial(audit_dimension, dimension) for dimension in FACT_DIMENSIONS]
        )
    )


def summarize_matches(matched: DataFrame) -> DataFrame:
    """Compute control totals for the matched layer by decade and match method."""
    return matched.groupBy("decade", "match_method").agg(
        count("*").alias("n_tracks"),
        count_distinct("artist_key").alias("n_artists"),
        count("country").alias("with_country"),
        total("popularity").alias("popularity_sum"),
    )


def summarize_decades(bronze: DataFrame) -> DataFrame:
    """Compute control totals for the bronze layer by decade."""
    return bronze.groupBy("decade").agg(
        count("*").alias("n_rows"), count_distinct("track_id").alias("n_track_ids")
    )
