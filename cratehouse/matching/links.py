"""Link catalogue artists to the registry, and second-catalogue entries to tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnotnull, isnull, lit, when

from cratehouse.functions.evaluation import evaluate_once
from cratehouse.functions.names import tokenize_key, song_key, valid_isrc
from cratehouse.matching.fuzzy_join import MIN_SCORE, find_best_matches
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.origins import NO_MATCH, with_artist_key
from cratehouse.runtime import materialize

# Maximum duration difference between two listings of the same recording.
MAX_DURATION_GAP_MS = 3000


def match_artists(
    tracks_df: DataFrame, origins_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Fuzzy-match each artist key missing from ``origins_df``, returning the best ``lookup_key``, score and country."""

    def prepare_artist_records(artists_df: DataFrame) -> DataFrame:
        key = col("artist_key")
        return (
            artists_df.filter(key != "")
            .select(key, tokenize_key(key), lit(0))
            .toDF("id", "words", "measure")
        )

    keys_df = (
        with_artist_key(tracks_df.select("artist_name").distinct())
        .select("artist_key")
        .distinct()
    )
    unmatched_df = keys_df.join(origins_df, "artist_key", "left_anti")
    matches_df = find_best_matches(
        prepare_artist_records(unmatched_df),
        prepare_artist_records(origins_df),
        min_score=min_score,
    )
    countries_df = origins_df.select(col("artist_key").alias("match_id"), "country")
    with_country_df = lookup_join(
        materialize(matches_df), countries_df, ["match_id"], spread_by=["id"]
    )
    return with_country_df.select(
        col("id").alias("artist_key"),
        col("match_id").alias("lookup_key"),
        "score",
        "country",
    )


def match_entries(
    entries_df: DataFrame,
    tracks_df: DataFrame,
    min_score: float = MIN_SCORE,
    max_gap_ms: int = MAX_DURATION_GAP_MS,
) -> DataFrame:
    """Return each entry's best artist and title match, if any, among tracks within ``max_gap_ms`` of its duration."""
    probes_df = _prepare_song_records(
        entries_df.select("entry_id", get("artists", 0), "title", "duration_ms")
    )
    index_df = _prepare_song_records(
        tracks_df.select("track_id", "artist_name", "track_name", "duration_ms")
    )
    matches_df = find_best_matches(
        probes_df, index_df, max_gap=max_gap_ms, min_score=min_score
    )
    return matches_df.withColumn("gap", col("gap").cast("int")).toDF(
        "entry_id", "track_id", "score", "duration_gap_ms"
    )


def _prepare_song_records(df: DataFrame) -> DataFrame:
    with_duration_df = df.toDF("id", "artist", "title", "measure").filter(
        isnotnull("measure")
    )
    keyed_df = with_duration_df.withColumn(
        "song", evaluate_once(song_key(col("artist"), col("title")))
    ).filter(col("song") != "")
    return keyed_df.select("id", tokenize_key(col("song")).alias("words"), "measure")


def link_entries(
    entries_df: DataFrame, tracks_df: DataFrame, isrc_df: DataFrame
) -> DataFrame:
    """Return every entry with its track, matching on ``isrc``, then ``track_id``, then ``fuzzy`` artist and title.

    ``isrc_df`` maps tracks to ISRCs. If tracks share an ISRC, the entry's own track id is preferred, then the smallest.
    Only entries left unmatched by both exact joins go through the fuzzy join.
    """
    track_details_df = tracks_df.select(
        "track_id", "artist_name", "track_name", "duration_ms"
    )
    tracks_with_isrc_df = materialize(
        track_details_df.join(isrc_df, "track_id", "left")
    )
    isrc_lookup_df = (
        tracks_with_isrc_df.filter(isnotnull("isrc"))
        .groupBy("isrc")
        .agg(F.min("track_id").alias("first_with_code"))
    )
    id_lookup_df = tracks_with_isrc_df.select(
        "track_id", lit(True).alias("is_known"), col("isrc").alias("own_code")
    )

    linked_df = entries_df.withColumn("isrc", valid_isrc(col("isrc")))
    linked_df = lookup_join(linked_df, isrc_lookup_df, ["isrc"], spread_by=["entry_id"])
    linked_df = lookup_join(
        linked_df, id_lookup_df, ["track_id"], spread_by=["entry_id"]
    )
    id_match = when(col("is_known"), col("track_id"))
    id_and_isrc_match = when(col("own_code") == col("isrc"), id_match)
    exact_track = coalesce(id_and_isrc_match, "first_with_code", id_match).alias(
        "exact_track"
    )
    method = (
        when(isnotnull("first_with_code"), "isrc")
        .when(col("is_known"), "track_id")
        .alias("method")
    )
    exact_results_df = materialize(
        linked_df.select(
            "entry_id", "artists", "title", "duration_ms", exact_track, method
        )
    )

    matched_df = exact_results_df.filter(isnotnull("method")).select(
        "entry_id", "exact_track", "method"
    )
    unmatched_df = exact_results_df.filter(isnull("method"))
    fuzzy_results_df = unmatched_df.join(
        match_entries(unmatched_df, tracks_with_isrc_df), "entry_id", "left"
    ).select(
        "entry_id",
        "track_id",
        when(isnotnull("track_id"), "fuzzy").otherwise(NO_MATCH).alias("match_method"),
    )
    return fuzzy_results_df.union(matched_df)
