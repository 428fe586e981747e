"""Entity resolution: cluster directly or transitively linked records into artists and recordings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from cratehouse.functions.names import name_key, song_key
from cratehouse.functions.statistics import total
from cratehouse.matching.links import MAX_DURATION_GAP_MS
from cratehouse.operators.audits import count_tracks_per_artist
from cratehouse.operators.components import connected_components
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import materialize


def artist_identity_clusters(lookup_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Cluster the keys of the lookup's queried and matched names by shared registry id, returning one row per key.

    Registry ids are also graph nodes, so an id with many names needs only one edge per name.
    """
    name_keys = array(name_key(col("artist_name")), name_key(col("mb_name")))
    # Artist keys never contain a colon, so the two node types can't collide.
    registry_node = concat(lit("id:"), "mb_artist_mbid").alias("registry_node")
    exploded_df = lookup_df.select(
        explode(name_keys).alias("artist_key"), registry_node
    )
    edges_df = exploded_df.filter(col("artist_key") != "").distinct()
    components_df = connected_components(
        edges_df.filter(isnotnull("registry_node"))
    ).toDF("artist_key", "component")

    keys_df = edges_df.select("artist_key").distinct()
    enriched_df = keys_df.join(components_df, "artist_key", "left").join(
        count_tracks_per_artist(tracks_df), "artist_key", "left"
    )
    members_df = materialize(
        enriched_df.withColumn("component", coalesce("component", "artist_key"))
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("artist_key").alias("cluster_key"),
        count("*").alias("n_keys"),
        total("n_tracks").alias("n_tracks"),
    )
    return lookup_join(
        members_df.drop("n_tracks"),
        clusters_df,
        ["component"],
        spread_by=["artist_key"],
    ).drop("component")


def recording_clusters(
    tracks_df: DataFrame, isrc_df: DataFrame, max_gap_ms: int = MAX_DURATION_GAP_MS
) -> DataFrame:
    """Return each track with its recording id, its cluster size and whether it is the cluster's most popular track.

    Tracks belong to the same recording if they share an ISRC in ``isrc_df``, or have the same artist and title and
    durations within ``max_gap_ms``. Only tracks with such a link are included in the graph.
    """
    song = song_key(col("artist_name"), col("track_name")).alias("song")
    keyed_tracks_df = materialize(
        tracks_df.select("track_id", "popularity", "duration_ms", song).join(
            isrc_df, "track_id", "left"
        )
    )
    edges_df = _same_isrc_edges(keyed_tracks_df).union(
        _same_song_edges(keyed_tracks_df, max_gap_ms)
    )
    components_df = connected_components(edges_df).toDF("track_id", "component")

    popularity_sort_key = struct(
        isnull("popularity"), -col("popularity").cast("long"), "track_id"
    )
    by_component = components_df.join(keyed_tracks_df, "track_id").groupBy("component")
    recordings_df = by_component.agg(
        F.min("track_id").alias("recording_id"),
        count("*").alias("n_tracks"),
        min_by("track_id", popularity_sort_key).alias("best"),
    )
    clustered_df = lookup_join(
        components_df, recordings_df, ["component"], spread_by=["track_id"]
    )
    return keyed_tracks_df.join(clustered_df, "track_id", "left").select(
        "track_id",
        coalesce("recording_id", "track_id").alias("recording_id"),
        coalesce("n_tracks", lit(1)).alias("n_tracks"),
        (coalesce("best", "track_id") == col("track_id")).alias("is_best"),
    )


def _same_isrc_edges(tracks_df: DataFrame) -> DataFrame:
    """Build an edge from each track with a shared ISRC to the smallest track id with that ISRC."""
    with_isrc_df = tracks_df.filter(isnotnull("isrc")).select("track_id", "isrc")
    hubs_df = (
        with_isrc_df.groupBy("isrc")
        .agg(F.min("track_id").alias("hub"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return lookup_join(
        with_isrc_df, hubs_df, ["isrc"], spread_by=["track_id"], how="inner"
    ).select("track_id", "hub")


def _same_song_edges(tracks_df: DataFrame, max_gap_ms: int) -> DataFrame:
    """Link tracks of the same song and similar duration, giving the all-pairs components with at most two edges each.

    Duration buckets (``cell``) are narrow enough that all their tracks match; the smallest track id is the hub.
    Adjacent buckets are linked if their closest durations match. The window runs over a song's buckets, not its tracks.
    """
    valid_df = tracks_df.filter((col("song") != "") & isnotnull("duration_ms"))
    bucketed_df = valid_df.withColumn(
        "cell", floor(col("duration_ms") / (max_gap_ms + 1))
    )
    buckets_df = bucketed_df.groupBy("song", "cell").agg(
        F.min("track_id").alias("hub"),
        count("*").alias("n"),
        F.min("duration_ms").cast("long").alias("shortest"),
        F.max("duration_ms").alias("longest"),
    )
    song_window = Window.partitionBy("song").orderBy("cell")
    matches_previous = col("shortest") - lag("longest").over(song_window) <= max_gap_ms
    targets = array(
        when(col("n") > 1, col("hub")),
        when(matches_previous, lag("hub").over(song_window)),
    )
    hubs_df = buckets_df.withColumn("targets", targets).select(
        "song", "cell", explode("targets").alias("hub")
    )
    edges_df = lookup_join(
        bucketed_df,
        hubs_df.filter(isnotnull("hub")),
        ["song", "cell"],
        spread_by=["track_id"],
        how="inner",
    )
    return edges_df.select("track_id", "hub")
