"""Queries for record linkage across sources and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.matching import clusters, links
from cratehouse.operators.popularity import get_latest_isrcs
from cratehouse.queries.layers import (
    NAME_KEY_SQL,
    WITH_TRACKS_SQL,
    origins_in,
    tracks_in,
)
from cratehouse.queries.popularity import RECORDING_CODES_SQL, SONG_KEY_SQL
from cratehouse.sources.inputs import read_input


def fuzzy_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelt or reordered artist names to MusicBrainz entries when the exact key has no match."""
    return links.match_artists(tracks_in(spark, data_dir), origins_in(spark, data_dir))


def fuzzy_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best track match per second-catalogue entry (token-set score >= 90, duration within 3 seconds)."""
    return links.match_entries(
        read_input(spark, data_dir, "second_catalog"), tracks_in(spark, data_dir)
    )


def match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each second-catalogue entry by ISRC, falling back to id and then to a fuzzy artist and title match."""
    isrcs_df = get_latest_isrcs(read_input(spark, data_dir, "popularity_polls"))
    return links.link_entries(
        read_input(spark, data_dir, "second_catalog"),
        tracks_in(spark, data_dir),
        isrcs_df,
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist name variants and aliases that are connected by shared MusicBrainz ids."""
    return clusters.artist_identity_clusters(
        read_input(spark, data_dir, "artist_lookup"), tracks_in(spark, data_dir)
    )


# Computes connected components as roots(node, root). Requires an edge list links(one, other)
# that contains both directions of every edge and a self-loop for every node.
_ROOTS_SQL = """
reached(node, via) AS (SELECT one, other FROM links UNION SELECT node, other FROM reached JOIN links ON via = one),
roots AS (SELECT node, min(via) AS root FROM reached GROUP BY node)"""

ARTIST_CLUSTERS_SQL = f"""{WITH_TRACKS_SQL},
ties AS (
    SELECT DISTINCT {NAME_KEY_SQL.format("name")} AS node, mb_artist_mbid
    FROM (SELECT unnest([artist_name, mb_name]) AS name, mb_artist_mbid FROM artist_lookup) WHERE node <> ''
), links AS (
    SELECT node AS one, node AS other FROM ties
    UNION SELECT a.node, b.node FROM ties a JOIN ties b USING (mb_artist_mbid)
), {_ROOTS_SQL},
sizes AS (
    SELECT root, count(DISTINCT node) AS n_keys, count(track_id) AS n_tracks
    FROM roots LEFT JOIN tracks ON node = artist_key GROUP BY root
)
SELECT node AS artist_key, root AS cluster_key, n_keys, n_tracks FROM roots JOIN sizes USING (root)"""


def recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reissues of the same recording across track ids and flag the most popular track in each cluster."""
    isrcs_df = get_latest_isrcs(read_input(spark, data_dir, "popularity_polls"))
    return clusters.recording_clusters(tracks_in(spark, data_dir), isrcs_df)


RECORDING_CLUSTERS_SQL = f"""{WITH_TRACKS_SQL},
issues AS (SELECT *, {SONG_KEY_SQL} AS song FROM tracks LEFT JOIN ({RECORDING_CODES_SQL}) USING (track_id)),
links AS (
    SELECT track_id AS one, track_id AS other FROM issues
    UNION SELECT a.track_id, b.track_id FROM issues a JOIN issues b USING (isrc)
    UNION SELECT a.track_id, b.track_id FROM issues a JOIN issues b USING (song)
    WHERE abs(a.duration_ms::BIGINT - b.duration_ms) <= 3000
), {_ROOTS_SQL}
SELECT track_id, root AS recording_id, count(*) OVER (PARTITION BY root) AS n_tracks,
    row_number() OVER (PARTITION BY root ORDER BY popularity DESC NULLS LAST, track_id) = 1 AS is_best
FROM tracks JOIN roots ON track_id = node"""
