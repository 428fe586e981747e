"""Build the star schema (four dimensions and two fact tables) from matched tracks, and denormalize it."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, lit, struct

from cratehouse.functions.predicates import all_of
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.numbering import add_row_numbers
from cratehouse.operators.origins import ORIGIN_COLUMNS, has_location
from cratehouse.schemas import DIM_ARTIST_SCHEMA, FACT_TRACK_SCHEMA, FEATURES


class Dimension(NamedTuple):
    """Key definition for a dimension table. Surrogate keys are assigned in natural key order, nulls last."""

    name: str
    natural_key: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_sk"


GENRE_DIMENSION = Dimension("genre", ("genre_name",))
TIME_DIMENSION = Dimension("time", ("year",))
REGION_DIMENSION = Dimension("region", ("country_code", "area_name"))
ARTIST_DIMENSION = Dimension("artist", ("artist_key",))

# Dimensions referenced directly by the track fact table; regions are referenced through the artist dimension.
FACT_DIMENSIONS = (ARTIST_DIMENSION, GENRE_DIMENSION, TIME_DIMENSION)


def get_genre_members(tracks: DataFrame) -> DataFrame:
    """Return the distinct non-null genres without normalizing them."""
    return (
        tracks.filter(isnotnull("genre"))
        .select(col("genre").alias("genre_name"))
        .distinct()
    )


def get_time_members(tracks: DataFrame) -> DataFrame:
    """Return the distinct release years with their decades."""
    return tracks.filter(isnotnull("year")).select("year", "decade").distinct()


def get_region_members(df: DataFrame) -> DataFrame:
    """Return the distinct (country, area) pairs of matched tracks or artists where at least one value is known."""
    return (
        df.filter(has_location())
        .select("country", "area")
        .toDF(*REGION_DIMENSION.natural_key)
        .distinct()
    )


def get_artist_members(matched_tracks: DataFrame) -> DataFrame:
    """Return one row per artist key with a representative name and its origin."""
    attributes = [F.min(name).alias(name) for name in ("artist_name", *ORIGIN_COLUMNS)]
    return (
        matched_tracks.filter(isnotnull("artist_key"))
        .groupBy("artist_key")
        .agg(*attributes)
    )


def attach_region_keys(artists: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Replace country and area with ``region_sk``, even if one is null. Artists must already have ``artist_sk``."""
    # Struct comparison is null-safe for each field, which keeps this a plain equi-join.
    regions = dim_region.select(
        struct(*REGION_DIMENSION.natural_key).alias("place"), "region_sk"
    )
    keyed_artists = artists.withColumn(
        "place", struct("country", "area").cast(regions.schema["place"].dataType)
    )
    return lookup_join(
        keyed_artists, regions, ["place"], spread_by=["artist_sk"]
    ).select(*DIM_ARTIST_SCHEMA.names)


def number_members(
    members: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys to dimension members, starting at ``after + 1``."""
    order_by = [asc_nulls_last(name) for name in dimension.natural_key]
    return add_row_numbers(members, order_by, dimension.surrogate_key, after)


def assign_new_surrogate_keys(
    members: DataFrame, dimension: Dimension, existing_dim: DataFrame
) -> DataFrame:
    """Return the members missing from the existing dimension, with surrogate keys continuing from its maximum."""
    condition = all_of(
        col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in dimension.natural_key
    )
    new_members = members.alias("new").join(
        existing_dim.alias("stored"), condition, "left_anti"
    )
    (max_key,) = existing_dim.agg(F.max(dimension.surrogate_key)).first()
    return number_members(new_members, dimension, after=max_key or 0)


def get_existing_artists(members: DataFrame, dim_artist: DataFrame) -> DataFrame:
    """Return the members already in the artist dimension, with their stored surrogate key and name."""
    return members.drop("artist_name").join(
        dim_artist.select("artist_sk", "artist_key", "artist_name"), "artist_key"
    )


def track_fact(
    matched_tracks: DataFrame,
    dim_artist: DataFrame,
    dim_genre: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Build one fact row per track, replacing artist, genre and year with surrogate keys and preserving nulls."""
    fact = tracks = matched_tracks.withColumnsRenamed(
        {"track_id": "track_sk", "track_name": "title", "genre": "genre_name"}
    )
    for dimension, dim_df in zip(FACT_DIMENSIONS, (dim_artist, dim_genre, dim_time)):
        dim_keys = dim_df.select(*dimension.natural_key, dimension.surrogate_key)
        fact = _join_dimension(fact, dim_keys, dimension.natural_key, tracks)
    return fact.withColumn("spotify_track_id", col("track_sk")).select(
        *FACT_TRACK_SCHEMA.names
    )


def _join_dimension(
    fact: DataFrame, members: DataFrame, join_keys: Sequence[str], source: DataFrame
) -> DataFrame:
    """Join one dimension in a chain of lookups on the stored ``source`` table. Only the first join scans it twice."""
    return lookup_join(
        fact,
        members,
        join_keys,
        spread_by=["track_sk"],
        keys_like=source,
        scan_twice=fact is source,
    )


def build_popularity_fact(tracks: DataFrame, run_date: date | None = None) -> DataFrame:
    """Build a snapshot of each track's popularity on ``run_date``, which defaults to today.

    The Last.fm columns come from ``listeners`` and ``playcount`` if those columns exist, and are null otherwise.
    """

    def get_column_or_null(name: str) -> Column:
        return col(name) if name in tracks.columns else lit(None).cast("int")

    return tracks.select(
        col("track_id").alias("track_sk"),
        col("popularity").alias("spotify_popularity"),
        get_column_or_null("listeners").alias("lastfm_listeners"),
        get_column_or_null("playcount").alias("lastfm_playcount"),
        lit(run_date or date.today()).alias("snapshot_date"),
    )


class StarSchema(NamedTuple):
    """The six gold tables.

    Each ``with_`` method joins only the tables it needs and uses the silver column names, so the functions in
    :mod:`cratehouse.analytics` work on either layer. Tracks without the joined attribute are dropped.
    """

    dim_artist: DataFrame
    dim_genre: DataFrame
    dim_time: DataFrame
    dim_region: DataFrame
    fact_track: DataFrame
    fact_track_popularity: DataFrame

    def with_popularity(self) -> DataFrame:
        """Return the track fact table with ``popularity``."""
        non_null_rows = self.fact_track_popularity.filter(
            isnotnull("spotify_popularity")
        )
        popularity = non_null_rows.select(
            "track_sk", col("spotify_popularity").alias("popularity")
        )
        return self.fact_track.join(popularity, "track_sk").withColumnRenamed(
            "track_sk", "track_id"
        )

    def with_genre(self) -> DataFrame:
        """Return the track fact table with ``genre``."""
        return self._fact_with(
            self.dim_genre.withColumnRenamed("genre_name", "genre"), "genre_sk"
        )

    def with_year(self) -> DataFrame:
        """Return the track fact table with ``year`` and ``decade``."""
        return self._fact_with(self.dim_time, "time_sk")

    def with_country(self) -> DataFrame:
        """Return the track fact table with ``artist_key`` and ``country``, joining artists to regions first."""
        countries = self.dim_region.filter(isnotnull("country_code")).withColumnRenamed(
            "country_code", "country"
        )
        artists = lookup_join(
            self.dim_artist,
            countries,
            ["region_sk"],
            spread_by=["artist_sk"],
            how="inner",
        )
        return self._fact_with(
            artists.select("artist_sk", "artist_key", "country"), "artist_sk"
        )

    def joined(self) -> DataFrame:
        """Denormalize all six tables into one row per track. Null foreign keys produce null attributes."""
        tracks = fact = self.fact_track
        artists = lookup_join(
            self.dim_artist, self.dim_region, ["region_sk"], spread_by=["artist_sk"]
        )
        for dimension, dim_df in zip(
            FACT_DIMENSIONS, (artists, self.dim_genre, self.dim_time)
        ):
            tracks = _join_dimension(tracks, dim_df, [dimension.surrogate_key], fact)
        return tracks.join(self.fact_track_popularity, "track_sk", "left")

    def flattened(self) -> DataFrame:
        """Return the attributes and measures from :meth:`joined`, without the dimension surrogate keys."""
        attributes = (
            "artist_key",
            "country_code",
            "area_name",
            "genre_name",
            "year",
            "decade",
        )
        measures = (
            "spotify_popularity",
            "snapshot_date",
            *FEATURES,
            "duration_ms",
            "match_method",
        )
        return self.joined().select("track_sk", "title", *attributes, *measures)

    def _fact_with(self, members: DataFrame, key: str) -> DataFrame:
        joined = lookup_join(
            self.fact_track, members, [key], spread_by=["track_sk"], how="inner"
        )
        return joined.withColumnRenamed("track_sk", "track_id")
