"""Column lists, valid ranges and table schemas of the music catalogue."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


UNIT_FEATURES = ("danceability", "energy", "valence", "acousticness")
FEATURES = (*UNIT_FEATURES, "loudness", "tempo")
FEATURE_COLUMNS = dict.fromkeys(FEATURES, DOUBLE)

# Inclusive bounds. Out-of-range values are reported by the quality checks but never removed.
POPULARITY_RANGE = (0, 100)
VALID_RANGES = {"popularity": POPULARITY_RANGE, **dict.fromkeys(UNIT_FEATURES, (0, 1))}

# The fields of a catalogue record in file order, excluding the leading row index.
CATALOG_FIELDS = (
    "artist_name",
    "track_name",
    "track_id",
    "popularity",
    "year",
    "genre",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
)

# Inputs

RAW_TRACKS_SCHEMA = schema(row_idx=LONG, **dict.fromkeys(CATALOG_FIELDS, TEXT))
CSV_DELIVERIES_SCHEMA = schema(
    record_id=LONG, file_name=TEXT, landed_at=TIMESTAMP, line=TEXT
)
ARTIST_LOOKUP_SCHEMA = schema(
    artist_name=TEXT,
    mb_artist_mbid=TEXT,
    mb_name=TEXT,
    country=TEXT,
    area=TEXT,
    begin_area=TEXT,
    type=TEXT,
)
SECOND_CATALOG_SCHEMA = schema(
    entry_id=LONG,
    track_id=TEXT,
    isrc=TEXT,
    title=TEXT,
    artists=ArrayType(TEXT),
    year=INT,
    duration_ms=INT,
    **FEATURE_COLUMNS,
)
MATCH_REVIEWS_SCHEMA = schema(
    review_id=LONG, entry_id=LONG, track_id=TEXT, same_recording=BOOLEAN
)
POPULARITY_POLLS_SCHEMA = schema(
    poll_id=LONG,
    track_id=TEXT,
    polled_at=TIMESTAMP,
    received_at=TIMESTAMP,
    popularity=INT,
    isrc=TEXT,
)
LISTENER_COUNTS_SCHEMA = schema(
    reading_id=LONG,
    artist_name=TEXT,
    track_name=TEXT,
    fetched_at=TIMESTAMP,
    listeners=INT,
    playcount=INT,
)

# Maps each request log to its request key column.
REQUEST_KEYS = {
    "artist_searches": "artist_name",
    "track_resolutions": "track_ids",
    "feature_responses": "resource_id",
}


def request_log_schema(key_column: str) -> StructType:
    """Return the schema of a log with one row per request attempt; ``http_status`` is null on timeout."""
    return schema(
        request_id=LONG,
        **{key_column: TEXT},
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    )


# Bronze and silver

BRONZE_SCHEMA = schema(RAW_TRACKS_SCHEMA, decade=INT)
DELIVERED_RECORDS_SCHEMA = schema(
    record_id=LONG,
    file_name=TEXT,
    landed_at=TIMESTAMP,
    **dict.fromkeys(CATALOG_FIELDS, TEXT),
    decade=INT,
)
TRACKS_SCHEMA = schema(
    track_id=TEXT,
    track_name=TEXT,
    artist_name=TEXT,
    artist_key=TEXT,
    popularity=INT,
    year=INT,
    decade=INT,
    genre=TEXT,
    **FEATURE_COLUMNS,
    duration_ms=INT,
)
MATCHED_TRACKS_SCHEMA = schema(
    TRACKS_SCHEMA, country=TEXT, mb_artist_mbid=TEXT, area=TEXT, match_method=TEXT
)
ORIGINS_SCHEMA = schema(artist_key=TEXT, mb_artist_mbid=TEXT, country=TEXT, area=TEXT)
LATEST_POLLS_SCHEMA = schema(
    track_id=TEXT, poll_id=LONG, polled_at=TIMESTAMP, popularity=INT
)
QUARANTINE_SCHEMA = schema(CSV_DELIVERIES_SCHEMA, reason=TEXT)

# Gold

DIM_GENRE_SCHEMA = schema(genre_sk=LONG, genre_name=TEXT)
DIM_TIME_SCHEMA = schema(time_sk=LONG, year=INT, decade=INT)
DIM_REGION_SCHEMA = schema(region_sk=LONG, country_code=TEXT, area_name=TEXT)
DIM_ARTIST_SCHEMA = schema(
    artist_sk=LONG,
    artist_key=TEXT,
    artist_name=TEXT,
    mb_artist_mbid=TEXT,
    region_sk=LONG,
)
FACT_TRACK_SCHEMA = schema(
    track_sk=TEXT,
    spotify_track_id=TEXT,
    title=TEXT,
    artist_sk=LONG,
    genre_sk=LONG,
    time_sk=LONG,
    **FEATURE_COLUMNS,
    duration_ms=INT,
    match_method=TEXT,
)
FACT_TRACK_POPULARITY_SCHEMA = schema(
    track_sk=TEXT,
    spotify_popularity=INT,
    lastfm_listeners=INT,
    lastfm_playcount=INT,
    snapshot_date=DATE,
)

# Star schema tables by name. Each is keyed by its first column.
STAR_TABLE_SCHEMAS = {
    "dim_genre": DIM_GENRE_SCHEMA,
    "dim_time": DIM_TIME_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "dim_artist": DIM_ARTIST_SCHEMA,
    "fact_track": FACT_TRACK_SCHEMA,
    "fact_track_popularity": FACT_TRACK_POPULARITY_SCHEMA,
}

CONSOLIDATED_TRACKS_SCHEMA = schema(
    track_sk=TEXT,
    isrc=TEXT,
    title=TEXT,
    **FEATURE_COLUMNS,
    n_repaired=INT,
    spotify_popularity=INT,
    snapshot_date=DATE,
    lastfm_listeners=INT,
    lastfm_playcount=INT,
)
POPULARITY_HISTORY_SCHEMA = schema(
    track_id=TEXT, valid_from=DATE, valid_to=DATE, popularity=INT, n_days=INT
)
SUMMARY_CUBE_SCHEMA = schema(
    level=INT,
    genre=TEXT,
    year=INT,
    country=TEXT,
    n_tracks=LONG,
    n_artists=LONG,
    popularity=DOUBLE,
    **FEATURE_COLUMNS,
)
