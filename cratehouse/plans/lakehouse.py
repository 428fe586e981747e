"""Table layout under a lakehouse's root folder, and status tracking for the pipeline stages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from cratehouse import schemas
from cratehouse.operators.star import StarSchema
from cratehouse.runtime import create_scratch_folder
from cratehouse.sources import files
from cratehouse.sources.delivered import DeliveredRecords
from cratehouse.sources.tables import KeyedTable, MissingTableError, Table

STAGES = ("extract", "transform", "load")
STARTED = "started"
DONE = "done"
OUTDATED = "outdated"
TRACK_KEYS = (("track_id",), ("track_sk",))


class Lakehouse:
    """The tables under one root folder, on any file system that Spark supports. Construction performs no file I/O.

    Tables with one row per track are written in ``track_buckets`` buckets, so joins and key counts avoid a shuffle.
    Pass 0 to write unbucketed Parquet. By default, each table keeps its existing layout.
    """

    def __init__(
        self, spark: SparkSession, root: str, track_buckets: int | None = None
    ):
        if track_buckets is not None and track_buckets < 0:
            raise ValueError("The number of track buckets can't be negative.")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.track_buckets = track_buckets

        self.request_logs = self.path("raw/requests")
        self.artist_lookup = self.path("raw/artist_origins")
        self.live_features = self.path("raw/live_features")

        self.bronze = Table(
            spark,
            self.path("bronze/catalog"),
            schemas.BRONZE_SCHEMA,
            "decade",
            keeps_other_columns=True,
        )
        self.delivered = DeliveredRecords(spark, self.path("bronze/deliveries"))
        self.quarantine = self.keyed_table(
            "quarantine/merged_deliveries", schemas.QUARANTINE_SCHEMA, "record_id"
        )

        self.tracks = self.keyed_table(
            "silver/tracks", schemas.TRACKS_SCHEMA, "track_id"
        )
        self.tracks_matched = self.keyed_table(
            "silver/tracks_matched", schemas.MATCHED_TRACKS_SCHEMA, "track_id"
        )
        self.origins = self.keyed_table(
            "silver/origins", schemas.ORIGINS_SCHEMA, "artist_key"
        )
        self.latest_polls = self.keyed_table(
            "silver/latest_polls", schemas.LATEST_POLLS_SCHEMA, "track_id"
        )

        self.gold = {
            name: self.keyed_table(f"gold/{name}", schema, schema.names[0])
            for name, schema in schemas.STAR_TABLE_SCHEMAS.items()
        }
        self.consolidated_tracks = Table(
            spark,
            self.path("gold/consolidated_tracks"),
            schemas.CONSOLIDATED_TRACKS_SCHEMA,
        )
        self.popularity_history = Table(
            spark,
            self.path("gold/popularity_history"),
            schemas.POPULARITY_HISTORY_SCHEMA,
        )
        self.summary_cube = Table(
            spark, self.path("gold/summary_cube"), schemas.SUMMARY_CUBE_SCHEMA
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty temporary lakehouse for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the root."""
        return f"{self.root}/{relative_path}"

    def keyed_table(
        self, relative_path: str, schema: StructType, *key_cols: str
    ) -> KeyedTable:
        """Return a table under the root that supports upserts on ``key_cols``."""
        n_buckets = self.track_buckets if key_cols in TRACK_KEYS else 0
        return KeyedTable(
            self.spark,
            self.path(relative_path),
            schema,
            key=key_cols,
            n_buckets=n_buckets,
        )

    def bronze_records(self) -> DataFrame:
        """Read all bronze records with an ``arrival`` sort key: the catalogue in file order, then deliveries by id."""
        catalog = self.bronze.read()
        if not self.delivered.exists():
            return catalog.withColumn("arrival", col("row_idx"))
        combined = catalog.unionByName(self.delivered.read(), allowMissingColumns=True)
        return combined.withColumn("arrival", struct("record_id", "row_idx"))

    def star(self) -> StarSchema:
        """Read the six gold tables. Raises ``MissingTableError`` if any is missing or the last load is incomplete."""
        self.require_settled("load")
        return self.unvalidated_star()

    def unvalidated_star(self) -> StarSchema:
        """Read the six gold tables regardless of load status, for validation during a load or after a failed one."""
        return StarSchema(**{name: table.read() for name, table in self.gold.items()})

    @contextmanager
    def running(self, stage: str) -> Iterator[None]:
        """Mark completed downstream stages as outdated and this stage as started, then as done on success.

        Complete tables don't imply a completed stage: they may be from an earlier run or have failed a quality gate.
        """
        for downstream_stage in reversed(STAGES[STAGES.index(stage) + 1 :]):
            if self.is_done(downstream_stage):
                self._mark(downstream_stage, OUTDATED)
        self._mark(stage, STARTED)
        yield
        self._mark(stage, DONE)

    def is_done(self, stage: str) -> bool:
        """Return whether a stage has completed since it, or an upstream stage, last started."""
        return self._progress(stage) == DONE

    def require_settled(self, stage: str) -> None:
        """Raise ``MissingTableError`` if a stage was interrupted, has failed or is still running."""
        if self._progress(stage) not in (None, DONE, OUTDATED):
            raise MissingTableError(
                f"The last {stage} in {self.root} didn't finish; run it again or resume the run."
            )

    def _mark(self, stage: str, status: str) -> None:
        files.write_text(self.spark, self.path(f"progress/{stage}"), status)

    def _progress(self, stage: str) -> str | None:
        marker_path = self.path(f"progress/{stage}")
        return (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else None
        )
