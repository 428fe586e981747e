"""Parquet-backed tables. Output is considered committed only once Spark has written its ``_SUCCESS`` marker."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructType

from cratehouse.operators.joins import fits_broadcast
from cratehouse.operators.key_filters import split_by_keys
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.operators.reshaping import upsert_rows, union_all
from cratehouse.runtime import create_local_df
from cratehouse.sources import buckets, files

log = logging.getLogger(__name__)

RowFilter = Callable[[DataFrame], DataFrame]


class MissingTableError(FileNotFoundError):
    """Raised when a required table was never written or its last write did not complete."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _overwrite(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    files.safe_overwrite_writer(rows, path).save(
        format="parquet", partitionBy=partition_by, compression=files.TABLE_CODEC
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, optionally partitioned by one column.

    Writes drop columns that are not in the schema unless ``keeps_other_columns`` is set.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    keeps_other_columns: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._is_complete(self.path)

    def read(self) -> DataFrame:
        """Read the table, raising :class:`MissingTableError` if it is missing or partially written."""
        if not self._is_complete(self.path):
            raise MissingTableError(
                f"The table at {self.path} is missing or incomplete; run the job that builds it."
            )
        return self._scan(self.path)

    def read_all_columns(self) -> DataFrame:
        """Like :meth:`read`, but include undeclared columns. This requires merging the schemas of all files."""
        declared_df = self.read()
        return (
            self.spark.read.parquet(self.path, mergeSchema=True)
            if declared_df.inputFiles()
            else declared_df
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        return self.read() if self.exists() else self._no_rows()

    def replace(self, rows: DataFrame, *metrics: Column) -> dict:
        """Overwrite the table and return ``n_rows`` plus any extra ``metrics``, observed during the write."""
        observation = Observation()
        observed_df = self._stored_columns(rows).observe(
            observation, count("*").alias("n_rows"), *metrics
        )
        self._write(observed_df)
        write_metrics = observation.get
        log.info("Wrote %d rows to %s.", write_metrics["n_rows"], self.path)
        return write_metrics

    def replace_partition(self, value: int, rows: DataFrame) -> None:
        """Overwrite one partition with the matching ``rows``. Existing data is replaced only after they are written."""
        observation = Observation()
        partition_df = self._stored_columns(
            rows.filter(col(self.partition_by) == value)
        )
        writer = partition_df.observe(
            observation, count("*").alias("n_rows")
        ).write.mode("overwrite")
        dynamic_writer = writer.option("partitionOverwriteMode", "dynamic")
        dynamic_writer.parquet(
            self.path, partitionBy=self.partition_by, compression=files.TABLE_CODEC
        )
        if not observation.get["n_rows"]:
            # Dynamic overwrite skips partitions that receive no rows, so clear this one explicitly.
            _overwrite(
                self._no_rows().drop(self.partition_by),
                f"{self.path}/{self.partition_by}={value}",
            )

    def _write(self, rows: DataFrame) -> None:
        _overwrite(rows, self.path, self.partition_by)

    def _stored_columns(self, rows: DataFrame) -> DataFrame:
        return rows if self.keeps_other_columns else rows.select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _is_complete(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/_SUCCESS")

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)


class ChangeSet(NamedTuple):
    """One directory of upserted rows.

    Compacted change sets are labelled ``merged_<tier>_<first number>``. A plain ``merged`` covers all earlier ones.
    """

    number: int
    label: str
    path: str

    @property
    def tier(self) -> int:
        """The number of times this change set's rows have been compacted."""
        kind, *numbers = self.label.split("_")
        return int(numbers[0]) if numbers else int(kind == "merged")

    @property
    def first_number(self) -> int:
        """The sequence number of the oldest change set that this one covers."""
        _, *numbers = self.label.split("_")
        return int(numbers[1]) if numbers else 0 if self.tier else self.number


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with a unique, non-null key that supports upserts from one writer at a time.

    An upsert writes only its own rows, to a new numbered directory under ``_changes``. Its cost scales with the change
    rather than the table, and an interrupted job leaves the table unchanged. :meth:`read` merges the change sets with
    the base snapshot (the last full write), keeping the latest row per key; :meth:`replace` discards all change sets.

    Once a tier has ``sets_per_merge`` change sets, they are compacted into one change set in the next tier. Over n
    upserts, a row is therefore rewritten O(log n) times, and a read opens O(log n) directories.

    The base snapshot is bucketed by key into ``n_buckets``: 0 disables bucketing, and the default keeps the current
    bucket count. Looking up a few keys then reads only their buckets, and no lookup shuffles the base snapshot.
    """

    key: tuple[str, ...]
    sets_per_merge: int = 8
    n_buckets: int | None = None
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether a base snapshot or a change set has been committed."""
        return super().exists() or bool(self._live_change_sets())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_some(_identity) if self._live_change_sets() else super().read()

    def read_some(self, row_filter: RowFilter) -> DataFrame:
        """Return the latest rows that pass ``row_filter``, or an empty DataFrame if the table doesn't exist yet.

        The filter is applied to every scan before any shuffle, so it must keep or drop all versions of a key together.
        """
        return self._current_rows(self._full_write(), row_filter)

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``rows``. With few keys, the table is scanned but not shuffled."""
        keys_df = rows.select(*self.key)
        base_df = self._full_write()
        if base_df is not None and (
            n_buckets := buckets.read_bucket_count(self.spark, self.path)
        ):
            base_df = buckets.prune_buckets(base_df, keys_df, n_buckets)
        return self._current_rows(
            base_df, lambda df: df.join(keys_df, list(self.key), "left_semi")
        )

    def replace(self, rows: DataFrame, *metrics: Column) -> dict:
        """Overwrite the table. Metrics are observed after the bucketing shuffle, so retries don't double-count."""
        n_buckets = self._buckets_to_write()
        return super().replace(
            rows.repartition(n_buckets, *self.key) if n_buckets else rows, *metrics
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Insert or replace rows by key and return them as stored, with any extra columns kept as an audit trail.

        With a ``batch_id``, the upsert is idempotent: a micro-batch replayed after a restart writes nothing and gets
        back the rows stored the first time. This protects non-idempotent updates such as incrementing a total.
        Streaming upserts also delete superseded change sets, but only those written by this instance.
        """
        label = "upsert" if batch_id is None else f"batch{batch_id}"
        live_sets = self._live_change_sets()
        if batch_id is not None and live_sets and live_sets[-1].label == label:
            path = live_sets[-1].path
        else:
            self._merge_full_tiers(live_sets, retire=batch_id is not None)
            path = self._add_change_set(rows, label)
        return self.spark.read.schema(rows.schema).parquet(path)

    def unused_folders(self) -> list[str]:
        """Return the paths of change sets that new readers no longer use, for a retention job to delete."""
        live_sets = self._live_change_sets()
        return [
            cs.path
            for cs in self._change_sets()
            if live_sets and cs.number < live_sets[-1].number and cs not in live_sets
        ]

    def _buckets_to_write(self) -> int:
        return (
            buckets.read_bucket_count(self.spark, self.path)
            if self.n_buckets is None
            else self.n_buckets
        )

    def _write(self, rows: DataFrame) -> None:
        if n_buckets := self._buckets_to_write():
            buckets.write(rows, self.path, self.key, n_buckets)
        else:
            super()._write(rows)

    def _scan(self, path: str) -> DataFrame:
        if path == self.path and (
            n_buckets := buckets.read_bucket_count(self.spark, path)
        ):
            return buckets.scan_bucketed(
                self.spark, path, self.schema, self.key, n_buckets
            )
        return super()._scan(path)

    def _full_write(self) -> DataFrame | None:
        return self._scan(self.path) if super().exists() else None

    def _current_rows(
        self, base_df: DataFrame | None, row_filter: RowFilter
    ) -> DataFrame:
        if change_sets := self._live_change_sets():
            changes_df = self._newest_rows(change_sets, row_filter)
            return (
                changes_df
                if base_df is None
                else self._overlaid(
                    row_filter(base_df), changes_df, change_sets, row_filter
                )
            )
        return self._no_rows() if base_df is None else row_filter(base_df)

    def _overlaid(
        self,
        base_df: DataFrame,
        changes_df: DataFrame,
        change_sets: list[ChangeSet],
        row_filter: RowFilter,
    ) -> DataFrame:
        """Merge the changes into the base snapshot.

        For an unfiltered, unbucketed table with large changes, only base rows that may have been replaced are shuffled.
        """
        keys_df = union_all(self._scan(cs.path).select(*self.key) for cs in change_sets)
        if (
            row_filter is not _identity
            or fits_broadcast(keys_df)
            or buckets.read_bucket_count(self.spark, self.path)
        ):
            return upsert_rows(base_df, changes_df, self.key)
        candidates_df, unchanged_df = split_by_keys(base_df, keys_df, self.key)
        return upsert_rows(candidates_df, changes_df, self.key).unionByName(
            unchanged_df
        )

    def _merge_full_tiers(self, live_sets: list[ChangeSet], retire: bool) -> None:
        """Compact full tiers and, with ``retire``, delete change sets superseded by an earlier compaction.

        Change sets superseded by this compaction are retained for in-flight readers.
        """
        superseded_paths = (
            self._written - {cs.path for cs in live_sets} if retire else set()
        )
        while (
            live_sets
            and len(
                tier_sets := [cs for cs in live_sets if cs.tier == live_sets[-1].tier]
            )
            >= self.sets_per_merge
        ):
            self._add_change_set(
                self._newest_rows(tier_sets),
                f"merged_{tier_sets[0].tier + 1}_{tier_sets[0].first_number}",
            )
            live_sets = self._live_change_sets()
            for path in superseded_paths & self._written:
                files.remove_folder(self.spark, path)
                self._written.remove(path)

    def _change_sets(self) -> list[ChangeSet]:
        changes_dir = f"{self.path}/_changes"
        name_parts = (
            name.split("-") for name in files.list_folder(self.spark, changes_dir)
        )
        return [
            ChangeSet(int(number), label, f"{changes_dir}/{number}-{label}")
            for number, label in name_parts
        ]

    def _live_change_sets(self) -> list[ChangeSet]:
        """Return the committed change sets that have not been superseded, oldest first."""
        live_sets = []
        for change_set in reversed(self._change_sets()):
            if (
                not live_sets or change_set.number < live_sets[0].first_number
            ) and self._is_complete(change_set.path):
                live_sets.insert(0, change_set)
        return live_sets

    def _add_change_set(self, rows: DataFrame, label: str) -> str:
        next_number = 1 + max((cs.number for cs in self._change_sets()), default=0)
        path = f"{self.path}/_changes/{next_number:09d}-{label}"
        _overwrite(rows, path)
        self._written.add(path)
        return path

    def _newest_rows(
        self, change_sets: list[ChangeSet], row_filter: RowFilter = _identity
    ) -> DataFrame:
        versions = [
            row_filter(self._scan(path)).withColumn("_number", lit(number))
            for number, _, path in change_sets
        ]
        latest_df = (
            versions[0]
            if len(versions) == 1
            else first_row_per_key(union_all(versions), self.key, [desc("_number")])
        )
        return latest_df.select(*self.schema.names)
