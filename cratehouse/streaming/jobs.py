"""Shared streaming utilities: checkpoints, triggers and idempotent updates to running totals."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cratehouse.functions.statistics import total
from cratehouse.operators.reshaping import union_all
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.runtime import scratch_scope
from cratehouse.sources import files
from cratehouse.sources.tables import KeyedTable

# Duplicates can arrive at any time, so no watermark bounds the deduplication state. RocksDB keeps that state on
# disk instead of on the heap, and changelog checkpointing uploads only each batch's additions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_CLUSTER_STATE_PARTITIONS = 200


@dataclass(frozen=True)
class StreamJob:
    """A group of running streaming queries and a function to ``read`` their output table."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate, then read the output table.

        Queries without a trigger interval terminate once they have processed all available data. If a query fails,
        the others are stopped and its error is raised.
        """
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same lakehouse resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def start(
    house: Lakehouse, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    """Start a query from its checkpoint, triggered every ``interval`` or with ``availableNow`` if none is given."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _default_settings(
        house.spark,
        {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": _state_partitions(house.spark),
        },
    ):
        return triggered_writer.option(
            "checkpointLocation", house.path(f"streams/{name}/checkpoint")
        ).start()


def foreach_batch_writer(
    stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler`` for each micro-batch, then deletes that batch's scratch tables."""

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            batch_handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(handle_with_cleanup)


def _state_partitions(spark: SparkSession) -> str:
    """Return the number of state store partitions, one per core.

    The checkpoint fixes this number permanently, so a minimum applies on clusters to leave room for scaling out.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return str(
        n_cores
        if spark.sparkContext.master.startswith("local")
        else max(n_cores, MIN_CLUSTER_STATE_PARTITIONS)
    )


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage_batch(house: Lakehouse, name: str, batch_df: DataFrame) -> DataFrame:
    """Write a micro-batch to a staging directory that each batch overwrites, and read it back.

    This evaluates the batch exactly once, as its stateful operators require.
    """
    staging_path = house.path(f"streams/{name}/batch")
    files.safe_overwrite_writer(batch_df, staging_path).save(format="parquet")
    return house.spark.read.schema(batch_df.schema).parquet(staging_path)


def add_to_totals(
    totals_table: KeyedTable, increments_df: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch's increments to the running totals for their keys. Replaying the batch has no effect."""
    sum_aggs = [
        total(name).alias(name)
        for name in totals_table.schema.names
        if name not in totals_table.key
    ]
    combined_df = union_all(
        [totals_table.read_or_empty(), increments_df.withColumn("_touched", lit(True))]
    )
    summed_df = combined_df.groupBy(*totals_table.key).agg(
        *sum_aggs, F.max("_touched").alias("_touched")
    )
    totals_table.upsert(summed_df.filter("_touched").drop("_touched"), batch_id)
