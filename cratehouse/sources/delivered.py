"""Bronze storage for incremental deliveries, partitioned by decade."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators.reshaping import upsert_rows
from cratehouse.schemas import DELIVERED_RECORDS_SCHEMA
from cratehouse.sources import files
from cratehouse.sources.tables import Table


@dataclass(frozen=True)
class DeliveredRecords:
    """Append-only store of valid delivered records, writable by both a stream and batch jobs."""

    spark: SparkSession
    path: str

    @property
    def stream_path(self) -> str:
        """The output path of the streaming file sink."""
        return f"{self.path}/streamed"

    def exists(self) -> bool:
        """Return whether any delivery has been written."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all committed records, deduplicated across the stream and batch loads."""
        reader = self.spark.read.schema(DELIVERED_RECORDS_SCHEMA)
        batch_path = f"{self.path}/appended"
        streamed_df = (
            reader.parquet(self.stream_path)
            if files.exists(self.spark, self.stream_path)
            else reader.parquet()
        )
        load_paths = [
            f"{batch_path}/{name}" for name in files.list_folder(self.spark, batch_path)
        ]
        if committed_paths := [
            path for path in load_paths if files.exists(self.spark, f"{path}/_SUCCESS")
        ]:
            batch_df = (
                reader.option("basePath", batch_path)
                .parquet(*committed_paths)
                .select(*DELIVERED_RECORDS_SCHEMA.names)
            )
            return upsert_rows(streamed_df, batch_df, ["record_id"])
        return streamed_df

    def append(self, records: DataFrame) -> int:
        """Atomically append the records not yet stored and return their count. The input must be deduplicated."""
        load_table = Table(
            self.spark,
            f"{self.path}/appended/load=x{uuid.uuid4().hex}",
            DELIVERED_RECORDS_SCHEMA,
            "decade",
        )
        return load_table.replace(records.join(self.read(), "record_id", "left_anti"))[
            "n_rows"
        ]
