"""Parquet folders bucketed by key, so that joins and counts on that key avoid a shuffle.

Spark only supports bucketing through its catalog, so a folder is registered as an external table just long enough to
write it or plan its scan. The bucket count is stored in a sidecar file. No metastore is required, and other readers
see the folder as plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract
from pyspark.sql.types import StructType

from cratehouse.sources import files

BUCKET_COUNT_FILE = "_buckets"
# Spark appends the bucket id to the file name, before the extensions.
BUCKET_ID_PATTERN = r"_(\d+)\.[^_]*$"


def write(
    df: DataFrame, folder: str, key_columns: Sequence[str], n_buckets: int
) -> None:
    """Overwrite ``folder`` with sorted, bucketed files: one per bucket if the partitioning of ``df`` matches.

    The bucket count is written last, so it is never stale. If it is missing, the folder is read as plain Parquet.
    """
    spark = df.sparkSession
    writer = files.safe_overwrite_writer(df, files.qualify_path(spark, folder))
    with _temp_table_name(spark) as name:
        writer.bucketBy(n_buckets, *key_columns).sortBy(*key_columns).saveAsTable(
            name, format="parquet", compression=files.TABLE_CODEC
        )
    files.write_text(spark, f"{folder}/{BUCKET_COUNT_FILE}", str(n_buckets))


def read_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the folder's bucket count, or 0 for plain Parquet."""
    count_path = f"{folder}/{BUCKET_COUNT_FILE}"
    return (
        int(files.read_text(spark, count_path) or 0)
        if files.exists(spark, count_path)
        else 0
    )


def scan_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key_columns: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a folder as a bucketed table, so Spark knows it is hash-partitioned by ``key_columns``."""
    columns_sql = ", ".join(f"`{name}`" for name in key_columns)
    bucket_spec = f"CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) INTO {n_buckets} BUCKETS"
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


def prune_buckets(
    bucketed_df: DataFrame, keys_df: DataFrame, n_buckets: int
) -> DataFrame:
    """Prune a :func:`scan_bucketed` result to the buckets that ``keys_df`` hashes to. Collects one id per bucket."""
    typed_keys = [
        col(name).cast(bucketed_df.schema[name].dataType) for name in keys_df.columns
    ]
    bucket_ids = [
        bucket
        for (bucket,) in keys_df.select(pmod(F.hash(*typed_keys), n_buckets))
        .distinct()
        .collect()
    ]
    if len(bucket_ids) == n_buckets:
        return bucketed_df
    return bucketed_df.filter(
        regexp_extract("_metadata.file_name", BUCKET_ID_PATTERN, 1)
        .cast("int")
        .isin(bucket_ids)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    name = f"cratehouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
