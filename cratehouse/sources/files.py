"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the output of a complete or partial write: data files, partition folders and committer files.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d|\w+=|_temporary$|_changes$|\.spark-staging-"
)

# Set on every write, so that cluster defaults can't retain stale partitions or disable the _SUCCESS marker.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Stored tables are mostly ids and names, which Zstandard compresses far better than Spark's default, Snappy.
TABLE_CODEC = "zstd"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. As with Spark's readers, ``path`` may be a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which Spark's catalog and readers resolve to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and authority, as required by non-Hadoop libraries."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites ``folder``; raise if its contents don't look like Spark output.

    Spark's overwrite mode clears the target path, so a mistyped path could otherwise delete unrelated files.
    """
    spark = df.sparkSession
    if not exists(spark, f"{folder}/_SUCCESS"):
        if unexpected_names := [
            name
            for name in list_folder(spark, folder)
            if not SPARK_OUTPUT_PATTERN.match(name)
        ]:
            raise FileExistsError(
                f"{folder} isn't replaced, because it holds {unexpected_names[0]}, which no Spark job wrote."
            )
    return df.write.mode("overwrite").options(path=folder, **WRITE_OPTIONS)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted on application exit."""
    path = f"{parent.rstrip('/')}/cratehouse-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
