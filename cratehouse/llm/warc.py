"""Deterministic, sharded WARC writer and the corresponding reader.

The same pages produce byte-identical files regardless of input partitioning or task retries: shards are exact ranges
of the sort key, files roll over by compressed size, and every header is derived from the content. A file is renamed
to its final name only once it is complete, and writing the manifest commits the archive. Tasks open the files through
PyArrow, so the folder must be on a file system that both PyArrow and Spark can access.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cratehouse.llm.arrays import BLOCK_BYTES, iter_blocks
from cratehouse.llm.columns import array_literal, null_to_empty
from cratehouse.llm.scratch import store, materialize_with_sum
from cratehouse.llm.warc_format import (
    Capture,
    DamagedArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.numbering import add_running_total
from cratehouse.runtime import register_module_by_value
from cratehouse.sources import files
from cratehouse.sources.tables import Table

register_module_by_value(__name__)

# Approximate header size per record, counted so that shards of very small pages are also bounded.
HEADER_BYTES = 500

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    Each task writes one shard of ``shard_bytes`` of records, or less if that would give fewer than ``min_shards``.
    A file holds at most ``file_bytes`` of compressed records, unless a single record is larger. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated. ``date`` is the capture timestamp written to every record.
    """

    shard_bytes: int = 4 << 30
    min_shards: int = 16
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 0
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages_df: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` as a gzipped WARC record and return the file manifest.

    Records are sorted by id. Among records with identical payloads, the one with the largest id is the response and
    the rest are revisits. Ties on id go to the URL that sorts last, and exact duplicates of that row are also responses.
    Null ids sort first, a null URL is written as ``about:blank`` and null HTML as empty. Other columns are ignored.
    Empty input produces an archive with no files. A committed archive is never overwritten; an incomplete one is.
    """
    spark = pages_df.sparkSession
    manifest = _manifest_table(spark, folder)
    if manifest.exists():
        raise FileExistsError(f"{folder} already holds an archive.")

    page_id = col("page_id").cast("long")
    payload = null_to_empty("html").cast("binary")
    tie_break = xxhash64(isnull(page_id), isnull("url"), "url", payload)
    sort_key = struct(
        coalesce(page_id, lit(-(2**63))).alias("id"), tie_break.alias("tie_break")
    )
    page = struct(page_id.alias("page_id"), "url")
    records_df = pages_df.select(
        sort_key.alias("place"), page.alias("page"), payload.alias("payload")
    )
    size = octet_length("payload").cast("long") + HEADER_BYTES
    metadata_df = records_df.select(
        "place", "page", unhex(sha2("payload", 256)).alias("digest"), size.alias("size")
    )
    index_df, total_size = materialize_with_sum(metadata_df, col("size"))
    bounds = _compute_shard_bounds(
        index_df, max(min(layout.shard_bytes, -(-total_size // layout.min_shards)), 1)
    )

    # A marker row identifying the original sorts just before each revisit, avoiding a join and extra shuffle of payloads.
    with_markers_df = records_df.unionByName(
        _find_revisits(index_df, layout), allowMissingColumns=True
    )
    sharded_df = with_markers_df.withColumn(
        "shard", _assign_shard(col("place"), bounds)
    ).repartitionById(len(bounds) + 1, "shard")
    sorted_df = sharded_df.sortWithinPartitions(
        "place.id", "place.tie_break", isnull("original")
    )
    manifest.replace(
        sorted_df.mapInArrow(
            partial(_write_shards, files.get_full_uri(spark, folder), layout),
            manifest.schema,
        )
    )
    return manifest.read()


def read_archive(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read the files listed in an archive's manifest, returning one ``RECORDS_SCHEMA`` row per record.

    Revisits have the size and digest of the full payload, but a null ``payload``. Lengths, digests and record counts
    are always verified, even when ``payloads=False`` omits that column.
    """
    manifest_df = _manifest_table(spark, folder).read()
    schema = (
        RECORDS_SCHEMA
        if payloads
        else RECORDS_SCHEMA.remove(RECORDS_SCHEMA.get_field_index("payload"))
    )
    read_partition = partial(_read_files, files.get_full_uri(spark, folder), schema)
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file"
    ).mapInArrow(read_partition, from_arrow_schema(schema))


def _manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest", from_arrow_schema(MANIFEST_SCHEMA))


def _compute_shard_bounds(index_df: DataFrame, shard_bytes: int) -> list[dict]:
    """Return the lowest sort key of each shard after the first. Spark's range bounds are sampled, so they would vary."""
    sizes_df = index_df.groupBy("place").agg(F.sum("size").alias("size"))
    running_totals_df = add_running_total(sizes_df, ["place"], "size", "size_so_far")
    lower_bounds_df = running_totals_df.groupBy(
        floor((col("size_so_far") - col("size")) / shard_bytes)
    ).agg(F.min("place"))
    return [sort_key.asDict() for _, sort_key in sorted(lower_bounds_df.collect())[1:]]


def _assign_shard(sort_key: Column, bounds: list[dict]) -> Column:
    """Return the shard id, using binary search to count the bounds less than or equal to ``sort_key``."""
    bounds_array = array_literal(bounds, "array<struct<id: long, tie_break: long>>")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(bounds_array, offset + step - 1) <= sort_key, offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), advance)


def _find_revisits(index_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the sort key of each revisit and the ``original`` page it refers to."""
    eligible_df = index_df.where(col("size") >= layout.min_revisit_bytes + HEADER_BYTES)
    digests_df = eligible_df.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("n_pages")
    )
    duplicate_digests_df = store(digests_df.where(col("n_pages") > 1))
    duplicates_df = lookup_join(
        eligible_df, duplicate_digests_df, ["digest"], spread_by=["place"], how="inner"
    )
    return duplicates_df.where(col("page") != col("original")).select(
        "place", "original"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shards(
    uri: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        block.to_pylist() for block in iter_blocks(batches, "payload")
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        entries = _write_files(
            uri, layout, shard, _iter_compressed_records(layout, shard_rows)
        )
        yield pa.RecordBatch.from_pylist(list(entries), MANIFEST_SCHEMA)


def _compress_record(record: bytes, layout: ArchiveLayout) -> bytes:
    """Compress a record as its own gzip member so readers can seek, omitting the timestamp for reproducible output."""
    return gzip.compress(record, layout.compression_level, mtime=0)


def _iter_compressed_records(
    layout: ArchiveLayout, rows: Iterator[dict]
) -> Iterator[tuple[int | None, bytes]]:
    for _, key_rows in groupby(rows, itemgetter("place")):
        original, duplicate_counter = None, count()
        for row in key_rows:
            if row["original"]:
                original = Capture(**row["original"])
            else:
                record = build_page_record(
                    Capture(**row["page"]),
                    row["payload"],
                    layout.date,
                    original,
                    next(duplicate_counter),
                )
                yield row["page"]["page_id"], _compress_record(record, layout)


def _write_files(
    uri: str, layout: ArchiveLayout, shard: int, records: Iterator[tuple]
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest entries. Concurrent task attempts commit identical files."""
    file_system, folder = _resolve_filesystem(uri)
    file_system.create_dir(f"{folder}/_pending")
    page_id, member = next(records)
    for part in count():
        file_name = f"pages-{shard:06d}-{part:04d}.warc.gz"
        temp_path = f"{folder}/_pending/{file_name}.{uuid.uuid4().hex}"
        entry = {
            "file": file_name,
            "shard": shard,
            "n_records": 0,
            "first_page_id": page_id,
        }
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BLOCK_BYTES
        ) as stream:
            warcinfo = _compress_record(
                build_warcinfo_record(file_name, layout.date), layout
            )
            checksum, n_bytes = hashlib.sha256(warcinfo), stream.write(warcinfo)
            while member and (
                not entry["n_records"] or n_bytes + len(member) <= layout.file_bytes
            ):
                n_bytes += stream.write(member)
                checksum.update(member)
                entry |= {"n_records": entry["n_records"] + 1, "last_page_id": page_id}
                page_id, member = next(records, (None, None))
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield entry | {"n_bytes": n_bytes, "sha256": checksum.hexdigest()}
        if not member:
            return


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, buffered_bytes, n_records = [], 0, 0
        with file_system.open_input_stream(
            f"{folder}/{entry['file']}", compression=None
        ) as stream:
            for n_records, page in enumerate(
                read_pages(gzip.GzipFile(fileobj=stream)), start=1
            ):
                rows.append(page | {"file": entry["file"]})
                buffered_bytes += page["payload_bytes"] + HEADER_BYTES
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if n_records != entry["n_records"]:
            raise DamagedArchiveError(
                f"{entry['file']} has {n_records} records instead of {entry['n_records']}."
            )
        yield pa.RecordBatch.from_pylist(rows, schema)
