import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest

from cratehouse.llm import queries
from cratehouse.llm.warc import ArchiveLayout, read_archive, write_archive
from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, generate_text, sha256, table
from tests.support import assert_matches_sql

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
SMALL_FILES_LAYOUT = ArchiveLayout(min_shards=4, file_bytes=3000)

# Synthetic pages; one URL attempts WARC header injection and one payload mimics a record boundary.
ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(page_id % 25, 60))
        for page_id in range(60)
    ),
    *((100 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (
        -5,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (200, "", generate_text(1, 5000)),
    *[(300, "https://example.org/twice", "same row")] * 2,
    (None, None, "same row"),
]


def expected_summary_rows(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    pages = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    latest_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(page for page in pages if page[0] is not None)
    }
    result = []
    for page_id, payload in pages:
        is_revisit = (
            page_id != latest_id_by_payload[payload]
            and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", latest_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        result.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return result


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    return archive_dir, sorted(
        write_archive(
            table(spark, PAGES_SCHEMA, ROWS), str(archive_dir), SMALL_FILES_LAYOUT
        ).collect()
    )


def test_round_trip_restores_pages_and_deduplicates_payloads(spark, archive):
    records = read_archive(spark, str(archive[0])).collect()
    assert to_multiset(
        [record[name] for name in SUMMARY_COLUMNS] for record in records
    ) == to_multiset(expected_summary_rows(ROWS))
    by_id = {record.record_id: record for record in records}
    restored = [
        (record.page_id, by_id[record.refers_to_record or record.record_id].payload)
        for record in records
    ]
    assert len(by_id) == len(ROWS)
    assert to_multiset(restored) == to_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS
    )


def test_files_are_range_partitioned_and_roll_over_by_compressed_size(archive):
    archive_dir, manifest = archive
    warc_files = read_warc_files(archive_dir)
    assert {(entry.file, entry.n_bytes, entry.sha256) for entry in manifest} == {
        (name, len(content), sha256(content)) for name, content in warc_files.items()
    }
    assert len(manifest) > len({entry.shard for entry in manifest}) > 1
    assert all(
        entry.n_bytes <= SMALL_FILES_LAYOUT.file_bytes or entry.n_records == 1
        for entry in manifest
    )
    boundary_ids = [
        page_id
        for entry in manifest
        for page_id in (entry.first_page_id, entry.last_page_id)
    ]
    assert boundary_ids[0] is None and boundary_ids[1:] == sorted(boundary_ids[1:])
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in warc_files.values()
    )
    assert not list((archive_dir / "_pending").iterdir())


def test_rerun_after_crash_writes_identical_bytes_regardless_of_partitioning(
    spark, archive, tmp_path
):
    (tmp_path / archive[1][0].file).write_bytes(
        b"left by a run that never wrote its manifest"
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(
        table(spark, PAGES_SCHEMA, reversed(ROWS)).repartition(3),
        str(tmp_path),
        SMALL_FILES_LAYOUT,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    write_archive(
        table(spark, PAGES_SCHEMA, ROWS),
        str(tmp_path),
        ArchiveLayout(min_shards=1, min_revisit_bytes=9),
    )
    assert to_multiset(
        read_archive(spark, str(tmp_path)).select(SUMMARY_COLUMNS)
    ) == to_multiset(expected_summary_rows(ROWS, 9))
    ((name, content),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"same row", b"sane row"))
    )
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_archive(spark, str(tmp_path), payloads=False).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_archived_pages_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        queries.ARCHIVED_RECORDS_SQL,
        sample_dir,
    )
