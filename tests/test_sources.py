"""Tests for file readers, file writers and table storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cratehouse.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    create_scratch_folder,
)
from cratehouse.schemas import ARTIST_LOOKUP_SCHEMA, CATALOG_FIELDS, INT, TEXT, schema
from cratehouse.sources.catalog_csv import export_sample, read_catalog, write_catalog
from cratehouse.sources.inputs import read_input
from cratehouse.sources.json_lines import (
    read_json_lines,
    read_optional_json_lines,
    write_json_lines,
)
from cratehouse.sources.tables import KeyedTable, MissingTableError, Table
from tests.support import (
    get_file_mtimes,
    make_df,
    physical_plan,
    raw_tracks,
    collect_sorted_rows,
    settings,
)

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)


def make_key_value_df(spark, **values):
    return create_local_df(spark, values.items(), KEY_VALUE_SCHEMA)


def test_csv_round_trip_preserves_all_fields(spark, odd_dir, tmp_path):
    raw_df = read_input(spark, odd_dir, "raw_tracks")
    write_catalog(raw_df.repartition(3), str(tmp_path))
    assert collect_sorted_rows(
        read_catalog(spark, str(tmp_path))
    ) == collect_sorted_rows(raw_df)


def override_split_size(spark, n_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(n_bytes),
            "spark.sql.files.openCostInBytes": "0",
        },
    )


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(700, 10_000), (5000, 2)])
def test_csv_is_splittable_inside_multiline_quoted_fields(
    spark, odd_dir, tmp_path, split_bytes, batch_rows
):
    # Synthetic parser edge cases: embedded lines that look like records, noncharacters, a field spanning many splits.
    titles = [
        "a\n\nb\n",
        '"\n""\n"',
        f"a\n{',' * 19}\nb",
        "￿",
        "﻿",
        "a\r\n\r\nb\r",
        "x,\n" * 2000 + "y" * 900,
    ]
    raw_df = read_input(spark, odd_dir, "raw_tracks").union(
        raw_tracks(spark, *[{"track_name": title} for title in titles])
    )
    write_catalog(raw_df.repartition(3), str(tmp_path))
    with override_split_size(spark, split_bytes):
        catalog_df = read_catalog(spark, str(tmp_path))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        rows = collect_sorted_rows(catalog_df.withColumn("task", spark_partition_id()))
    assert len({row[-1] for row in rows}) > 10
    assert [row[:-1] for row in rows] == collect_sorted_rows(raw_df)


@pytest.mark.parametrize("split_bytes", [9, 2**20])
def test_mid_field_quotes_are_literal_and_row_idx_defaults_to_line_number(
    spark, tmp_path, split_bytes
):
    (tmp_path / "a.csv").write_text(
        'track_id,track_name\na,12" mix\nb,"one\n,\ntwo"\n\n"c\n",""\nd,7" mix\ne,'
    )
    with override_split_size(spark, split_bytes):
        rows = collect_sorted_rows(
            read_catalog(spark, str(tmp_path)), "row_idx", "track_id", "track_name"
        )
    assert rows == [
        (1, "a", '12" mix'),
        (2, "b", "one\n,\ntwo"),
        (6, "c\n", ""),
        (8, "d", '7" mix'),
        (9, "e", None),
    ]


def test_header_and_delimiter_are_detected_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        ';track_id;a.b;artist_name;track_name\r\n7;;x;"Zoë; ""Z""";""\r\n\r\n'.encode()
    )
    (tmp_path / "b.csv").write_bytes(
        "﻿track_name\tTrack_ID\tdecade\nGlow, too\tb\t90s\n".encode()
    )
    catalog_df = read_catalog(spark, f"{tmp_path}/*.csv")
    assert catalog_df.columns == ["row_idx", *CATALOG_FIELDS, "a.b", "source_decade"]
    assert collect_sorted_rows(
        catalog_df,
        "row_idx",
        "artist_name",
        "track_name",
        "track_id",
        "`a.b`",
        "source_decade",
    ) == [
        (4, None, "Glow, too", "b", None, "90s"),
        (7, 'Zoë; "Z"', "", None, "x", None),
    ]


def test_missing_csv_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no catalogue CSV"):
        read_catalog(spark, f"{tmp_path}/*.csv")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "names no track_id"),
        ("artist_name:track_id\nOrb:a\n", "names no track_id"),
        ("track_id,genre,Genre\n", "names a column twice"),
        (
            'track_id,genre\na,dub\nb,"open\nc,dub\n',
            "line 3 of .*a.csv is never closed",
        ),
        ("track_id,genre\na,dub,extra\n", "a.csv holds a broken record"),
    ],
)
def test_malformed_csv_is_rejected(spark, tmp_path, text, complaint):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises((ValueError, PythonException), match=complaint):
        read_catalog(spark, str(tmp_path)).collect()


def test_export_sample_overwrites_with_single_csv_with_header(spark, tmp_path):
    raw_df = raw_tracks(
        spark, *[{"row_idx": index} for index in (9, 2, 5, 5)]
    ).repartition(3)
    export_sample(raw_df, str(tmp_path), n=4)
    export_sample(raw_df, str(tmp_path), n=2)
    (sample_path,) = tmp_path.glob("*.csv")
    assert [line.split(",")[0] for line in sample_path.read_text().splitlines()] == [
        '""',
        "2",
        "5",
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_sample_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_sample(raw_tracks(spark, {}), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_json_lines_preserve_nulls_and_unescaped_unicode(spark, tmp_path):
    lookup_df = make_df(spark, ARTIST_LOOKUP_SCHEMA, {"artist_name": "Zoë"})
    write_json_lines(lookup_df, str(tmp_path))
    text = "".join(path.read_text(encoding="utf-8") for path in tmp_path.glob("*.json"))
    assert "Zoë" in text and list(json.loads(text)) == ARTIST_LOOKUP_SCHEMA.names
    assert collect_sorted_rows(
        read_json_lines(spark, str(tmp_path), ARTIST_LOOKUP_SCHEMA)
    ) == collect_sorted_rows(lookup_df)


@pytest.mark.parametrize("name", ["missing.jsonl", "empty.jsonl"])
def test_optional_source_may_be_missing_or_empty(spark, tmp_path, caplog, name):
    (tmp_path / "empty.jsonl").touch()
    lookup_df = read_optional_json_lines(
        spark, str(tmp_path / name), ARTIST_LOOKUP_SCHEMA
    )
    assert lookup_df.schema == ARTIST_LOOKUP_SCHEMA and lookup_df.isEmpty()
    assert "missing or empty" in caplog.text


def test_table_read_fails_without_success_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.replace(
        make_key_value_df(spark, a=1, b=2), F.sum("value").alias("sum")
    ) == {"n_rows": 2, "sum": 3}
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_removes_stale_partitions_and_read_uses_partition_pruning(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by="value")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(make_key_value_df(spark, a=1))
        table.replace(make_key_value_df(spark, b=2, c=None))
    assert collect_sorted_rows(table.read()) == [("b", 2), ("c", None)]
    assert "PartitionFilters: [isnotnull(value" in physical_plan(
        table.read().filter("value = 2")
    )


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=("key",), sets_per_merge=2
    )
    table.replace(make_key_value_df(spark, a=0, b=0))
    return table


def test_upserts_apply_in_order_without_rewriting_base_files(spark, keyed):
    mtimes_before = get_file_mtimes(keyed.path)
    for value in range(1, 6):
        keyed.upsert(make_key_value_df(spark, b=value, **{f"c{value}": value}))
    assert collect_sorted_rows(keyed.read()) == [
        ("a", 0),
        ("b", 5),
        *[(f"c{value}", value) for value in range(1, 6)],
    ]
    assert mtimes_before.items() <= get_file_mtimes(keyed.path).items()

    unused_folders = keyed.unused_folders()
    assert unused_folders and not any(
        folder in path
        for folder in unused_folders
        for path in keyed.read().inputFiles()
    )


def test_compaction_has_logarithmic_write_amplification_and_stream_cleans_up_own_folders(
    spark, keyed
):
    KeyedTable(spark, keyed.path, KEY_VALUE_SCHEMA, key=keyed.key).upsert(
        make_key_value_df(spark, earlier_run=0)
    )
    row_counts = {}
    for batch_id in range(16):
        keyed.upsert(make_key_value_df(spark, **{f"k{batch_id}": batch_id}), batch_id)
        row_counts |= {
            path: pq.read_metadata(path).num_rows
            for path in Path(keyed.path).glob("_changes/*/*.parquet")
        }
    assert keyed.read().count() == 19 and sum(row_counts.values()) <= 17 + 16 * 4
    remaining_labels = sorted(
        path.name.split("-")[1] for path in Path(keyed.path).glob("_changes/*")
    )
    assert (
        len({path.parent for path in row_counts}) == 32
        and len(remaining_labels) == 11
        and "upsert" in remaining_labels
    )


def test_uncommitted_upsert_is_ignored(spark, keyed):
    keyed.upsert(make_key_value_df(spark, a=1), batch_id=0)
    next(Path(keyed.path).glob("_changes/*/_SUCCESS")).unlink()
    assert collect_sorted_rows(keyed.read()) == [("a", 0), ("b", 0)]
    keyed.upsert(make_key_value_df(spark, a=2), batch_id=0)
    assert collect_sorted_rows(keyed.read()) == [("a", 2), ("b", 0)]


def test_upsert_is_idempotent_per_batch_id(spark, keyed):
    keyed.upsert(make_key_value_df(spark, a=1), batch_id=0)
    assert collect_sorted_rows(
        keyed.upsert(make_key_value_df(spark, a=2), batch_id=0)
    ) == [("a", 1)]
    assert collect_sorted_rows(keyed.read()) == [("a", 1), ("b", 0)]


def test_replace_discards_earlier_upserts(spark, keyed):
    keyed.upsert(make_key_value_df(spark, a=1))
    keyed.replace(make_key_value_df(spark, z=9))
    assert collect_sorted_rows(keyed.read()) == [("z", 9)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        scratch_df = materialize(make_key_value_df(spark, a=1))
    assert all(
        str(tmp_path) in path for path in scratch_df.inputFiles()
    ) and collect_sorted_rows(scratch_df) == [("a", 1)]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 genres"):
        collect_bounded(spark.range(4), 3, "genres")
