"""End-to-end tests for the extract, transform and load stages: run individually, together and resumed after a failure."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from cratehouse import cli
from cratehouse.analytics import dashboard
from cratehouse.operators.star import FACT_DIMENSIONS, REGION_DIMENSION
from cratehouse.plans import extract, full_run, increments, load, serving, transform
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.queries.extraction import (
    ARTIST_ORIGINS_SQL,
    BRONZE_RECORDS_SQL,
    LIVE_FEATURES_SQL,
)
from cratehouse.queries.silver import MATCHED_TRACKS_SQL
from cratehouse.queries.warehouse import TRACK_FACT_SQL
from cratehouse.schemas import ARTIST_LOOKUP_SCHEMA, FEATURES, request_log_schema
from cratehouse.sources.catalog_csv import read_catalog, write_catalog
from cratehouse.sources.inputs import read_input, read_input_stream
from cratehouse.sources.json_lines import write_json_lines
from cratehouse.sources.tables import MissingTableError
from cratehouse.streaming.deliveries import ingest_deliveries
from cratehouse.streaming.tracks import maintain_matched_tracks
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    raw_tracks,
    collect_sorted_rows,
    stop,
    write_inputs,
)

DAY = date(2024, 3, 1)


@pytest.fixture(scope="module")
def catalog_csv(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    write_catalog(read_input(spark, odd_dir, "raw_tracks"), folder)
    return folder


@pytest.fixture(scope="module")
def finished(spark, odd_dir, catalog_csv, tmp_path_factory):
    house = Lakehouse(spark, tmp_path_factory.mktemp("finished"))
    write_json_lines(read_input(spark, odd_dir, "artist_lookup"), house.artist_lookup)
    full_run.run_all(house, catalog_csv, run_date=DAY)
    return house


@pytest.fixture
def copy(finished, house):
    shutil.copytree(finished.root, house.root)
    return house


def test_full_run_writes_all_layers_and_both_reports(finished, odd_dir):
    assert_matches_sql(finished.bronze.read(), BRONZE_RECORDS_SQL, odd_dir)
    assert_matches_sql(finished.tracks_matched.read(), MATCHED_TRACKS_SQL, odd_dir)
    assert_matches_sql(finished.gold["fact_track"].read(), TRACK_FACT_SQL, odd_dir)
    assert Path(finished.bronze.path, "decade=1990").is_dir()
    assert len(list(Path(finished.root).glob("reports/*/2024-03-01.md"))) == 2


def test_denormalized_star_schema_equals_matched_tracks(finished):
    silver_columns = (
        "track_id",
        "track_name",
        "artist_key",
        "country",
        "area",
        "genre",
        "year",
        "decade",
        "popularity",
    )
    expected = collect_sorted_rows(
        finished.tracks_matched.read(),
        *silver_columns,
        *FEATURES,
        "duration_ms",
        "match_method"
    )
    assert (
        collect_sorted_rows(finished.star().flattened().drop("snapshot_date"))
        == expected
    )


@pytest.mark.parametrize("question", cli.DASHBOARD_QUERIES)
def test_dashboard_results_match_between_gold_and_silver(finished, question):
    gold_rows = getattr(dashboard.Dashboard(finished.star()), question)().collect()
    assert gold_rows
    assert_same_rows(
        gold_rows,
        getattr(dashboard, question)(finished.tracks_matched.read()).collect(),
    )


def test_bronze_preserves_columns_outside_catalog_schema(house, tmp_path):
    (tmp_path / "export.csv").write_text("label|track_id|year\nDeep Cuts|a|1994\n")
    extract.extract(house, str(tmp_path / "export.csv"))
    assert collect_sorted_rows(
        house.bronze.read_all_columns(), "track_id", "label", "decade"
    ) == [("a", "Deep Cuts", 1990)]


def test_extract_stores_both_lookups(house, catalog_csv, odd_dir):
    statuses = extract.extract(house, catalog_csv, extract.Lookups(True, True, odd_dir))
    assert set(statuses.values()) == {"written"}
    assert_matches_sql(extract.read_artist_origins(house), ARTIST_ORIGINS_SQL, odd_dir)
    assert_matches_sql(extract.read_live_features(house), LIVE_FEATURES_SQL, odd_dir)


def test_store_live_features_preserves_all_json_fields(spark, house):
    record = {
        "tempo": 90.5,
        "energy": "0.5",
        "note": {"é": None, "list": [1, True]},
        "reccobeats_id": "theirs",
    }
    record |= {"request_id": "srv-77", "item_position": None}
    ok_response = {
        "request_id": 7,
        "fetched_at": odd_tables.BASE_TIMESTAMP,
        "http_status": 200,
    }
    resolutions_df = make_df(
        spark,
        request_log_schema("track_ids"),
        {**ok_response, "body": '[{"id": "r1"}]'},
    )
    responses_df = make_df(
        spark,
        request_log_schema("resource_id"),
        {**ok_response, "resource_id": "r1", "body": json.dumps(record)},
    )
    extract.store_live_features(house, resolutions_df, responses_df)
    ((line,),) = spark.read.text(house.live_features).collect()
    metadata = {
        "request_id": 7,
        "item_position": 1,
        "displaced": {"reccobeats_id": "theirs"},
    }
    added_fields = {
        "reccobeats_id": "r1",
        "spotify_href": None,
        "_resolved_item": metadata,
    }
    assert json.loads(line) == record | added_fields and "é" in line
    assert collect_sorted_rows(
        extract.read_live_features(house), "request_id", "item_position"
    ) == [(7, 1)]


def test_duplicate_json_keys_are_accepted_and_malformed_json_is_dropped(spark, house):
    def make_log_df(key, **bodies):
        ok_response = {
            "request_id": 7,
            "fetched_at": odd_tables.BASE_TIMESTAMP,
            "http_status": 200,
        }
        return make_df(
            spark,
            request_log_schema(key),
            *[{**ok_response, key: name, "body": body} for name, body in bodies.items()]
        )

    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    search_body = (
        '{"artist-list": [{"country": "XA", "country": "XB"}, {"id": 1, "id": 2}]}'
    )
    raw_df = raw_tracks(spark, {"artist_name": "a"}, {"artist_name": "b"})
    extract.store_artist_origins(
        house, raw_df, make_log_df("artist_name", a=search_body, b=search_body[:-1])
    )
    assert collect_sorted_rows(
        extract.read_artist_origins(house), "artist_name", "country"
    ) == [("a", "XB")]

    resolutions_df = make_log_df(
        "track_ids", t='[{"id": "r0", "id": "r1"}, {"id": "r2"}]'
    )
    extract.store_live_features(
        house,
        resolutions_df,
        make_log_df("resource_id", r1='{"tempo": 1, "tempo": 2}', r2="{}"),
    )
    assert collect_sorted_rows(
        extract.read_live_features(house), "reccobeats_id", "tempo"
    ) == [("r1", 2.0), ("r2", None)]


def test_extract_continues_when_lookup_fails_or_is_disabled(
    house, catalog_csv, tmp_path, caplog
):
    logs_dir = write_inputs(
        tmp_path,
        {"artist_searches": odd_tables.generate_input_tables()["artist_searches"]},
    )
    assert extract.extract(house, catalog_csv)["artist_origins"] == "off"
    statuses = extract.extract(
        house, catalog_csv, extract.Lookups(True, True, logs_dir)
    )
    assert statuses == {
        "bronze": "written",
        "artist_origins": "written",
        "live_features": "failed",
    }
    assert "feature lookup failed" in caplog.text and house.is_done("extract")
    assert collect_sorted_rows(extract.summarize_extract_outputs(house), "output") == [
        ("artist_origins",),
        ("bronze",),
    ]


def test_every_stage_fails_without_its_input(house, tmp_path):
    with pytest.raises(FileNotFoundError):
        full_run.run_all(house, str(tmp_path / "missing.csv"))
    for job in (transform.transform, load.load, full_run.resume):
        with pytest.raises(MissingTableError):
            job(house)
    with pytest.raises(MissingTableError):
        serving.run_sql(house, "SELECT 1")
    assert not Path(house.root).exists()


def test_failed_stage_blocks_downstream_stages(house, catalog_csv, monkeypatch):
    monkeypatch.setattr(transform, "check_quality", stop)
    with pytest.raises(InterruptedError):
        full_run.run_all(house, catalog_csv)
    assert (
        house.tracks_matched.exists()
        and not house.is_done("transform")
        and not Path(house.path("gold")).exists()
    )
    with pytest.raises(MissingTableError, match="last transform"):
        load.load(house)


def test_interrupted_load_resumes_without_rewriting_bronze_or_silver(copy, monkeypatch):
    expected = collect_sorted_rows(full_run.summarize_layers(copy))
    mtimes_before = get_file_mtimes(copy.path("bronze")), get_file_mtimes(
        copy.path("silver")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load.star, "track_fact", stop)
        load.load(copy)
    with pytest.raises(MissingTableError, match="last load"):
        serving.run_sql(copy, "SELECT * FROM fact_track")
    assert full_run.resume(copy) == ["load"]
    assert full_run.resume(copy) == []
    assert collect_sorted_rows(full_run.summarize_layers(copy)) == expected
    assert (
        get_file_mtimes(copy.path("bronze")),
        get_file_mtimes(copy.path("silver")),
    ) == mtimes_before


def test_resume_rebuilds_partially_written_tables(copy):
    Path(copy.tracks_matched.path, "_SUCCESS").unlink()
    assert full_run.resume(copy) == ["transform", "load"]


def test_stale_layers_are_fully_overwritten(spark, copy, tmp_path):
    write_catalog(
        raw_tracks(spark, {"track_id": "only", "genre": "dub"}), str(tmp_path / "csv")
    )
    extract.extract(copy, str(tmp_path / "csv"))
    assert copy.star().fact_track.count() > 1
    assert full_run.resume(copy) == ["transform", "load"]
    row_counts = dict(
        collect_sorted_rows(load.warehouse_summary(copy), "table_name", "n_rows")
    )
    assert row_counts == dict.fromkeys(copy.gold, 0) | {
        "dim_genre": 1,
        "fact_track": 1,
        "fact_track_popularity": 1,
    }
    assert collect_sorted_rows(
        copy.gold["fact_track_popularity"].read(), "snapshot_date"
    ) == [(date.today(),)]


def test_refresh_is_idempotent_preserves_surrogate_keys_and_matches_rebuild(
    spark, copy, odd_dir
):
    def collect_dimension_keys():
        columns = {
            dim.table: (dim.surrogate_key, *dim.natural_key)
            for dim in (*FACT_DIMENSIONS, REGION_DIMENSION)
        }
        return {
            (name, row)
            for name in columns
            for row in collect_sorted_rows(copy.gold[name].read(), *columns[name])
        }

    incremental_dfs = [
        read_input(spark, odd_dir, name)
        for name in ("csv_deliveries", "artist_searches")
    ]
    keys_before = collect_dimension_keys()
    n_records = copy.bronze_records().count()
    assert not increments.refresh_all(copy, *incremental_dfs, run_date=DAY).isEmpty()
    refreshed_rows = collect_sorted_rows(copy.star().flattened())
    n_refreshed = copy.bronze_records().count()
    assert keys_before < collect_dimension_keys() and n_refreshed > n_records

    assert increments.refresh_all(copy, *incremental_dfs, run_date=DAY).isEmpty()
    transform.transform(copy)
    load.load(copy, DAY)
    assert (
        collect_sorted_rows(copy.star().flattened()),
        copy.bronze_records().count(),
    ) == (refreshed_rows, n_refreshed)


def test_fact_table_includes_merged_origins_and_streamed_rows(spark, house, tmp_path):
    delivery = {
        "record_id": 1,
        "file_name": "f",
        "landed_at": odd_tables.BASE_TIMESTAMP,
        "line": "0,Orb,,delivered" + "," * 16,
    }
    raw_track = {"row_idx": 0, "track_id": "streamed", "artist_name": "Orb"}
    input_dir = write_inputs(
        tmp_path, {"csv_deliveries": [delivery], "raw_tracks": [raw_track]}
    )
    extract.store_bronze(
        house, raw_tracks(spark, {"track_id": "listed", "artist_name": "Orb"})
    )
    increments.merge_artist_lookup(
        house,
        make_df(spark, ARTIST_LOOKUP_SCHEMA, {"artist_name": "Orb", "country": "XA"}),
    )
    ingest_deliveries(
        house, read_input_stream(spark, input_dir, "csv_deliveries")
    ).finish()
    transform.transform(house)
    maintain_matched_tracks(
        house,
        read_input_stream(spark, input_dir, "raw_tracks"),
        transform.read_origins(house),
    ).finish()
    load.load(house)
    fact_rows = collect_sorted_rows(
        house.star().flattened(), "track_sk", "country_code"
    )
    assert fact_rows == [("delivered", "XA"), ("listed", "XA"), ("streamed", "XA")]


def test_run_sql_binds_named_parameters(finished):
    query = "WITH g AS (SELECT * FROM dim_genre) SELECT genre_name FROM g WHERE genre_name = :name;"
    assert collect_sorted_rows(serving.run_sql(finished, query, {"name": "dub"})) == [
        ("dub",)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW fact_track",
        "INSERT INTO dim_genre VALUES (99, 'x')",
        "WITH g AS (SELECT 99, 'x') INSERT INTO dim_genre SELECT * FROM g",
        "FROM dim_genre INSERT INTO dim_genre SELECT *",
        "SELECT 1; DROP VIEW fact_track",
        "EXECUTE IMMEDIATE 'DROP VIEW fact_track'",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_run_sql_rejects_mutating_statements(finished, text):
    with pytest.raises(serving.InvalidQueryError):
        serving.run_sql(finished, text)


def test_cli_runs_each_stage_individually(spark, house, catalog_csv, capsys):
    def run(*args):
        return cli.main(["--root", house.root, *args])

    assert run("load") == 1
    assert run("sample", catalog_csv, "--rows", "50") == 0
    assert read_catalog(spark, house.path("samples/catalog")).count() == 50
    assert [
        run("extract", house.path("samples/catalog")),
        run("transform"),
        run("load"),
        run("resume"),
    ] == [0] * 4
    assert run("dashboard", "genre_ranking", "--feature", "tempo", "--k", "3") == 0
    assert run("dashboard", "overview", "--k", "3") == 1
    assert run("sql", "SELECT count(*) AS n_facts FROM fact_track") == 0
    stdout = capsys.readouterr().out
    assert "genre_name" in stdout and "n_facts" in stdout


def test_cli_runs_incremental_and_downstream_jobs(copy, catalog_csv, odd_dir):
    def run(*args):
        return cli.main(["--root", copy.root, *args])

    n_tracks = copy.tracks.read().count()
    assert [
        run("deliver", odd_dir, "--run-date", "2024-03-01"),
        run("refresh", odd_dir),
    ] == [0, 0]
    assert run("consolidate", odd_dir, "--without", "listener_counts") == 0
    assert (
        copy.consolidated_tracks.read().count()
        == copy.star().fact_track.count()
        > n_tracks
    )
    assert (
        len(
            set(collect_sorted_rows(copy.star().fact_track_popularity, "snapshot_date"))
        )
        > 1
    )
    assert [
        run("stream", odd_dir, "tracks"),
        run("stream", odd_dir, "genre-popularity"),
    ] == [0, 0]
    assert [run("train", "genre"), run("train", "match")] == [0, 1]
    assert run("backfill", catalog_csv, "--decade", "1990") == 0 and not copy.is_done(
        "transform"
    )
