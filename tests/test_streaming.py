"""Every streaming job ends with the batch result, whatever the batches, restarts and replays on the way."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cratehouse.queries import streams
from cratehouse.queries.extraction import DELIVERED_RECORDS_SQL
from cratehouse.queries.layers import DECADE_SQL, origins_in, tracks_in
from cratehouse.sources.inputs import read_input_stream
from cratehouse.streaming.deliveries import ingest_deliveries, watch_delivery_quality
from cratehouse.streaming.feature_pairs import pair_feature_responses
from cratehouse.streaming.polls import follow_genre_popularity
from cratehouse.streaming.tracks import maintain_matched_tracks, maintain_yearly_trend
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    recorded_plans,
    collect_sorted_rows,
    stop,
    write_inputs,
)

BRONZE_SQL = f"SELECT * EXCLUDE (status), {DECADE_SQL} AS decade FROM ({DELIVERED_RECORDS_SQL}) WHERE status = 'ok'"

# Each job with its streamed inputs, its static inputs and the SQL of its final table.
JOBS = [
    (ingest_deliveries, ["csv_deliveries"], [], BRONZE_SQL),
    (watch_delivery_quality, ["csv_deliveries"], [], streams.FILE_VERDICTS_SQL),
    (maintain_matched_tracks, ["raw_tracks"], [origins_in], streams.LIVE_TRACKS_SQL),
    (maintain_yearly_trend, ["raw_tracks"], [], streams.YEARLY_MEANS_SQL),
    (
        follow_genre_popularity,
        ["popularity_polls"],
        [tracks_in],
        streams.DAILY_GENRE_POPULARITY_SQL,
    ),
    (
        pair_feature_responses,
        ["track_resolutions", "feature_responses"],
        [],
        streams.FEATURE_PAIRS_SQL,
    ),
]


def remove_last_commit(house):
    """Leave the checkpoints as if the job had died after writing its last batch but before recording that."""
    for commits in Path(house.root).glob("streams/*/checkpoint/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        for name in (str(last), f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "static", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_batches_restarts_and_replays_change_nothing(
    spark, house, odd_dir, tmp_path, job, streamed, static, sql
):
    tables = odd_tables.generate_input_tables()

    def land_and_run(*parts):
        for part in parts:
            write_inputs(
                tmp_path, {name: tables[name][part::3] for name in streamed}, part
            )
        sources = [
            read_input_stream(spark, str(tmp_path), name, files_per_batch=1)
            for name in streamed
        ]
        return job(house, *sources, *[read(spark, odd_dir) for read in static]).finish()

    land_and_run(0, 1)
    remove_last_commit(house)
    assert_matches_sql(land_and_run(2), sql, odd_dir)


def test_a_trend_that_fails_between_its_two_writes_counts_nothing_twice(
    spark, house, odd_dir, tmp_path, monkeypatch
):
    def land_and_run(part):
        write_inputs(
            tmp_path,
            {"raw_tracks": odd_tables.generate_input_tables()["raw_tracks"][part::3]},
            part,
        )
        return maintain_yearly_trend(
            house, read_input_stream(spark, str(tmp_path), "raw_tracks")
        ).finish()

    land_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr("cratehouse.streaming.tracks.add_to_totals", stop)
        land_and_run(1)
    assert_matches_sql(land_and_run(2), streams.YEARLY_MEANS_SQL, odd_dir)


def test_pairing_asks_its_scans_for_the_hours_around_a_batch_and_still_serves_a_late_answer(
    spark, house, tmp_path
):
    # The services' answers are made up for the test.
    def call(day, hour, minute, **fields):
        return {
            "request_id": day,
            "fetched_at": datetime(2024, 3, day, hour, minute),
            "http_status": 200,
            **fields,
        }

    def land_and_run(part, **logs):
        folder = write_inputs(tmp_path, logs, part)
        return pair_feature_responses(
            house, *[read_input_stream(spark, folder, name) for name in logs]
        ).finish()

    asked = [
        call(day, 9, 50, track_ids="t", body='[{"id": "r", "href": "/t"}]')
        for day in (1, 20)
    ]
    land_and_run(0, track_resolutions=asked, feature_responses=[])
    late = [call(1, 10, 5, resource_id="r", body="{}")]
    with recorded_plans(spark) as plans:
        paired = land_and_run(1, track_resolutions=[], feature_responses=late)
    assert collect_sorted_rows(paired, "request_id", "wait_seconds") == [
        (1, 900),
        (20, None),
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(span,\d+\),LessThanOrEqual\(span,",
        "".join(plans),
    )


def test_malformed_records_are_quarantined_once(spark, house, odd_dir):
    ingest_deliveries(
        house, read_input_stream(spark, odd_dir, "csv_deliveries")
    ).finish()
    expected = f"""
    SELECT DISTINCT csv_deliveries.*, status AS reason
    FROM ({DELIVERED_RECORDS_SQL}) JOIN csv_deliveries USING (record_id) WHERE status = 'malformed'"""
    assert_matches_sql(
        spark.read.parquet(house.path("quarantine/streamed_deliveries")),
        expected,
        odd_dir,
    )


def test_state_is_kept_in_rocksdb_without_changing_the_session(spark, house, odd_dir):
    before = spark.conf.getAll
    job = watch_delivery_quality(
        house, read_input_stream(spark, odd_dir, "csv_deliveries")
    )
    job.finish()
    assert (
        "rocksdbPutCount" in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == before


def test_a_running_trend_forgets_emptied_years_and_huge_values(spark, house, tmp_path):
    def land(part, *listings):
        columns = ("row_idx", "track_id", "popularity", "year", "energy")
        write_inputs(
            tmp_path,
            {"raw_tracks": [dict(zip(columns, listing)) for listing in listings]},
            part,
        )

    land(
        0,
        (0, "a", "1", "2000", "1e300"),
        (1, "b", "1", "2000", "0.25"),
        (2, "c", "1", "1990", "0.5"),
    )
    job = maintain_yearly_trend(
        house,
        read_input_stream(spark, str(tmp_path), "raw_tracks"),
        interval="100 milliseconds",
    )
    try:
        job.queries[0].processAllAvailable()
        land(1, (3, "a", "2", "2010", None), (4, "c", "2", "2000", "0.75"))
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert collect_sorted_rows(job.read(), "year", "n", "energy") == [
        (2000, 2, 0.5),
        (2010, 1, None),
    ]
