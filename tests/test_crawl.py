"""Calling services. No network is used: every service, address and answer here is made up for the tests."""

import io
import json
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import col, lit

from cratehouse.plans import extract
from cratehouse.plans.crawl import Crawl
from cratehouse.sources import services
from cratehouse.sources.catalog_csv import write_catalog
from cratehouse.sources.inputs import read_input
from cratehouse.sources.services import (
    HttpGetTransport,
    RateLimitedClient,
    ServiceConfig,
    fetch_responses,
)
from tests.odd_tables import BASE_TIMESTAMP
from tests.support import raw_tracks, collect_sorted_rows, write_inputs


class FakeClock:
    now = 0.0

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.mark.parametrize(
    ("answers", "waits"),
    [
        ([200], []),
        ([404], []),
        ([None], []),
        ([429, 500, 200], [2, 4]),
        ([503] * 5, [2, 4, 8, 10]),
    ],
)
def test_retries_only_transient_errors_with_exponential_backoff(
    monkeypatch, answers, waits
):
    clock, request_times = FakeClock(), []
    monkeypatch.setattr(services, "time", clock)

    def fake_transport(_):
        request_times.append(clock.now)
        if answers[len(request_times) - 1] is None:
            raise TimeoutError
        return answers[len(request_times) - 1], ""

    attempts = list(
        RateLimitedClient(
            ServiceConfig(fake_transport, lanes=1, max_backoff_seconds=10)
        ).attempts("key")
    )
    assert [status for *_, status, _ in attempts] == answers
    assert [later - earlier for earlier, later in pairwise(request_times)] == waits


def test_rate_limit_is_enforced_across_tasks(spark):
    pending_df = spark.range(60).select(
        col("id").cast("string").alias("key"), lit(5).alias("attempts_left")
    )
    responses = fetch_responses(
        pending_df,
        "key",
        ServiceConfig(lambda key: (200, key), requests_per_second=30, lanes=3),
    ).collect()
    assert len({row.request_id for row in responses}) == 60 and all(
        row.body == row.key for row in responses
    )
    request_times = sorted(row.fetched_at for row in responses)
    assert all(
        (later - earlier).total_seconds() >= 1
        for earlier, later in zip(request_times, request_times[33:])
    )


def test_clients_use_staggered_time_slots_regardless_of_start_time(monkeypatch):
    request_times = []
    for index, start_time in enumerate([100.0, 100.0, 99.5, 100.01]):
        clock = FakeClock()
        clock.now = start_time
        monkeypatch.setattr(services, "time", clock)
        client = RateLimitedClient(
            ServiceConfig(
                lambda _: (200, request_times.append(clock.now)),
                requests_per_second=2,
                lanes=4,
            ),
            index,
        )
        for key in "abc":
            list(client.attempts(key))
    assert sorted(request_times) == [100 + slot / 2 for slot in range(12)]


def test_transport_exception_affects_only_the_failing_key(spark):
    pending_df = spark.createDataFrame(
        [("1", 5), ("x", 5), ("2", 5)], "key string, attempts_left int"
    )
    responses_df = fetch_responses(
        pending_df,
        "key",
        ServiceConfig(
            lambda key: (199 + int(key), ""), requests_per_second=1e6, lanes=1
        ),
    )
    assert collect_sorted_rows(responses_df, "key", "http_status") == [
        ("1", 200),
        ("2", 201),
        ("x", None),
    ]


def test_transport_returns_http_errors_as_responses_and_url_encodes_keys(monkeypatch):
    def raise_http_error(request, timeout):
        body = io.BytesIO(
            f"{request.full_url} {request.get_header('User-agent')}".encode()
        )
        raise HTTPError(request.full_url, 429, "", {}, body)

    monkeypatch.setattr(services, "urlopen", raise_http_error)
    transport = HttpGetTransport("https://registry.test/?q={key}", "agent")
    assert transport("Zoë & a,b") == (
        429,
        "https://registry.test/?q=Zo%C3%AB%20%26%20a,b agent",
    )


def test_crawl_config_loads_from_json():
    endpoint = {"url": "https://service.test/{key}", "requests_per_second": 3}
    endpoints = dict.fromkeys(
        ["artist_search", "track_resolution", "feature_detail"], endpoint
    )
    crawl = Crawl.from_json(json.dumps({"user_agent": "agent", **endpoints}))
    assert crawl.feature_detail == ServiceConfig(
        HttpGetTransport(endpoint["url"], "agent"), 3
    )
    assert crawl.artists_per_run is None and crawl.batches_per_run is None


def make_stub_service(make_body, status=200):
    return ServiceConfig(
        lambda key: (status, json.dumps(make_body(key))),
        requests_per_second=1e6,
        lanes=2,
        backoff_seconds=0,
    )


def test_each_run_extends_lookups_without_duplicate_requests(spark, house, tmp_path):
    catalog_df = raw_tracks(
        spark, *[{"artist_name": name, "track_id": name.lower()} for name in "ABCA"], {}
    )
    write_catalog(catalog_df, str(tmp_path / "csv"))
    crawl = Crawl(
        make_stub_service(lambda name: {"artist-list": [{"country": f"X{name}"}]}),
        make_stub_service(
            lambda ids: {
                "content": [
                    {"id": f"r{track_id}", "href": track_id}
                    for track_id in ids.split(",")
                ]
            }
        ),
        make_stub_service(lambda _: {"tempo": 90}),
        artists_per_run=2,
    )
    for expected in (["XA", "XB"], ["XA", "XB", "XC"]):
        extract.extract(
            house, str(tmp_path / "csv"), extract.Lookups(True, True, crawl=crawl)
        )
        assert collect_sorted_rows(
            extract.read_artist_origins(house), "country"
        ) == list(zip(expected))
    assert collect_sorted_rows(
        extract.read_live_features(house), "spotify_href", "tempo"
    ) == [(track_id, 90.0) for track_id in "abc"]
    log_names = ("artist_searches", "track_resolutions", "feature_responses")
    assert [
        read_input(spark, house.request_logs, log_name).count()
        for log_name in log_names
    ] == [3, 1, 3]


def test_catalog_change_does_not_refetch_completed_ids(spark, tmp_path):
    service = make_stub_service(lambda _: [])
    for id_range in (range(100), range(1, 103)):
        catalog_df = raw_tracks(
            spark, *[{"track_id": f"t{number}"} for number in id_range]
        )
        Crawl(service, service, service).fetch_features(catalog_df, str(tmp_path))
    batches = [
        ids.split(",")
        for (ids,) in collect_sorted_rows(
            read_input(spark, str(tmp_path), "track_resolutions"), "track_ids"
        )
    ]
    assert (
        sorted(map(len, batches)) == [3, 20, 40, 40]
        and len({track_id for ids in batches for track_id in ids}) == 103
    )


def test_resumed_crawl_uses_only_remaining_attempts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cratehouse.plans.crawl.SECONDS_PER_COMMIT", 1e-6)
    previous_attempts = [("A", 503), ("A", 429), ("B", 404)]
    log_rows = [
        {
            "request_id": request_id,
            "artist_name": name,
            "fetched_at": BASE_TIMESTAMP,
            "http_status": status,
        }
        for request_id, (name, status) in enumerate(previous_attempts)
    ]
    log_dir = write_inputs(tmp_path, {"artist_searches": log_rows})
    failing_service = make_stub_service(str, status=503)
    Crawl(failing_service, failing_service, failing_service).search_artists(
        raw_tracks(spark, *[{"artist_name": name} for name in "ABC"]), log_dir
    )
    attempt_counts_df = (
        read_input(spark, log_dir, "artist_searches").groupBy("artist_name").count()
    )
    assert collect_sorted_rows(attempt_counts_df) == [("A", 5), ("B", 1), ("C", 5)]
