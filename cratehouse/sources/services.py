"""Call a rate-limited web service for each key in a table, logging one row per attempt."""

import logging
import math
import secrets
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cratehouse.runtime import register_module_by_value
from cratehouse.schemas import request_log_schema

register_module_by_value(__name__)

# Maximum number of requests per key, across all runs.
MAX_ATTEMPTS = 5

KEYS_PER_OUTPUT_BATCH = 500

# Sends one request for a key and returns (status, body); raises if there is no response.
Transport = Callable[[str], tuple[int, str | None]]


def is_transient(status: int | Column) -> bool | Column:
    """Return whether an HTTP status, given as an int or a Column, is retryable."""
    return (status == 429) | (status >= 500)


@dataclass(frozen=True)
class HttpGetTransport:
    """An HTTP GET transport that substitutes the percent-encoded key for ``{key}`` in a URL template."""

    url: str
    user_agent: str = "cratehouse"
    timeout_seconds: float = 20.0

    def __call__(self, key: str) -> tuple[int, str]:
        headers = {"Accept": "application/json", "User-Agent": self.user_agent}
        request = Request(self.url.format(key=quote(key, safe=",")), headers=headers)
        try:
            response = urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class ServiceConfig:
    """Transport, rate limit and backoff settings for a web service.

    ``requests_per_second`` is a cluster-wide limit that includes retries. Keys are partitioned across ``lanes`` tasks,
    which share evenly spaced time slots round-robin, so the spacing is subject to clock skew between executors.
    Disable speculative execution for crawls, as it would duplicate a task's requests.
    """

    transport: Transport
    requests_per_second: float = 1.0
    lanes: int = 8
    backoff_seconds: float = 2.0
    max_backoff_seconds: float = 60.0


class RateLimitedClient:
    """A per-task client that throttles requests and retries transient errors with exponential backoff."""

    def __init__(self, service: ServiceConfig, number: int = 0):
        self._service = service
        self._number = number
        self._last_slot = -1

    def attempts(self, key: str, max_attempts: int = MAX_ATTEMPTS) -> Iterator[tuple]:
        """Request a key up to ``max_attempts`` times, retrying transient statuses. Yield one log row per attempt."""
        backoff = self._service.backoff_seconds
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(
                    min(backoff * 2 ** (attempt - 1), self._service.max_backoff_seconds)
                )
            status, body = self._request(key)
            yield secrets.randbits(63), key, datetime.now(timezone.utc).replace(
                tzinfo=None
            ), status, body
            if status is None or not is_transient(status):
                return

    def _request(self, key: str) -> tuple[int | None, str | None]:
        self._wait_for_turn()
        try:
            return self._service.transport(key)
        except Exception:
            logging.getLogger(__name__).warning(
                "The request for %r got no answer.", key, exc_info=True
            )
            return None, None

    def _wait_for_turn(self) -> None:
        """Sleep until this task's next time slot. Slots are counted from the epoch, so tasks need no coordination."""
        rate = self._service.requests_per_second
        now = time.time()
        earliest_slot = max(math.ceil(now * rate), self._last_slot + 1)
        self._last_slot = (
            earliest_slot + (self._number - earliest_slot) % self._service.lanes
        )
        time.sleep(max(self._last_slot / rate - now, 0))


def fetch_responses(
    pending_df: DataFrame, key: str, service: ServiceConfig
) -> DataFrame:
    """Call ``service`` for each row of ``pending_df`` and return the request log.

    ``pending_df`` must have the ``key`` and ``attempts_left`` columns. Every action on the result calls the service
    again, so write it once and read it back.
    """
    log_schema = request_log_schema(key)
    arrow_schema = to_arrow_schema(log_schema)

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(service, TaskContext.get().partitionId())
        for batch in batches:
            for start in range(0, batch.num_rows, KEYS_PER_OUTPUT_BATCH):
                requests = batch.slice(start, KEYS_PER_OUTPUT_BATCH).to_pylist()
                rows = [
                    row
                    for request in requests
                    for row in client.attempts(request[key], request["attempts_left"])
                ]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
                )

    return (
        pending_df.select(key, "attempts_left")
        .repartition(service.lanes, key)
        .mapInArrow(call_service, log_schema)
    )
