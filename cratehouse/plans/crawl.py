"""Call the artist and feature services for a catalog and write every response to the request logs."""

import json
import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, pmod, split, xxhash64

from cratehouse.operators import worklists
from cratehouse.operators.responses import get_outcomes_by_key, parse_resolved_items
from cratehouse.runtime import materialize_with_metrics
from cratehouse.schemas import REQUEST_KEYS
from cratehouse.sources.inputs import input_path, read_optional_input
from cratehouse.sources.services import (
    MAX_ATTEMPTS,
    HttpGetTransport,
    ServiceConfig,
    fetch_responses,
)

log = logging.getLogger(__name__)

# Long crawls are committed in chunks of about this duration, so an interruption loses only the current chunk.
SECONDS_PER_COMMIT = 900


@dataclass(frozen=True)
class Crawl:
    """An incremental crawl of three endpoints with optional per-run quotas. By default, a run requests every key.

    The request logs are the crawl's only state. Each run skips keys logged as done or failed, so rerunning resumes
    an interrupted crawl and extends coverage. The two feature endpoints are called sequentially, so they can share
    a rate limit.
    """

    artist_search: ServiceConfig
    track_resolution: ServiceConfig
    feature_detail: ServiceConfig
    artists_per_run: int | None = None
    batches_per_run: int | None = None

    @classmethod
    def from_json(cls, config_json: str) -> "Crawl":
        """Create an HTTP crawl from a JSON object with this class's fields and an optional ``user_agent``.

        Each endpoint is an object with a ``url`` template containing ``{key}``, plus any other ``ServiceConfig`` fields.
        """
        settings = json.loads(config_json)
        user_agent = settings.pop("user_agent", HttpGetTransport.user_agent)
        for endpoint in ("artist_search", "track_resolution", "feature_detail"):
            transport = HttpGetTransport(settings[endpoint].pop("url"), user_agent)
            settings[endpoint] = ServiceConfig(transport, **settings[endpoint])
        return cls(**settings)

    def search_artists(self, records: DataFrame, log_dir: str) -> None:
        """Search the registry for the artists in the raw records."""
        attempts = read_optional_input(records.sparkSession, log_dir, "artist_searches")
        worklist = _get_pending_keys(worklists.get_artist_names(records), attempts)
        _fetch_and_log(
            worklist,
            self.artist_search,
            log_dir,
            "artist_searches",
            self.artists_per_run,
        )

    def fetch_features(self, records: DataFrame, log_dir: str) -> None:
        """Resolve the raw records' track IDs in batches, then fetch the details for every resolved ID.

        Outcomes are tracked per ID and only pending IDs are batched, so catalog changes cause no duplicate requests.
        """
        spark = records.sparkSession
        track_ids = worklists.get_track_ids(records).select("track_id").distinct()
        read_log = partial(read_optional_input, spark, log_dir)
        attempts = read_log("track_resolutions").withColumn(
            "track_id", explode(split("track_ids", ","))
        )
        batches = worklists.batch_pending_ids(_get_pending_keys(track_ids, attempts))
        _fetch_and_log(
            batches,
            self.track_resolution,
            log_dir,
            "track_resolutions",
            self.batches_per_run,
        )

        resolved_ids = (
            parse_resolved_items(read_log("track_resolutions"))
            .select("resource_id")
            .distinct()
        )
        worklist = _get_pending_keys(resolved_ids, read_log("feature_responses"))
        _fetch_and_log(worklist, self.feature_detail, log_dir, "feature_responses")


def _get_pending_keys(keys: DataFrame, attempts: DataFrame) -> DataFrame:
    """Filter a single-column DataFrame of distinct keys to the new or retryable ones and add ``attempts_left``."""
    (key,) = keys.columns
    outcomes = keys.join(get_outcomes_by_key(attempts, key), key, "left").fillna(
        {"outcome": "retry", "n_attempts": 0}
    )
    attempts_left = (MAX_ATTEMPTS - col("n_attempts")).alias("attempts_left")
    return outcomes.filter(col("outcome") == "retry").select(key, attempts_left)


def _fetch_and_log(
    worklist: DataFrame,
    service: ServiceConfig,
    log_dir: str,
    log_name: str,
    quota: int | None = None,
) -> None:
    """Call a service for the keys in a worklist, up to ``quota``, and append the attempts to its request log."""
    key = REQUEST_KEYS[log_name]
    worklist, metrics = materialize_with_metrics(
        worklist.select(key, "attempts_left"), count("*").alias("n")
    )
    n_keys = metrics["n"]
    if quota is not None and n_keys > quota:
        log.warning(
            "The allowance for %s leaves %d of %d keys to later runs.",
            log_name,
            n_keys - quota,
            n_keys,
        )
        worklist = worklist.orderBy(key).limit(quota)
        n_keys = quota

    n_chunks = max(
        math.ceil(n_keys / service.requests_per_second / SECONDS_PER_COMMIT), 1
    )
    for chunk_idx in range(n_chunks):
        chunk = worklist.filter(pmod(xxhash64(key), n_chunks) == chunk_idx)
        fetch_responses(chunk, key, service).write.mode("append").parquet(
            input_path(log_dir, log_name)
        )
