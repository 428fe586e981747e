"""Extract stage: ingest the catalog CSV into bronze, then store enrichment data from the two web services."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cratehouse import schemas
from cratehouse.operators import responses
from cratehouse.operators.cleaning import with_decade
from cratehouse.operators.quality import count_rows_and_keys
from cratehouse.plans.crawl import Crawl
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.runtime import run_concurrently
from cratehouse.sources import files
from cratehouse.sources.catalog_csv import read_catalog
from cratehouse.sources.inputs import read_input
from cratehouse.sources.json_lines import read_json_lines, write_json_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lookups:
    """Configuration for the optional lookups and their data sources.

    Both lookups read stored request logs, by default those in the lakehouse. If ``crawl`` is set, they first call
    the services for any pending keys.
    """

    artist_origins: bool = False
    live_features: bool = False
    request_logs: str | None = None
    crawl: Crawl | None = None


NO_LOOKUPS = Lookups()


def extract(
    house: Lakehouse,
    catalog_csv: str,
    lookups: Lookups = NO_LOOKUPS,
    delimiter: str | None = None,
) -> dict[str, str]:
    """Run the extract stage and return the status of each output: ``written``, ``off`` or ``failed``.

    A missing CSV raises an error. A failed lookup is logged and does not prevent the other outputs from being written.
    """
    records = read_catalog(house.spark, catalog_csv, delimiter)
    log_dir = lookups.request_logs or house.request_logs
    read_log = partial(read_input, house.spark, log_dir)

    def look_up_artists() -> None:
        if lookups.crawl:
            lookups.crawl.search_artists(house.bronze.read(), log_dir)
        store_artist_origins(house, house.bronze.read(), read_log("artist_searches"))

    def look_up_features() -> None:
        if lookups.crawl:
            lookups.crawl.fetch_features(house.bronze.read(), log_dir)
        store_live_features(
            house, read_log("track_resolutions"), read_log("feature_responses")
        )

    with house.running("extract"):
        store_bronze(house, records)
        origins_status, features_status = run_concurrently(
            house.spark,
            lambda: (
                _run_optional_lookup("artist", look_up_artists)
                if lookups.artist_origins
                else "off"
            ),
            lambda: (
                _run_optional_lookup("feature", look_up_features)
                if lookups.live_features
                else "off"
            ),
        )
    return {
        "bronze": "written",
        "artist_origins": origins_status,
        "live_features": features_status,
    }


def _run_optional_lookup(name: str, lookup: Callable[[], None]) -> str:
    try:
        lookup()
    except Exception:
        log.warning("The %s lookup failed; going on without it.", name, exc_info=True)
        return "failed"
    return "written"


def store_bronze(house: Lakehouse, records: DataFrame) -> int:
    """Overwrite bronze with the raw records, partitioned by decade, and return the row count.

    Decades are few and skewed, so each task writes its own files to each partition without a shuffle.
    """
    return house.bronze.replace(with_decade(records))["n_rows"]


def store_artist_origins(
    house: Lakehouse, records: DataFrame, searches: DataFrame
) -> None:
    """Overwrite the artist lookup with the top search hit for each artist in ``records``."""
    write_json_lines(responses.artist_origins(records, searches), house.artist_lookup)


def store_live_features(
    house: Lakehouse, resolutions: DataFrame, feature_responses: DataFrame
) -> None:
    """Overwrite the live features with the full feature record of each resolved track."""
    records = responses.attach_feature_records(
        responses.parse_resolved_items(resolutions), feature_responses
    )
    files.safe_overwrite_writer(
        responses.features_to_json_lines(records), house.live_features
    ).save(format="text")


def read_artist_origins(house: Lakehouse) -> DataFrame:
    """Read the stored artist lookup."""
    return read_json_lines(
        house.spark, house.artist_lookup, schemas.ARTIST_LOOKUP_SCHEMA
    )


def read_live_features(house: Lakehouse) -> DataFrame:
    """Read the IDs and the six features from the stored live feature records."""
    return responses.features_from_json_lines(
        house.spark.read.text(house.live_features)
    )


def summarize_extract_outputs(house: Lakehouse) -> DataFrame:
    """Count the rows and distinct keys in each stored output of the extract stage."""
    outputs = {"bronze": (house.bronze.read(), "track_id")}
    if files.exists(house.spark, house.artist_lookup):
        outputs["artist_origins"] = (read_artist_origins(house), "artist_name")
    if files.exists(house.spark, house.live_features):
        outputs["live_features"] = (read_live_features(house), "reccobeats_id")
    return count_rows_and_keys(outputs, label="output")
