"""The transform stage: build cleaned, matched and validated silver from bronze and the optional artist lookup."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from cratehouse import schemas
from cratehouse.operators import quality
from cratehouse.operators.cleaning import clean_stored_tracks
from cratehouse.operators.origins import (
    attach_origins,
    deduplicate_lookup,
    coverage_metrics,
    merge_origins,
)
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.reports import write_report
from cratehouse.runtime import create_local_df
from cratehouse.sources.json_lines import read_optional_json_lines

log = logging.getLogger(__name__)

MAX_INVALID_ROWS_SHOWN = 5


def transform(
    house: Lakehouse, lookup_path: str | None = None, run_date: date | None = None
) -> DataFrame:
    """Run the stage and return its quality metrics. The lookup defaults to the one written by the extract stage."""
    house.require_settled("extract")
    bronze = house.bronze_records()
    with house.running("transform"):
        store_tracks(house, bronze, tie_break="arrival")
        store_matched_tracks(house, house.tracks.read(), lookup_path)
        return check_quality(house, house.tracks_matched.read(), run_date)


def store_tracks(
    house: Lakehouse, records: DataFrame, tie_break: str = "row_idx"
) -> int:
    """Overwrite the silver tracks with the cleaned raw records and return the row count."""
    return house.tracks.replace(clean_stored_tracks(records, tie_break))["n_rows"]


def read_origins(house: Lakehouse, lookup_path: str | None = None) -> DataFrame:
    """Read one origin per artist key from a JSON Lines lookup, applying updates from any merged crawls.

    A missing or empty lookup logs a warning and contributes no origins.
    """
    path = lookup_path or house.artist_lookup
    lookup = deduplicate_lookup(
        read_optional_json_lines(house.spark, path, schemas.ARTIST_LOOKUP_SCHEMA)
    )
    return (
        merge_origins(lookup, house.origins.read())
        if house.origins.exists()
        else lookup
    )


def store_matched_tracks(
    house: Lakehouse, tracks: DataFrame, lookup_path: str | None = None
) -> dict:
    """Overwrite the matched layer and return its ``n_rows``, ``n_matched`` and ``matched_pct``."""
    matched = attach_origins(tracks, read_origins(house, lookup_path))
    coverage = house.tracks_matched.replace(matched, *coverage_metrics())
    log.info(
        "%(n_matched)d of %(n_rows)d tracks have an origin (%(matched_pct).1f%%).",
        coverage,
    )
    return coverage


def check_quality(
    house: Lakehouse, matched: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Profile the matched tracks, write the dated report and return the metrics as a single row.

    Null or duplicate track ids raise ``QualityGateError`` before anything is written. Out-of-range values are only
    reported, with a few example rows.
    """
    metrics_df = quality.compute_quality_metrics(matched)
    (metrics,) = metrics_df.collect()
    quality.raise_on_bad_ids(metrics.null_track_id, metrics.duplicate_ids)

    invalid_df = matched.filter(quality.violates_contract()).select(
        "track_id", *schemas.VALID_RANGES
    )
    examples = [
        str(row.asDict())
        for row in invalid_df.take(min(metrics.invalid_rows, MAX_INVALID_ROWS_SHOWN))
    ]
    if examples:
        log.warning(
            "%d tracks hold a value out of range, such as:\n%s",
            metrics.invalid_rows,
            "\n".join(examples),
        )
    write_report(
        house,
        "quality_report",
        run_date,
        metrics,
        {"Examples of invalid rows": examples},
    )
    return create_local_df(house.spark, [metrics], metrics_df.schema)
