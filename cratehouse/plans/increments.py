"""Incremental jobs that update tables without a full rebuild. Each is idempotent and safe to retry after a failure."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from cratehouse.operators import merges
from cratehouse.operators.cleaning import with_decade
from cratehouse.operators.deliveries import (
    STATUS_OK,
    deduplicate_records,
    has_status,
    parse_records,
    get_rejected_records,
)
from cratehouse.operators.origins import (
    attach_origins,
    deduplicate_lookup,
    find_stale_tracks,
)
from cratehouse.operators.popularity import latest_polls
from cratehouse.operators.quality import validate_track_ids
from cratehouse.operators.reshaping import upsert_rows
from cratehouse.operators.responses import artist_origins
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.load import extend_warehouse
from cratehouse.plans.transform import read_origins
from cratehouse.runtime import run_concurrently, materialize, scratch_scope
from cratehouse.schemas import TRACKS_SCHEMA
from cratehouse.sources.tables import KeyedTable, MissingTableError


def get_pending_changes(
    table: KeyedTable, incoming: DataFrame, should_update: Callable[[Column], Column]
) -> DataFrame:
    """Return the pending inserts and updates for a table with a single-column key; see ``merges.detect_changes``."""
    (key,) = table.key
    return merges.detect_changes(
        table.read_keys_of(incoming), incoming, key, should_update
    ).drop("previous")


def get_delivery_changes(tracks_table: KeyedTable, parsed: DataFrame) -> DataFrame:
    """Return the delivered tracks to upsert into an existing silver table. Popularity ties keep the existing row."""
    if not tracks_table.exists():
        raise MissingTableError(
            f"There is no silver layer at {tracks_table.path} to merge into."
        )
    return get_pending_changes(
        tracks_table, merges.get_delivered_tracks(parsed), merges.is_more_popular
    )


def merge_deliveries(house: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Merge delivered CSV records into the silver tracks and return the inserted and updated tracks.

    The result is equivalent to a full rebuild. Malformed records and records without an id are quarantined.
    """
    with scratch_scope(house.spark):
        return _merge_parsed(house, materialize(parse_records(deliveries)))


def refresh_all(
    house: Lakehouse,
    deliveries: DataFrame,
    searches: DataFrame | None = None,
    lookup_path: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Refresh a completed run with deliveries and a crawl's ``searches``, and return the changed matched tracks.

    Deliveries and origins are stored where the transform stage reads them, so a later rebuild gives the same tracks.
    """
    if not house.is_done("load"):
        raise MissingTableError(f"There is no finished run in {house.root} to refresh.")
    with scratch_scope(house.spark):
        parsed = materialize(parse_records(deliveries))
        house.delivered.append(
            with_decade(deduplicate_records(parsed.filter(has_status(STATUS_OK))))
        )
        if searches is not None:
            merge_artist_lookup(
                house, artist_origins(house.bronze_records(), searches), lookup_path
            )
        return _apply_parsed(
            house, parsed, materialize(read_origins(house, lookup_path)), run_date
        )


def apply_deliveries(
    house: Lakehouse,
    deliveries: DataFrame,
    origins: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Run :func:`merge_deliveries`, propagate the changes to the matched layer and the warehouse, and return them.

    The changes include tracks whose artist now has a different location in ``origins``. Bronze is not modified.
    """
    with scratch_scope(house.spark):
        return _apply_parsed(
            house, materialize(parse_records(deliveries)), origins, run_date
        )


def _apply_parsed(
    house: Lakehouse, parsed: DataFrame, origins: DataFrame, run_date: date | None
) -> DataFrame:
    """Apply parsed deliveries and origin updates to silver and gold, and return the changed matched tracks.

    Changes are detected against the matched layer. It is written last, so a retry after a failure at any point
    detects the same changes and finishes applying them.
    """
    matched = house.tracks_matched.read()
    _, delivery_changes, stale_tracks = run_concurrently(
        house.spark,
        lambda: _merge_parsed(house, parsed),
        lambda: materialize(
            get_delivery_changes(house.tracks_matched, parsed).select(
                *TRACKS_SCHEMA.names
            )
        ),
        lambda: find_stale_tracks(matched, origins).select(*TRACKS_SCHEMA.names),
    )
    changes = materialize(
        attach_origins(
            upsert_rows(stale_tracks, delivery_changes, ["track_id"]), origins
        )
    )
    validate_track_ids(upsert_rows(matched, changes, ["track_id"]))
    extend_warehouse(house, changes, run_date, delivery_changes)
    return house.tracks_matched.upsert(changes)


def _merge_parsed(house: Lakehouse, parsed: DataFrame) -> DataFrame:
    changes, _ = run_concurrently(
        house.spark,
        lambda: house.tracks.upsert(get_delivery_changes(house.tracks, parsed)),
        lambda: house.quarantine.upsert(
            deduplicate_records(get_rejected_records(parsed, require_track_id=True))
        ),
    )
    return changes


def backfill_decade(house: Lakehouse, decade: int, records: DataFrame) -> None:
    """Overwrite one bronze decade partition with that decade's raw records. Other partitions are not modified.

    Silver and gold are marked as outdated, so resuming the run rebuilds them.
    """
    if not house.bronze.exists():
        raise MissingTableError(
            f"There is no bronze layer at {house.bronze.path} to backfill."
        )
    with house.running("extract"):
        house.bronze.replace_partition(decade, with_decade(records))


def merge_artist_lookup(
    house: Lakehouse, lookup: DataFrame, lookup_path: str | None = None
) -> DataFrame:
    """Upsert a new crawl's lookup into the origins read by the transform stage, and return the changed rows.

    An origin is only replaced by one that has a location, so coverage never decreases.
    """
    current = read_origins(house, lookup_path)
    incoming = deduplicate_lookup(lookup)
    changes = merges.detect_changes(
        current, incoming, "artist_key", merges.is_other_place
    )
    return house.origins.upsert(changes.drop("previous"))


def refresh_popularity(house: Lakehouse, polls: DataFrame) -> DataFrame:
    """Update the popularity fact from polls and return it, with ``refreshed`` flagging values taken from a poll.

    Each track's latest poll is persisted between runs, so a late-arriving older poll cannot overwrite it.
    """
    incoming = latest_polls(polls).select(*house.latest_polls.schema.names)
    house.latest_polls.upsert(
        get_pending_changes(house.latest_polls, incoming, merges.is_later_poll)
    )

    fact = house.gold["fact_track_popularity"]
    latest = house.latest_polls.read()
    fact.upsert(merges.detect_popularity_changes(fact.read(), latest))
    return (
        merges.with_latest_poll(fact.read(), latest)
        .withColumn("refreshed", isnotnull("poll"))
        .drop("poll")
    )
