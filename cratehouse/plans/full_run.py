"""Run the full ETL pipeline, or resume an interrupted run."""

from datetime import date

from pyspark.sql import DataFrame

from cratehouse.operators.quality import count_rows_and_keys
from cratehouse.plans.extract import NO_LOOKUPS, Lookups, extract
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.load import load
from cratehouse.plans.transform import transform
from cratehouse.sources.tables import MissingTableError


def run_all(
    house: Lakehouse,
    catalog_csv: str,
    lookup_path: str | None = None,
    run_date: date | None = None,
    lookups: Lookups = NO_LOOKUPS,
    delimiter: str | None = None,
) -> None:
    """Run extract, transform and load, failing fast on errors. Each stage reads the previous stage's output files."""
    run_date = run_date or date.today()
    extract(house, catalog_csv, lookups, delimiter)
    transform(house, lookup_path, run_date)
    load(house, run_date)


def resume(
    house: Lakehouse, lookup_path: str | None = None, run_date: date | None = None
) -> list[str]:
    """Resume an interrupted run from the stored layers, without the CSV, and return the names of the stages that ran.

    A stage is skipped, leaving its files unchanged, only if it finished and all its tables are still complete.
    """
    executed_stages = []
    if not (
        house.is_done("transform")
        and house.tracks.exists()
        and house.tracks_matched.exists()
    ):
        if not house.is_done("extract"):
            raise MissingTableError(
                f"No extract has finished in {house.root}; start a full run with the CSV."
            )
        transform(house, lookup_path, run_date)
        executed_stages.append("transform")
    if not (
        house.is_done("load") and all(table.exists() for table in house.gold.values())
    ):
        load(house, run_date)
        executed_stages.append("load")
    return executed_stages


def summarize_layers(house: Lakehouse) -> DataFrame:
    """Count the rows and distinct keys in bronze, both silver tables and the six gold tables."""
    layers = {
        "bronze": house.bronze,
        "tracks": house.tracks,
        "tracks_matched": house.tracks_matched,
    }
    datasets = {name: (table.read(), "track_id") for name, table in layers.items()}
    return count_rows_and_keys(
        datasets
        | {name: (table.read(), table.key[0]) for name, table in house.gold.items()}
    )
