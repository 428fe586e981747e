"""Dated Markdown reports under a lakehouse's ``reports`` folder."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Row

from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.sources import files

log = logging.getLogger(__name__)


def write_report(
    house: Lakehouse,
    name: str,
    run_date: date | None,
    metrics: Row,
    sections: Mapping[str, Sequence[str]],
) -> None:
    """Write ``reports/<name>/<date>.md`` with a metrics table and a bulleted list for each section."""
    report_date = (run_date or date.today()).isoformat()
    lines = [
        f"# {name.replace('_', ' ').capitalize()}, {report_date}",
        "",
        "| Measure | Value |",
        "| --- | --- |",
    ]
    lines += [f"| {metric} | {value} |" for metric, value in metrics.asDict().items()]
    for heading, items in sections.items():
        lines += ["", f"## {heading}", "", *[f"- {item}" for item in items or ["None"]]]
    path = house.path(f"reports/{name}/{report_date}.md")
    files.write_text(house.spark, path, "\n".join(lines) + "\n")
    log.info("Wrote the report %s.", path)
