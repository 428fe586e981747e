"""The command line: one subcommand per job, each working on the lakehouse under ``--root``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cratehouse.analytics import dashboard
from cratehouse.plans import increments, serving, training
from cratehouse.plans.crawl import Crawl
from cratehouse.plans.extract import Lookups, extract
from cratehouse.plans.full_run import resume, run_all
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.load import load
from cratehouse.plans.transform import read_origins, transform
from cratehouse.runtime import build_session
from cratehouse.schemas import FEATURES
from cratehouse.sources import files
from cratehouse.sources.catalog_csv import export_sample, read_catalog
from cratehouse.sources.inputs import read_input, read_optional_input, read_input_stream
from cratehouse.streaming.deliveries import ingest_deliveries, watch_delivery_quality
from cratehouse.streaming.feature_pairs import pair_feature_responses
from cratehouse.streaming.polls import follow_genre_popularity
from cratehouse.streaming.tracks import maintain_matched_tracks, maintain_yearly_trend

log = logging.getLogger(__name__)

DASHBOARD_QUERIES = [
    name
    for name, _ in inspect.getmembers(dashboard.Dashboard, inspect.isfunction)
    if name[0] != "_"
]

# Each streaming job and each model, with the input tables that it takes.
STREAM_JOBS = {
    "bronze": (ingest_deliveries, ["csv_deliveries"]),
    "delivery-quality": (watch_delivery_quality, ["csv_deliveries"]),
    "tracks": (maintain_matched_tracks, ["raw_tracks"]),
    "yearly-trend": (maintain_yearly_trend, ["raw_tracks"]),
    "genre-popularity": (follow_genre_popularity, ["popularity_polls"]),
    "feature-pairs": (
        pair_feature_responses,
        ["track_resolutions", "feature_responses"],
    ),
}
MODELS = {
    "popularity": (training.score_popularity, []),
    "genre": (training.score_genres, []),
    "match": (training.score_reviews, ["match_reviews", "second_catalog"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result if it has one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cratehouse").setLevel(logging.INFO)
    try:
        result = args.command(
            Lakehouse(build_session(args.master), args.root, args.track_buckets), args
        )
    except (OSError, ValueError, argparse.ArgumentError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0


def _extract(house: Lakehouse, args: Namespace) -> None:
    """Land the catalogue CSV as bronze and run the chosen lookups."""
    log.info(
        "Extracted: %s",
        extract(house, args.csv, _build_lookups(house, args), args.delimiter),
    )


def _transform(house: Lakehouse, args: Namespace) -> DataFrame:
    """Clean bronze into silver, attach origins and check the result."""
    return transform(house, args.lookup, args.run_date)


def _load(house: Lakehouse, args: Namespace) -> DataFrame:
    """Replace the star schema from silver and validate it."""
    return load(house, args.run_date)


def _all(house: Lakehouse, args: Namespace) -> None:
    """Extract, transform and load."""
    run_all(
        house,
        args.csv,
        args.lookup,
        args.run_date,
        _build_lookups(house, args),
        args.delimiter,
    )


def _resume(house: Lakehouse, args: Namespace) -> None:
    """Finish a stopped run from the stored layers."""
    log.info(
        "Stages run: %s", ", ".join(resume(house, args.lookup, args.run_date)) or "none"
    )


def _sample(house: Lakehouse, args: Namespace) -> None:
    """Copy the first records of the CSV to samples/catalog, for trial runs."""
    export_sample(
        read_catalog(house.spark, args.csv, args.delimiter),
        house.path("samples/catalog"),
        args.rows,
    )


def _backfill(house: Lakehouse, args: Namespace) -> None:
    """Replace one decade of bronze from a corrected CSV."""
    increments.backfill_decade(
        house, args.decade, read_catalog(house.spark, args.csv, args.delimiter)
    )


def _deliver(house: Lakehouse, args: Namespace) -> None:
    """Carry csv_deliveries, and any artist_searches, through bronze, silver and the warehouse."""
    deliveries = read_input(house.spark, args.inputs, "csv_deliveries")
    searches = read_optional_input(house.spark, args.inputs, "artist_searches")
    increments.refresh_all(house, deliveries, searches, args.lookup, args.run_date)


def _consolidate(house: Lakehouse, args: Namespace) -> None:
    """Merge the silver tracks and the outside sources into one record per track."""
    serving.store_consolidated_tracks(
        house, house.tracks.read(), args.inputs, args.run_date, args.without
    )


def _refresh(house: Lakehouse, args: Namespace) -> None:
    """Update the popularity fact from popularity_polls."""
    increments.refresh_popularity(
        house, read_input(house.spark, args.inputs, "popularity_polls")
    )


def _stream(house: Lakehouse, args: Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or for good with an interval."""
    job, streamed = STREAM_JOBS[args.job]
    tables = [read_input_stream(house.spark, args.inputs, name) for name in streamed]
    if job is maintain_matched_tracks:
        tables.append(read_origins(house, args.lookup))
    elif job is follow_genre_popularity:
        tables.append(house.tracks.read())
    return job(house, *tables, interval=args.interval).finish()


def _train(house: Lakehouse, args: Namespace) -> None:
    """Train a model on the silver tracks, store its predictions and report its held-out results."""
    job, inputs = MODELS[args.model]
    if inputs and not args.inputs:
        raise argparse.ArgumentError(
            None, f"The {args.model} model needs --inputs with {' and '.join(inputs)}."
        )
    job(
        house,
        *[read_input(house.spark, args.inputs, name) for name in inputs],
        house.tracks.read(),
        args.run_date,
    )


def _sql(house: Lakehouse, args: Namespace) -> DataFrame:
    """Answer a read-only SQL query over the gold tables."""
    return serving.run_sql(house, args.query)


def _dashboard(house: Lakehouse, args: Namespace) -> DataFrame:
    """Answer one of the dashboard's questions from the gold tables."""
    options = {
        name: vars(args)[name]
        for name in ("feature", "features", "k")
        if vars(args)[name] is not None
    }
    if unknown := set(options) - set(
        inspect.signature(getattr(dashboard, args.question)).parameters
    ):
        raise argparse.ArgumentError(
            None, f"{args.question} doesn't take --{min(unknown)}."
        )
    return getattr(dashboard.Dashboard(house.star()), args.question)(**options)


def _build_lookups(house: Lakehouse, args: Namespace) -> Lookups:
    crawl = (
        Crawl.from_json(files.read_text(house.spark, args.services))
        if args.services
        else None
    )
    return Lookups(args.artist_origins, args.live_features, args.request_logs, crawl)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cratehouse", description="A music catalogue warehouse on PySpark."
    )
    parser.add_argument("--root", required=True, help="the lakehouse's folder")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--track-buckets",
        type=int,
        metavar="N",
        help="write the tables of tracks in N buckets",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    csv, lookups, lookup, dated, inputs = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    csv.add_argument("csv", help="the catalogue: a CSV file, folder or glob")
    csv.add_argument(
        "--delimiter", help="one character (default: told from each file's header)"
    )
    lookups.add_argument(
        "--artist-origins", action="store_true", help="run the artist lookup"
    )
    lookups.add_argument(
        "--live-features", action="store_true", help="run the feature lookup"
    )
    lookups.add_argument(
        "--request-logs",
        help="the folder of the landed request logs (default: raw/requests)",
    )
    lookups.add_argument(
        "--services",
        help="a JSON file with the endpoints; without it no service is called",
    )
    lookup.add_argument(
        "--lookup", help="the artist lookup as JSON Lines (default: raw/artist_origins)"
    )
    dated.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD (default: today)"
    )
    inputs.add_argument("inputs", help="the folder of the input tables")

    add(_extract, csv, lookups)
    add(_transform, lookup, dated)
    add(_load, dated)
    add(_all, csv, lookups, lookup, dated)
    add(_resume, lookup, dated)
    add(_sample, csv).add_argument("--rows", type=int, default=1000)
    add(_backfill, csv).add_argument("--decade", type=int, required=True)
    add(_deliver, inputs, lookup, dated)
    add(_refresh, inputs)
    add(_consolidate, inputs, dated).add_argument(
        "--without", choices=serving.EXTERNAL_SOURCES, nargs="+", default=()
    )
    stream = add(_stream, inputs, lookup)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--interval", help='how often to look for new files, such as "1 minute"'
    )
    train = add(_train, dated)
    train.add_argument("model", choices=MODELS)
    train.add_argument("--inputs", help="the folder of the input tables")
    add(_sql).add_argument("query")
    question = add(_dashboard)
    question.add_argument("question", choices=DASHBOARD_QUERIES)
    question.add_argument("--feature", choices=FEATURES)
    question.add_argument("--features", choices=FEATURES, nargs="+")
    question.add_argument("--k", type=int, help="how many countries or genres to keep")
    return parser
