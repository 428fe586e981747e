"""Jobs that train a model, store its predictions and report its holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row

from cratehouse.models import genre_model, match_model, popularity_model
from cratehouse.plans.lakehouse import Lakehouse
from cratehouse.plans.reports import write_report
from cratehouse.runtime import collect_bounded
from cratehouse.sources.tables import Table

log = logging.getLogger(__name__)


def score_popularity(
    house: Lakehouse, tracks: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Store and return popularity predictions; report the holdout RMSE of the model and the baseline."""
    predictions = _store_predictions(
        house, "popularity", popularity_model.predict_popularity(tracks)
    )
    _write_model_report(
        house,
        "popularity_model",
        run_date,
        popularity_model.compute_holdout_rmse(predictions).first(),
    )
    return predictions


def score_genres(
    house: Lakehouse, tracks: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Store and return genre predictions; report the holdout accuracy, overall and per genre."""
    predictions = _store_predictions(
        house, "genres", genre_model.predict_genres(tracks)
    )
    rows = collect_bounded(
        genre_model.genre_accuracy(predictions), genre_model.MAX_GENRES, "genres"
    )
    scores = {
        row.genre: Row(n_held_out=row.n_held_out, accuracy=row.accuracy) for row in rows
    }
    overall = scores.pop(None, Row(n_held_out=0, accuracy=None))
    lines = [
        f"{genre}: {accuracy} over {n} tracks"
        for genre, (n, accuracy) in sorted(scores.items())
    ]
    _write_model_report(
        house, "genre_model", run_date, overall, {"Accuracy per genre": lines}
    )
    return predictions


def score_reviews(
    house: Lakehouse,
    reviews: DataFrame,
    entries: DataFrame,
    tracks: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Store and return match predictions; report the holdout accuracy, precision and recall."""
    predictions = _store_predictions(
        house, "matches", match_model.predict_matches(reviews, entries, tracks)
    )
    _write_model_report(
        house, "match_model", run_date, match_model.match_quality(predictions).first()
    )
    return predictions


def _store_predictions(
    house: Lakehouse, name: str, predictions: DataFrame
) -> DataFrame:
    table = Table(house.spark, house.path(f"predictions/{name}"), predictions.schema)
    table.replace(predictions)
    return table.read()


def _write_model_report(
    house: Lakehouse,
    name: str,
    run_date: date | None,
    metrics: Row,
    sections: dict | None = None,
) -> None:
    log.info("Held-out results of the %s: %s", name.replace("_", " "), metrics.asDict())
    write_report(house, name, run_date, metrics, sections or {})
