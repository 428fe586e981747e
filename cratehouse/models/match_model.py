"""Record linkage model, trained on reviewed pairs, that matches second-catalogue entries to tracks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from cratehouse.functions.names import tokenize_key, name_key
from cratehouse.functions.numbers import is_finite
from cratehouse.models.holdout import is_training_row
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import materialize, materialize_with_metrics
from cratehouse.schemas import UNIT_FEATURES

# Numeric columns in both catalogues, mapped to the typical difference between two measurements of one recording.
GAP_SCALES = {
    "duration_ms": 1000,
    "year": 1,
    **dict.fromkeys(UNIT_FEATURES, 0.02),
    "loudness": 0.5,
    "tempo": 1,
}
MAX_SCALED_GAP = 100


def predict_matches(
    reviews: DataFrame, entries: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return the match ``probability`` and ``predicted`` label for each held-out or unlabeled review of a known pair.

    Fits a logistic regression on artist and title similarity and on numeric differences. Regularization limits the
    effect of mislabeled reviews. Ids and recording codes are not used as features.
    """
    features = concat(
        _text_similarity_features("artist"),
        _text_similarity_features("title"),
        _difference_features(),
    )
    pairs_df = _join_reviewed_pairs(reviews, entries, tracks)
    label = when(
        is_training_row("same_recording"), col("same_recording").cast("double")
    ).alias("label")
    features_df, metrics = materialize_with_metrics(
        pairs_df.select(
            "review_id", "same_recording", label, features.alias("evidence")
        ),
        avg("label").alias("rate"),
    )
    probability = _fit_match_model(
        features_df.filter(isnotnull("label")), metrics["rate"]
    ).alias("probability")
    scored_df = features_df.filter(isnull("label")).select(
        "review_id", "same_recording", probability
    )
    return scored_df.withColumn("predicted", col("probability") >= 0.5)


def _fit_match_model(train_df: DataFrame, base_rate: float | None) -> Column:
    """Fit the model and return the match probability as an expression over the ``evidence`` column.

    Falls back to the base rate if only one class is present, or to 0.5 if there is no training data.
    """
    if base_rate in (None, 0.0, 1.0):
        return lit(0.5 if base_rate is None else base_rate)
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    model = estimator.fit(
        train_df.select("label", array_to_vector("evidence").alias("features"))
    )
    terms = (
        col("evidence")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def match_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy, precision and recall on the held-out labels."""
    actual = col("same_recording")
    predicted = col("predicted")
    return predictions.filter(actual.isNotNull()).agg(
        count("*").alias("n_held_out"),
        try_divide(count_if(actual == predicted), count("*")).alias("accuracy"),
        try_divide(count_if(actual & predicted), count_if(predicted)).alias(
            "precision"
        ),
        try_divide(count_if(actual & predicted), count_if(actual)).alias("recall"),
    )


def _join_reviewed_pairs(
    reviews: DataFrame, entries: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Join each review to its ``entry`` and ``track``, as structs with the same fields."""

    def build_record_struct(artist: Column, title: Column) -> Column:
        return struct(
            name_key(artist).alias("artist"),
            name_key(title).alias("title"),
            *GAP_SCALES,
        )

    entry_lookup_df = entries.select(
        "entry_id", build_record_struct(get("artists", 0), col("title")).alias("entry")
    )
    track_lookup_df = tracks.select(
        "track_id",
        build_record_struct(col("artist_name"), col("track_name")).alias("track"),
    )
    with_entry_df = lookup_join(
        reviews, entry_lookup_df, ["entry_id"], spread_by=["review_id"], how="inner"
    )
    return lookup_join(
        materialize(with_entry_df),
        track_lookup_df,
        ["track_id"],
        spread_by=["review_id"],
        how="inner",
    )


def _text_similarity_features(field: str) -> Column:
    entry_text = col(f"entry.{field}")
    track_text = col(f"track.{field}")
    edit_similarity = 1 - levenshtein(entry_text, track_text) / greatest(
        length(entry_text), length(track_text)
    )
    entry_tokens = tokenize_key(entry_text)
    track_tokens = tokenize_key(track_text)
    token_overlap = size(array_intersect(entry_tokens, track_tokens)) / least(
        size(entry_tokens), size(track_tokens)
    )
    return _with_presence_indicator(
        (entry_text != "") & (track_text != ""), edit_similarity, token_overlap
    )


def _difference_features() -> Column:
    def encode_gap(gap: Column) -> Column:
        return _with_presence_indicator(
            is_finite(gap), log1p(least(gap, lit(MAX_SCALED_GAP))) - 1
        )

    entry, track = col("entry"), col("track")
    gaps = [
        F.abs(entry[name] / scale - track[name] / scale)
        for name, scale in GAP_SCALES.items()
    ]
    return flatten(transform(array(*gaps), encode_gap))


def _with_presence_indicator(is_present: Column, *values: Column) -> Column:
    """Return the values followed by 1, or all zeros if missing, so the model can learn a weight for missing data."""
    return when(is_present, array(*values, lit(1.0))).otherwise(
        array_repeat(lit(0.0), len(values) + 1)
    )
