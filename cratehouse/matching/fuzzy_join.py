"""Fuzzy join that finds each record's best token-set match in another table without scoring all pairs.

A pair scores highly if one record is mostly contained in the other, or if their texts are nearly identical. Each case
is a band join on the measure (:mod:`cratehouse.matching.tiles`) that produces one candidate per probe and tile:

* A record contained in another shares one of its rarest words with it; see :mod:`cratehouse.matching.signatures`.
* Probes still without a perfect match are compared with the records in their tiles by length, character counts and
  bigrams; see :mod:`cratehouse.matching.grams`.

Candidates are never truncated, so every probe that has a match gets its best-scoring one, regardless of table size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, desc, isnotnull, split

from cratehouse.functions.evaluation import evaluate_once
from cratehouse.matching.grams import find_similarity_matches
from cratehouse.matching.scoring import score_pairs
from cratehouse.matching.signatures import find_containment_matches
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.runtime import run_concurrently, materialize

# Minimum token-set score for a match, and the maximum number of hits in a tile for a signature to count as rare.
MIN_SCORE = 90
MAX_RARE_FREQUENCY = 2000


def find_best_matches(
    probes: DataFrame,
    index: DataFrame,
    *,
    max_gap: int = 0,
    min_score: float = MIN_SCORE,
    rare_up_to: int = MAX_RARE_FREQUENCY
) -> DataFrame:
    """Return the ``id``, best ``match_id``, ``score`` and ``gap`` for each probe with a match in ``index``.

    Both tables must have a unique ``id``, sorted distinct ``words`` and a 32-bit ``measure``, such as a duration, that
    may differ by at most ``max_gap`` within a match. Ties on score are broken by smallest gap, then smallest id.
    ``rare_up_to`` affects performance only, not results.
    """
    probe_texts_df, index_texts_df = run_concurrently(
        probes.sparkSession,
        lambda: _materialize_texts(probes),
        lambda: _materialize_texts(index),
    )
    containment_df = materialize(
        _score_candidates(
            find_containment_matches(
                probe_texts_df, index_texts_df, max_gap, min_score, rare_up_to
            ),
            min_score,
        )
    )
    remaining_probes_df = materialize(
        probe_texts_df.join(
            containment_df.filter(col("score") == 100), "id", "left_anti"
        )
    )
    similarity_df = _score_candidates(
        find_similarity_matches(
            remaining_probes_df, index_texts_df, max_gap, min_score
        ),
        min_score,
    )
    return first_row_per_key(
        containment_df.union(similarity_df), ["id"], [desc("score"), "gap", "match_id"]
    )


def _materialize_texts(records_df: DataFrame) -> DataFrame:
    """Materialize the matchable records with their words joined into ``text``, which shuffles less data than an array."""
    texts_df = records_df.select(
        "id",
        evaluate_once(array_join("words", " ")).alias("text"),
        col("measure").cast("long"),
    )
    return materialize(texts_df.filter((col("text") != "") & isnotnull("measure")))


def _score_candidates(candidates_df: DataFrame, min_score: float) -> DataFrame:
    pairs_df = candidates_df.withColumns(
        {"words": split("text", " "), "match_words": split("match_text", " ")}
    )
    return score_pairs(pairs_df, "words", "match_words", min_score).select(
        "id", "match_id", "score", "gap"
    )
