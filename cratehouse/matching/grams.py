"""Find records whose text is nearly identical to a probe's, allowing for misspellings in any word.

The score threshold limits the number of character insertions and deletions. This bounds how much two texts can differ
in length, character counts and bigrams (the two-character substrings of each space-padded word). All three filters
are independent of word order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cratehouse.matching.masks import (
    Pairs,
    batch_pairs,
    build_character_masks,
    scan_pairs,
)
from cratehouse.matching.scoring import EPSILON, max_indel_distance
from cratehouse.matching.tiles import find_best_per_tile
from cratehouse.matching.words import similarity_scores, split_words
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

RECORDS_PER_SALT = 250_000


def find_similarity_matches(
    probes_df: DataFrame, index_df: DataFrame, max_gap: int, min_score: float
) -> DataFrame:
    """Return the record with the highest whole-text similarity per probe and tile, if it reaches ``min_score``."""
    return find_best_per_tile(
        probes_df,
        index_df,
        partial(alike_texts, min_score=min_score),
        max_gap,
        RECORDS_PER_SALT,
    )


def alike_texts(
    texts: pa.Array, others: pa.Array, min_score: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row indices and scores for all pairs whose whole-text similarity is at least ``min_score``."""
    lengths, other_lengths = (
        pc.utf8_length(side).to_numpy().astype(np.int64) for side in (texts, others)
    )
    length_order = np.argsort(other_lengths)
    others, other_lengths = others.take(length_order), other_lengths[length_order]
    (char_masks, bigram_masks), (other_char_masks, other_bigram_masks) = (
        build_character_masks(texts),
        build_character_masks(others),
    )

    def scan_by_char_counts(length: int) -> Iterator[Pairs]:
        max_distance = max_indel_distance(length + other_lengths, min_score) + EPSILON
        eligible_rows = np.flatnonzero(np.abs(length - other_lengths) <= max_distance)
        max_bit_diff = np.clip(max_distance, 0, 64).astype(np.uint8)

        def is_candidate(rows: np.ndarray, block: slice) -> np.ndarray:
            return (
                np.bitwise_count(char_masks[rows] ^ other_char_masks[block])
                <= max_bit_diff[block]
            )

        if len(eligible_rows):
            yield from scan_pairs(
                np.flatnonzero(lengths == length),
                range(eligible_rows[0], eligible_rows[-1] + 1),
                is_candidate,
            )

    def filter_by_bigrams(rows: np.ndarray, other_rows: np.ndarray) -> Pairs:
        # A deletion removes at most two of a text's bigrams, and an insertion removes at most one.
        max_distance = (
            max_indel_distance(lengths[rows] + other_lengths[other_rows], min_score)
            + EPSILON
        )
        length_diff = lengths[rows] - other_lengths[other_rows]
        bigrams = bigram_masks[rows]
        other_bigrams = other_bigram_masks[other_rows]
        max_deletions = (max_distance + length_diff) // 2
        max_insertions = (max_distance - length_diff) // 2
        within_bounds = (
            np.bitwise_count(bigrams & ~other_bigrams).sum(axis=1)
            <= 2 * max_deletions + max_insertions
        )
        within_bounds &= (
            np.bitwise_count(other_bigrams & ~bigrams).sum(axis=1)
            <= 2 * max_insertions + max_deletions
        )
        return rows[within_bounds], other_rows[within_bounds]

    words, other_words = split_words(texts, others)
    candidate_batches = batch_pairs(
        pairs for length in np.unique(lengths) for pairs in scan_by_char_counts(length)
    )
    for rows, other_rows in batch_pairs(
        filter_by_bigrams(*pairs) for pairs in candidate_batches
    ):
        scores = similarity_scores(words, rows, other_words, other_rows)
        yield rows[scores >= min_score], length_order[
            other_rows[scores >= min_score]
        ], scores[scores >= min_score]
