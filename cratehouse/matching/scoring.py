"""Token-set scoring, which measures the similarity of two sets of words on a scale from 0 to 100.

Let C be the sorted shared words, and A and B be C followed by each side's sorted remaining words. The score is the
maximum over the three pairs of these texts of 200 * LCS / total length, where LCS is the longest common subsequence
length. C is a prefix of A and B, so its two pairs need only lengths, and the third needs only the LCS of the suffixes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    call_function,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cratehouse.functions.evaluation import evaluate_once
from cratehouse.runtime import register_module_by_value
from cratehouse.schemas import INT, TEXT, schema

register_module_by_value(__name__)

WORD_BITS = 64
# Added to character-count bounds so that rounding errors never exclude a pair exactly at the score threshold.
EPSILON = 1e-9
PARTS_SCHEMA = schema(length=INT, rest=TEXT, other_length=INT, other_rest=TEXT)


def text_length(words: Column) -> Column:
    """Return the length of the words when joined by single spaces."""
    return F.length(array_join(words, " "))


def droppable_length(length: np.ndarray, min_score: float) -> np.ndarray:
    """Return how many of a text's characters may be missing from a match that contains all its remaining words."""
    return length * (200 - 2 * min_score) / (200 - min_score)


def max_indel_distance(total_length: np.ndarray, min_score: float) -> np.ndarray:
    """Return the maximum number of insertions and deletions between two texts that ``min_score`` allows."""
    return total_length * (100 - min_score) / 100


def score_pairs(
    pairs_df: DataFrame, left_col: str, right_col: str, min_score: float = 0
) -> DataFrame:
    """Add a ``score`` comparing two columns of sorted distinct words, and keep rows scoring at least ``min_score``.

    Only the LCS is computed in Python, and the UDF receives texts only for pairs where it could affect the result.
    """

    def get_length_and_suffix(words: str, others: str) -> list[Column]:
        return [text_length(col(words)), array_join(array_except(words, others), " ")]

    parts = struct(
        *get_length_and_suffix(left_col, right_col),
        *get_length_and_suffix(right_col, left_col)
    ).cast(PARTS_SCHEMA)
    length, suffix, other_length, other_suffix = (
        col("_parts")[name] for name in PARTS_SCHEMA.names
    )
    total_length = length + other_length
    min_length = least(length, other_length)
    # The common prefix is the shared words plus a trailing space, unless they make up all of one side.
    prefix_length = min_length - least(F.length(suffix), F.length(other_suffix))
    shared_length = when(prefix_length == min_length, min_length).otherwise(
        greatest(prefix_length - 1, lit(0))
    )
    containment_score = 200.0 * shared_length / (shared_length + min_length)

    # Levenshtein distance never exceeds indel distance, so it is a safe prefilter.
    max_distance = floor(
        total_length * (100 - greatest(containment_score, lit(min_score))) / 100
        + EPSILON
    ).cast(INT)
    is_near = call_function("levenshtein", suffix, other_suffix, max_distance) >= 0
    annotated_df = pairs_df.withColumn("_parts", evaluate_once(parts)).withColumn(
        "_is_near", evaluate_once((max_distance > 0) & is_near)
    )
    candidates_df = annotated_df.filter(
        (containment_score >= min_score) | col("_is_near")
    )

    # The UDF is marked non-deterministic only to stop Spark from re-evaluating it for the filter below.
    udf_inputs = [
        when(col("_is_near"), text).otherwise("") for text in (suffix, other_suffix)
    ]
    lcs_length = arrow_udf(subsequence_lengths, INT).asNondeterministic()(*udf_inputs)
    score = greatest(
        containment_score, 200.0 * (prefix_length + lcs_length) / total_length
    )
    return candidates_df.select(*pairs_df.columns, score.alias("score")).filter(
        col("score") >= min_score
    )


def subsequence_lengths(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Compute each pair's longest common subsequence length using the bit-parallel algorithm of Hyyrö (2004).

    The computation is vectorized across pairs and consumes one character of the other text per step. Long texts are
    processed in 64-character blocks, with each step's carry propagated to the same step of the next block.
    """
    (codes, starts, lengths), (other_codes, other_starts, other_lengths) = code_points(
        texts
    ), code_points(others)
    lcs_lengths = np.zeros(len(texts), np.int32)
    carries = np.zeros(len(other_codes), bool)
    by_other_length_desc = np.argsort(-other_lengths)
    for block_start in range(0, lengths.max(initial=0), WORD_BITS):
        pairs = by_other_length_desc[lengths[by_other_length_desc] > block_start]
        positions = block_start + np.arange(WORD_BITS)
        block_codes = np.where(
            positions < lengths[pairs, None],
            codes.take(starts[pairs, None] + positions, mode="clip"),
            -1,
        )
        unmatched_bits = np.full(len(pairs), ~np.uint64(0))
        steps = np.arange(other_lengths[pairs[0]])
        for step, n_pairs in zip(steps, np.searchsorted(-other_lengths[pairs], -steps)):
            offsets = other_starts[pairs[:n_pairs]] + step
            previous_bits = unmatched_bits[:n_pairs]
            match_bits = previous_bits & np.packbits(
                block_codes[:n_pairs] == other_codes[offsets, None], bitorder="little"
            ).view("<u8")
            total = previous_bits + match_bits + carries[offsets]
            carries[offsets] = (total < previous_bits) | (
                carries[offsets] & (total == previous_bits)
            )
            unmatched_bits[:n_pairs] = total | (previous_bits - match_bits)
        lcs_lengths[pairs] += np.bitwise_count(~unmatched_bits)
    return pa.array(lcs_lengths)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with each text's start offset and length."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )[0].as_py()
    lengths = pc.utf8_length(texts).to_numpy()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<i4"),
        np.cumsum(lengths) - lengths,
        lengths,
    )
