"""Find records that are mostly contained in a probe, or that contain most of it.

This uses prefix filtering (Chaudhuri et al., 2006). A text's words are sorted by ascending frequency, and its signature
is the shortest prefix too long to drop, so any text containing most of it must include a signature word. Rare
signatures are looked up in an inverted index. For a text with only common words, such as a track with a compilation
credit, its word bitmask is instead compared with every bitmask in the tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cratehouse.matching.masks import BLOCK_PAIRS, Pairs, batch_pairs, scan_pairs
from cratehouse.matching.scoring import EPSILON, droppable_length
from cratehouse.matching.tiles import find_best_per_tile
from cratehouse.matching.words import (
    TokenizedTexts,
    containment_scores,
    expand_ranges,
    split_words,
)
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

RECORDS_PER_SALT = 250_000


def find_containment_matches(
    probes_df: DataFrame,
    index_df: DataFrame,
    max_gap: int,
    min_score: float,
    rare_up_to: int,
) -> DataFrame:
    """Return the record with the highest containment score per probe and tile, if it reaches ``min_score``."""
    search = partial(contained_texts, min_score=min_score, rare_up_to=rare_up_to)
    return find_best_per_tile(probes_df, index_df, search, max_gap, RECORDS_PER_SALT)


def contained_texts(
    texts: pa.Array, others: pa.Array, min_score: float, rare_up_to: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row indices and scores for all pairs whose containment reaches ``min_score`` in either direction."""
    words, other_words = split_words(texts, others)
    yield from _search_contained_pairs(words, other_words, min_score, rare_up_to)
    for other_rows, rows, scores in _search_contained_pairs(
        other_words, words, min_score, rare_up_to
    ):
        yield rows, other_rows, scores


def _search_contained_pairs(
    inner: TokenizedTexts, outer: TokenizedTexts, min_score: float, rare_up_to: int
) -> Iterator[tuple[np.ndarray, ...]]:
    max_missing_chars = droppable_length(inner.lengths, min_score) + EPSILON
    frequencies = np.bincount(outer.code, minlength=len(outer.vocabulary))
    signature_positions = _signature_positions(inner, frequencies, max_missing_chars)
    is_rare = (
        np.bincount(
            inner.owner[signature_positions],
            frequencies[inner.code[signature_positions]],
            len(max_missing_chars),
        )
        <= rare_up_to
    )
    signature_positions = signature_positions[is_rare[inner.owner[signature_positions]]]

    inner_masks = _word_masks(inner)
    required_masks = _word_masks(inner, max_missing_chars[inner.owner])
    absent_masks = ~_word_masks(outer)
    max_missing_words = np.clip(
        max_missing_chars // np.minimum.reduceat(inner.weight, inner.starts), 0, 64
    ).astype(np.uint8)

    def is_candidate(
        inner_rows: np.ndarray, outer_rows: np.ndarray | slice
    ) -> np.ndarray:
        missing_bits = inner_masks[inner_rows] & absent_masks[outer_rows]
        return (missing_bits & required_masks[inner_rows] == 0) & (
            np.bitwise_count(missing_bits) <= max_missing_words[inner_rows]
        )

    def probe_inverted_index() -> Iterator[Pairs]:
        postings = outer.owner[np.argsort(outer.code)]
        starts = np.cumsum(frequencies) - frequencies
        block_ids = (
            np.cumsum(frequencies[inner.code[signature_positions]]) // BLOCK_PAIRS
        )
        for positions in np.split(
            signature_positions, 1 + np.flatnonzero(np.diff(block_ids))
        ):
            range_ids, posting_offsets = expand_ranges(
                starts[inner.code[positions]], frequencies[inner.code[positions]]
            )
            inner_rows = inner.owner[positions][range_ids]
            outer_rows = postings[posting_offsets]
            within_bounds = is_candidate(inner_rows, outer_rows)
            yield inner_rows[within_bounds], outer_rows[within_bounds]

    for inner_rows, outer_rows in batch_pairs(
        chain(
            probe_inverted_index(),
            scan_pairs(
                np.flatnonzero(~is_rare), range(len(absent_masks)), is_candidate
            ),
        )
    ):
        scores = containment_scores(inner, inner_rows, outer, outer_rows)
        yield inner_rows[scores >= min_score], outer_rows[scores >= min_score], scores[
            scores >= min_score
        ]


def _signature_positions(
    words: TokenizedTexts, frequencies: np.ndarray, max_missing_chars: np.ndarray
) -> np.ndarray:
    """Return the positions of words for which all rarer words in the same text total at most ``max_missing_chars``."""
    frequency_order = np.argsort(words.owner << 32 | frequencies[words.code])
    preceding_weight = (
        np.cumsum(words.weight[frequency_order]) - words.weight[frequency_order]
    )
    return frequency_order[
        preceding_weight - preceding_weight[words.starts][words.owner]
        <= max_missing_chars[words.owner]
    ]


def _word_masks(
    words: TokenizedTexts, weight_threshold: np.ndarray | int = 0
) -> np.ndarray:
    bits = (words.weight > weight_threshold).astype(np.uint64) << (
        words.code & 63
    ).astype(np.uint64)
    return np.bitwise_or.reduceat(bits, words.starts)
