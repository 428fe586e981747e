"""Vectorized tokenization of a tile's texts, and scoring of the candidate pairs that pass the mask filters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratehouse.matching.scoring import subsequence_lengths
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, stored as flat arrays.

    Per word: ``owner`` (text index), ``code`` (vocabulary index) and ``weight`` (length plus one space).
    Per text: ``starts`` (offset of its first word), ``sizes`` (word count) and ``lengths`` (character count).
    """

    vocabulary: pa.Array
    owner: np.ndarray
    code: np.ndarray
    weight: np.ndarray
    sorted_keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray


def split_words(
    left_texts: pa.Array, right_texts: pa.Array
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Tokenize both arrays of texts using a shared vocabulary."""
    word_lists = [pc.split_pattern(side, " ") for side in (left_texts, right_texts)]
    encoded = pa.concat_arrays(
        [side.flatten() for side in word_lists]
    ).dictionary_encode()
    vocab_weights = pc.utf8_length(encoded.dictionary).to_numpy() + 1

    def build_tokenized(side: pa.ListArray, codes: np.ndarray) -> TokenizedTexts:
        offsets = side.offsets.to_numpy()
        text_idx = pc.list_parent_indices(side).to_numpy()
        weights = vocab_weights[codes]
        keys = np.sort(text_idx << 32 | codes)
        lengths = np.add.reduceat(weights, offsets[:-1]) - 1
        return TokenizedTexts(
            encoded.dictionary,
            text_idx,
            codes,
            weights,
            keys,
            offsets[:-1],
            np.diff(offsets),
            lengths,
        )

    return tuple(
        map(
            build_tokenized,
            word_lists,
            np.split(encoded.indices.to_numpy(), [len(word_lists[0].flatten())]),
        )
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, size) ranges, returning the range index and position of every element."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(sizes) + sizes)[range_idx],
    )


def containment_scores(
    inner: TokenizedTexts,
    inner_rows: np.ndarray,
    outer: TokenizedTexts,
    outer_rows: np.ndarray,
) -> np.ndarray:
    """Score the similarity of each pair's shared words to its inner text, from 0 to 100."""
    pair_idx, word_idx = _find_unmatched_words(inner, inner_rows, outer, outer_rows)
    shared_lengths = np.maximum(
        inner.lengths[inner_rows]
        - np.bincount(pair_idx, inner.weight[word_idx], len(inner_rows)),
        0,
    )
    return 200.0 * shared_lengths / (shared_lengths + inner.lengths[inner_rows])


def similarity_scores(
    left: TokenizedTexts,
    left_rows: np.ndarray,
    right: TokenizedTexts,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Score the similarity of each pair's full texts from 0 to 100, with the shared words moved to the front."""

    def concat_unmatched_words(source: TokenizedTexts, *pair_args) -> pa.Array:
        pair_idx, word_idx = _find_unmatched_words(source, *pair_args)
        offsets = np.searchsorted(pair_idx, np.arange(len(left_rows) + 1))
        words = source.vocabulary.take(source.code[word_idx]).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")

    left_diff = concat_unmatched_words(left, left_rows, right, right_rows)
    right_diff = concat_unmatched_words(right, right_rows, left, left_rows)
    left_lengths = left.lengths[left_rows]
    right_lengths = right.lengths[right_rows]
    min_diff_lengths = np.minimum(pc.utf8_length(left_diff), pc.utf8_length(right_diff))
    common_lengths = (
        np.minimum(left_lengths, right_lengths)
        - min_diff_lengths
        + subsequence_lengths(left_diff, right_diff)
    )
    return 200.0 * common_lengths / (left_lengths + right_lengths)


def _find_unmatched_words(
    left: TokenizedTexts,
    left_rows: np.ndarray,
    right: TokenizedTexts,
    right_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair index and word index of each left word that is missing from the paired right text."""
    pair_idx, word_idx = expand_ranges(left.starts[left_rows], left.sizes[left_rows])
    lookup_keys = right_rows[pair_idx] << 32 | left.code[word_idx]
    is_missing = (
        right.sorted_keys.take(
            np.searchsorted(right.sorted_keys, lookup_keys), mode="clip"
        )
        != lookup_keys
    )
    return pair_idx[is_missing], word_idx[is_missing]
