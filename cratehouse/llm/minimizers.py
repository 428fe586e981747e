"""Content-defined anchors (minimizers): identical token windows select the same anchor regardless of position."""

from typing import NamedTuple

import numpy as np

from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# Small enough for the working arrays to fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 15
# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """Each passage's text index, start and length, plus the hash and offset of the anchor shared by its windows."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    anchor_offset: np.ndarray


def split_passages(
    tokens: np.ndarray, offsets: np.ndarray, window_size: int, gram_length: int
) -> Passages:
    """Split the texts delimited by ``offsets`` into overlapping passages, so that each window is in exactly one.

    A window's anchor is its n-gram of ``gram_length`` tokens with the smallest hash, taking the leftmost on ties. A
    passage is a maximal run of consecutive windows with the same anchor.
    """
    n_windows = len(tokens) - window_size + 1
    first_windows, anchor_positions, anchor_hashes = (
        [np.empty(0, np.int64)] for _ in range(3)
    )
    prev_anchor_position = -1
    for chunk_start in range(0, n_windows, WINDOWS_PER_STEP):
        ngram_hashes = _hash_ngrams(
            tokens[chunk_start : chunk_start + WINDOWS_PER_STEP + window_size - 1],
            gram_length,
        )
        min_positions = _sliding_argmin(ngram_hashes, window_size - gram_length + 1)
        changes = np.flatnonzero(
            np.diff(min_positions, prepend=prev_anchor_position - chunk_start) != 0
        )
        first_windows.append(changes + chunk_start)
        anchor_positions.append(min_positions[changes] + chunk_start)
        anchor_hashes.append(ngram_hashes[min_positions[changes]].view(np.int64))
        prev_anchor_position = min_positions[-1] + chunk_start

    first_window, anchor_position, anchor_hash = map(
        np.concatenate, (first_windows, anchor_positions, anchor_hashes)
    )
    text_index = np.searchsorted(offsets, anchor_position, "right") - 1
    start = np.maximum(first_window, offsets[text_index])
    end = np.minimum(
        np.append(first_window, n_windows)[1:] + window_size - 1,
        offsets[text_index + 1],
    )
    passages = Passages(
        text_index,
        start - offsets[text_index],
        end - start,
        anchor_hash,
        anchor_position - start,
    )
    return Passages(*(column[passages.length >= window_size] for column in passages))


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width``, at most doubling it at each step."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _hash_ngrams(tokens: np.ndarray, gram_length: int) -> np.ndarray:
    hashes = tokens * HASH_MULTIPLIER
    for shift in doubling_steps(gram_length):
        combined = hashes[:-shift] >> np.uint64(29)
        combined ^= hashes[:-shift]
        combined *= HASH_MULTIPLIER
        combined += hashes[shift:]
        combined *= HASH_MULTIPLIER
        hashes = combined
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Find each window's argmin by replacing each value's low 32 bits with its position and taking the minimum."""
    position_mask = np.uint64(0xFFFFFFFF)
    packed = values & ~position_mask | np.arange(len(values), dtype=np.uint64)
    for shift in doubling_steps(width):
        packed = np.minimum(packed[:-shift], packed[shift:])
    return (packed & position_mask).view(np.int64)
