"""Text bitmasks that let a task prune most non-matching pairs without comparing their words."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from cratehouse.matching.scoring import code_points
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# Masks are compared in blocks that fit in the CPU cache, and pairs are emitted in batches.
BLOCK_MASKS = 2**12
BLOCK_PAIRS = 2**16
BATCH_PAIRS = 2**15
GRAM_BITS = 256

Pairs = tuple[np.ndarray, np.ndarray]


def build_character_masks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each non-empty text's character counts in 64 bits and its set of bigrams in ``GRAM_BITS`` bits.

    The counts use 32 counters modulo 4. They are Gray-coded, so inserting or deleting a character flips exactly one bit.
    """
    char_masks = np.zeros(len(texts), np.uint64)
    bigram_masks = np.zeros((len(texts), GRAM_BITS // 64), np.uint64)

    def hash_bigram(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (
            (first * 131 + second).astype(np.uint32) * np.uint32(2654435761) >> 24
        ) % GRAM_BITS

    for start in range(0, len(texts), BLOCK_MASKS):
        block = slice(start, start + BLOCK_MASKS)
        codes, starts, lengths = code_points(texts[block])
        rows = np.arange(len(lengths))
        char_rows = np.repeat(rows, lengths)
        previous_codes = np.roll(codes, 1)
        previous_codes[starts] = ord(" ")
        counts = (
            np.bincount(char_rows * 32 + (codes & 31), minlength=32 * len(rows))
            .astype(np.uint8)
            .reshape(-1, 32)
        )
        char_masks[block] = np.packbits(
            np.hstack([(counts ^ counts >> 1) & 1, counts & 2])
        ).view(np.uint64)
        has_bigram = np.zeros((len(rows), GRAM_BITS), bool)
        has_bigram[char_rows, hash_bigram(previous_codes, codes)] = has_bigram[
            rows, hash_bigram(codes[starts + lengths - 1], ord(" "))
        ] = True
        bigram_masks[block] = np.packbits(has_bigram, axis=1).view(np.uint64)
    return char_masks, bigram_masks


def scan_pairs(
    rows: np.ndarray,
    other_rows: range,
    predicate: Callable[[np.ndarray, slice], np.ndarray],
) -> Iterator[Pairs]:
    """Yield the pairs that satisfy ``predicate``, which takes a column vector of ``rows`` and a slice of ``other_rows``."""
    for other_start in other_rows[::BLOCK_MASKS]:
        width = min(BLOCK_MASKS, other_rows.stop - other_start)
        for row_start in range(0, len(rows), height := BLOCK_PAIRS // width):
            hits = predicate(
                rows[row_start : row_start + height, None],
                slice(other_start, other_start + width),
            )
            if len(columns := np.flatnonzero(hits.any(axis=0))):
                row, column = np.nonzero(hits[:, columns])
                yield rows[row_start + row], other_start + columns[column]


def batch_pairs(pairs: Iterable[Pairs]) -> Iterator[Pairs]:
    """Regroup pairs into batches of ``BATCH_PAIRS``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for rows, other_rows in pairs:
        buffer.append((rows, other_rows))
        n_buffered += len(rows)
        if n_buffered >= BATCH_PAIRS:
            *full_batches, remainder = np.split(
                np.hstack(buffer),
                range(BATCH_PAIRS, n_buffered + 1, BATCH_PAIRS),
                axis=1,
            )
            yield from map(tuple, full_batches)
            buffer = [remainder]
            n_buffered = remainder.shape[1]
    if n_buffered:
        yield tuple(np.hstack(buffer))
