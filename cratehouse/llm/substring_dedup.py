"""Word-level substring deduplication against earlier documents, using a compressed FM-index per shard.

Shards are content-defined (see :mod:`cratehouse.llm.passages`), so each passage is queried against a single index
rather than all of them. Backward search computes the passage's matching statistics against documents with smaller IDs,
and intervals that meet the length threshold are reported.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratehouse.llm.arrays import iter_blocks, lengths_to_offsets
from cratehouse.llm.fm_index import SEPARATOR, FMIndex
from cratehouse.llm.passages import MAX_PASSAGES_PER_ANCHOR, WORDS, RepeatSearch
from cratehouse.llm.scratch import compute_num_partitions
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

SHARD_BYTES = 6 << 20


def remove_seen_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shard_bytes: int = SHARD_BYTES,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based,
    end-exclusive word offsets), and the remaining ``text`` with its original spacing. Words are compared exactly,
    ignoring the whitespace between them, and matches are computed on the original input. ``shard_bytes`` and
    ``max_passages_per_anchor`` affect only performance.

    Null text is treated as empty. Duplicates within a document or between rows with the same ID are kept. Null IDs
    sort last. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def search(passages: DataFrame, n_bytes: int) -> DataFrame:
        n_tasks = compute_num_partitions(passages.sparkSession, n_bytes, SHARD_BYTES)
        sorted_passages = passages.repartition(n_tasks, "anchor").sortWithinPartitions(
            "anchor"
        )
        schema = "anchor long, digest long, start long, end long, spared_doc long"
        return sorted_passages.mapInArrow(
            partial(_search_shards, min_words, shard_bytes), schema
        )

    deduplicated = RepeatSearch(
        WORDS, min_words, search, max_passages_per_anchor
    ).remove_from(docs)
    text = col("kept").cast("string").alias("text")
    return deduplicated.select(
        "doc_id", col("n_units").alias("n_words"), "n_removed", "spans", text
    )


def _search_shards(
    min_words: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by anchor into shards at anchor boundaries, and search each shard."""
    buffer = []
    for block in iter_blocks(batches, "content", max(shard_bytes // 4, 1)):
        if sum(batch["content"].nbytes for batch in buffer) > shard_bytes:
            split_index = int(
                np.searchsorted(
                    block["anchor"], buffer[-1]["anchor"][-1].as_py(), "right"
                )
            )
            if split_index < len(block):
                yield _search_shard(
                    pa.concat_batches([*buffer, block[:split_index]]), min_words
                )
                buffer, block = [], block[split_index:]
        buffer.append(block)
    if buffer:
        yield _search_shard(pa.concat_batches(buffer), min_words)


def _search_shard(shard: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = pc.split_pattern(shard["content"], b" ")
    lengths = words.value_lengths().to_numpy()
    symbols = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1,
        lengths_to_offsets(lengths),
        SEPARATOR,
    )
    first_doc_ids = shard["first_doc"].to_numpy()
    doc_ranks = np.unique(first_doc_ids, return_inverse=True)[1].astype(np.int32)
    index = FMIndex(symbols, np.append(np.int32(0), np.repeat(doc_ranks, lengths + 1)))

    # Query each passage once for its first document, and once more for all later documents that contain it.
    queries = np.append(
        np.arange(len(shard)), np.flatnonzero(shard["copies"].to_numpy() > 1)
    )
    is_copy = np.arange(len(queries)) >= len(shard)
    offsets = lengths_to_offsets(lengths + 1)[queries] + 1
    start, end = _find_long_matches(
        index,
        symbols,
        offsets,
        lengths[queries],
        doc_ranks[queries] + is_copy,
        min_words,
    )

    keys = shard.select(["anchor", "digest"]).take(queries)
    columns = [
        *keys.columns,
        start,
        end,
        pa.array(first_doc_ids[queries], mask=~is_copy),
    ]
    return pa.record_batch(
        columns, ["anchor", "digest", "start", "end", "spared_doc"]
    ).filter(start < end)


def _find_long_matches(
    index: FMIndex,
    symbols: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    doc_limits: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span of each queried passage that is covered by matches of at least ``min_words`` words.

    All such matches contain the passage's anchor, so they form a single span. The start of the longest match is
    non-decreasing in its end position, so the matching statistics at two end positions often determine the result for
    all positions between them. Only unresolved intervals are probed.
    """
    span_starts = lengths.astype(np.int64)
    span_ends = np.zeros(len(lengths), np.int64)

    def probe(query_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = ends - index.matching_statistics(
            symbols, offsets[query_ids] + ends, doc_limits[query_ids]
        )
        is_long = ends - starts >= min_words
        np.minimum.at(span_starts, query_ids[is_long], starts[is_long])
        np.maximum.at(span_ends, query_ids[is_long], ends[is_long])
        return np.stack([starts, ends])

    # Each interval is bounded by a left and a right match, stored as a row of starts and a row of ends.
    query_ids = np.arange(len(lengths))
    left, right = np.repeat([[0], [min_words - 1]], len(query_ids), axis=1), probe(
        query_ids, span_starts.copy()
    )
    while True:
        left_is_long, right_is_long = (
            match[1] - match[0] >= min_words for match in (left, right)
        )
        ends = np.where(left_is_long, (left[1] + right[1]) // 2, left[0] + min_words)
        is_unresolved = (
            (left[0] < right[0])
            & ~(left_is_long & right_is_long)
            & (left[1] < ends)
            & (ends < right[1])
        )
        if not is_unresolved.any():
            return span_starts, span_ends
        middle = probe(query_ids[is_unresolved], ends[is_unresolved])
        query_ids = np.tile(query_ids[is_unresolved], 2)
        left, right = np.hstack([left[:, is_unresolved], middle]), np.hstack(
            [middle, right[:, is_unresolved]]
        )
