"""Content-defined sharding for the operators that remove repeated windows of text.

Finding repeats requires co-locating identical windows without shuffling every window. Texts are therefore split into
passages whose windows share an anchor (see :mod:`cratehouse.llm.minimizers`), and identical windows always get the
same anchor. Three steps then reduce the work without missing any repeat:

1. A passage whose anchor occurs only once in the corpus contains no repeated window and is filtered out.
2. Identical passages are deduplicated into one row with a copy count, so they don't create a hot key.
3. Passages with a hot anchor, such as a common line in many contexts, are split again with longer anchors, and
   finally with the whole window as the anchor. This bounds the number of passages per anchor.

Each operator's search function finds the repeated spans in the remaining passages; this module maps those spans back
to the original texts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from cratehouse.llm.arrays import iter_blocks, lengths_to_offsets
from cratehouse.llm.columns import null_to_empty
from cratehouse.llm.minimizers import Passages, split_passages
from cratehouse.llm.scratch import store, materialize_with_sum
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

MAX_PASSAGES_PER_ANCHOR = 1000
PASSAGES_PER_BATCH = 10_000
SPLIT_BLOCK_BYTES = 1 << 19
MAX_DOC_ID = 2**63 - 1

# A text is keyed by its scope (a document's id or a passage's anchor) and its content hash.
PASSAGE_KEY = ["scope", "digest"]
OWNER_COLUMNS = [*PASSAGE_KEY, "first_doc", "copies"]
POSITION_COLUMNS = ["start", "anchor", "anchor_offset"]
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class TokenUnit(NamedTuple):
    """The unit of window length: how to tokenise UTF-8 text, join tokens, and get their numeric ids and byte offsets."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    numbers: Callable[[Sequence], np.ndarray]
    offsets: Callable[[bytes], Sequence[int]]


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


def _word_offsets(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))


BYTES = TokenUnit(
    bytes,
    bytes,
    partial(np.frombuffer, dtype=np.uint8),
    lambda text: range(len(text) + 1),
)
WORDS = TokenUnit(bytes.split, b" ".join, _hash_words, _word_offsets)


@dataclass(frozen=True)
class RepeatSearch:
    """A strategy for finding repeated windows of ``window`` tokens.

    ``search`` takes distinct passages (``anchor``, ``anchor_offset``, ``digest``, ``content``, ``first_doc``,
    ``copies``) and their total size in bytes. It returns the repeated spans within them: ``anchor``, ``digest``,
    ``start``, ``end``, and ``spared_doc``, the id of the document that retains the span, or null if none does.
    """

    unit: TokenUnit
    window: int
    search: Callable[[DataFrame, int], DataFrame]
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove repeated windows from ``docs``.

        Returns each row's ``doc_id``, ``n_units``, ``n_removed``, maximal removed ``spans`` and ``kept`` bytes.
        """
        if self.window < 1:
            raise ValueError("A window must have a length of at least 1.")
        contents = docs.select(
            col("doc_id").cast("long"),
            null_to_empty("text").cast("binary").alias("content"),
        )
        keyed = contents.withColumns(
            {
                "scope": coalesce("doc_id", lit(MAX_DOC_ID)),
                "digest": xxhash64("content"),
            }
        )
        texts = keyed.select(
            *PASSAGE_KEY,
            "content",
            col("scope").alias("first_doc"),
            lit(1).cast("long").alias("copies"),
        )
        gram_sizes = sorted(
            {max(self.window * quarters // 4, 1) for quarters in (1, 3, 4)}
        )

        removed = self._spans_in(texts, gram_sizes).filter(
            ~col("spared_doc").eqNullSafe(col("scope"))
        )
        # Spans that start within one window of each other overlap, so merge them into at most one per window length.
        bucketed = removed.repartition(*PASSAGE_KEY).groupBy(
            *PASSAGE_KEY, floor(col("start") / self.window)
        )
        merged = bucketed.agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        spans = store(
            merged.groupBy(*PASSAGE_KEY).agg(
                sort_array(collect_list("span")).alias("spans")
            )
        )
        schema = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
        return (
            keyed.join(spans, PASSAGE_KEY, "left")
            .drop(*PASSAGE_KEY)
            .mapInArrow(partial(_remove_spans, self.unit), schema)
        )

    def _spans_in(self, texts: DataFrame, gram_sizes: list[int]) -> DataFrame:
        """Find the repeated spans in keyed texts. The spans may overlap."""
        occurrences = store(self._shared_passages(texts, gram_sizes[0]))
        aggregations = [
            F.min("first_doc").alias("first_doc"),
            F.sum("copies").alias("copies"),
        ]
        distinct = occurrences.groupBy("anchor", "anchor_offset", "content").agg(
            *aggregations
        )
        passages, n_bytes = materialize_with_sum(
            distinct.withColumn("digest", xxhash64("content")), F.length("content")
        )

        spans = store(
            self._search_or_recut(passages, n_bytes, gram_sizes[1:]).withColumnRenamed(
                "digest", "passage"
            )
        )
        positions = occurrences.select(
            *PASSAGE_KEY, "anchor", "passage", col("start").alias("shift")
        )
        joined = lookup_join(
            positions,
            spans,
            ["anchor", "passage"],
            spread_by=[*PASSAGE_KEY, "shift"],
            how="inner",
        )
        shifted_bounds = [
            (col(bound) + col("shift")).alias(bound) for bound in ("start", "end")
        ]
        return joined.select(*PASSAGE_KEY, *shifted_bounds, "spared_doc")

    def _search_or_recut(
        self, passages: DataFrame, n_bytes: int, larger_gram_sizes: list[int]
    ) -> DataFrame:
        """Find the repeated spans in distinct passages, recursively splitting those with a hot anchor."""
        hot_counts = (
            passages.groupBy("anchor")
            .count()
            .filter(col("count") > self.max_passages_per_anchor)
        )
        hot_anchors, n_hot_anchors = (
            materialize_with_sum(hot_counts.select("anchor"))
            if larger_gram_sizes
            else (None, 0)
        )
        if not n_hot_anchors:
            return self.search(passages, n_bytes)
        hot_passages = passages.join(
            hot_anchors, "anchor", "left_semi"
        ).withColumnRenamed("anchor", "scope")
        hot_spans = self._spans_in(
            store(hot_passages.select(*OWNER_COLUMNS, "content")), larger_gram_sizes
        )
        regular_spans = self.search(
            passages.join(hot_anchors, "anchor", "left_anti"), n_bytes
        )
        return regular_spans.unionByName(hot_spans.withColumnRenamed("scope", "anchor"))

    def _shared_passages(self, texts: DataFrame, gram: int) -> DataFrame:
        """Return every passage occurrence whose anchor is not unique. Anchors are counted before any text is shuffled."""
        split_block = partial(_split_block, self.unit, self.window, gram)
        anchors = store(
            texts.mapInArrow(
                partial(_count_anchors, split_block),
                _long_fields_ddl(*PASSAGE_KEY, "anchor", "n"),
            )
        )
        shared = store(
            anchors.groupBy("anchor")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > 1)
            .select("anchor")
        )
        matched = lookup_join(
            anchors.drop("n"), shared, ["anchor"], spread_by=PASSAGE_KEY, how="inner"
        )
        by_text = store(
            matched.groupBy(*PASSAGE_KEY).agg(collect_set("anchor").alias("shared"))
        )

        extract = partial(_extract_passages, split_block, self.unit.join)
        passages = texts.join(by_text, PASSAGE_KEY).mapInArrow(
            extract,
            f"{_long_fields_ddl(*OWNER_COLUMNS, *POSITION_COLUMNS)}, content binary",
        )
        return passages.withColumn("passage", xxhash64("content"))


def _long_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _split_block(
    unit: TokenUnit, window: int, gram: int, block: pa.RecordBatch
) -> tuple[list[Sequence], Passages]:
    """Tokenise each text in a block and return the tokens along with all passages."""
    tokens = list(map(unit.split, block["content"].to_pylist()))
    token_ids = np.concatenate(list(map(unit.numbers, tokens)))
    return tokens, split_passages(
        token_ids, lengths_to_offsets(list(map(len, tokens))), window, gram
    )


def _count_anchors(
    cut: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the anchors in each text. Consecutive repeats of an anchor, as in periodic text, collapse into one row."""
    for block in iter_blocks(batches, "content", SPLIT_BLOCK_BYTES):
        _, passages = cut(block)
        run_starts = np.flatnonzero(
            np.diff(passages.text, prepend=-1) | np.diff(passages.anchor, prepend=0)
        )
        owners = block.select([*PASSAGE_KEY, "copies"]).take(passages.text[run_starts])
        counts = (
            np.diff(run_starts, append=len(passages.text)) * owners["copies"].to_numpy()
        )
        yield pa.record_batch(
            [*owners.select(PASSAGE_KEY).columns, passages.anchor[run_starts], counts],
            [*PASSAGE_KEY, "anchor", "n"],
        )


def _extract_passages(
    cut: Callable, join: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "content", SPLIT_BLOCK_BYTES):
        tokens, passages = cut(block)
        shared_indices = np.flatnonzero(
            pc.is_in(passages.anchor, block["shared"].flatten())
        )
        for offset in range(0, len(shared_indices), PASSAGES_PER_BATCH):
            chunk = Passages(
                *(
                    column[shared_indices[offset : offset + PASSAGES_PER_BATCH]]
                    for column in passages
                )
            )
            positions = zip(
                chunk.text.tolist(), chunk.start.tolist(), chunk.length.tolist()
            )
            content = pa.array(
                [
                    join(tokens[text][start : start + length])
                    for text, start, length in positions
                ],
                pa.binary(),
            )
            columns = [
                *block.select(OWNER_COLUMNS).take(chunk.text).columns,
                *(getattr(chunk, name) for name in POSITION_COLUMNS),
                content,
            ]
            yield pa.record_batch(
                columns, [*OWNER_COLUMNS, *POSITION_COLUMNS, "content"]
            )


def _merge_spans(spans: pa.ListArray) -> pa.ListArray:
    """Merge overlapping or adjacent spans within each list. Each list must be sorted by start."""
    row_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    # Pack the row index into the high bits so that a single running maximum works across all rows.
    start, end = (
        bound.to_numpy() + (row_indices << 32) for bound in spans.flatten().flatten()
    )
    max_end = np.maximum.accumulate(end)
    is_new_span = start > np.append(-1, max_end)[:-1]
    bounds = [
        start[is_new_span] & 0xFFFFFFFF,
        max_end[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    ]
    offsets = np.searchsorted(
        row_indices[is_new_span], np.arange(len(spans) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"]), SPANS_TYPE
    )


def _remove_spans(
    unit: TokenUnit, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "content"):
        spans = _merge_spans(block["spans"])
        bounds, row_offsets = (
            np.column_stack(spans.values.flatten()),
            spans.offsets.to_numpy(),
        )
        n_units, cleaned_texts = [], []
        for text, (row_start, row_end) in zip(
            block["content"].to_pylist(), pairwise(row_offsets)
        ):
            byte_offsets = unit.offsets(text)
            split_points = [
                0,
                *(byte_offsets[bound] for bound in bounds[row_start:row_end].flat),
                len(text),
            ]
            n_units.append(len(byte_offsets) - 1)
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(split_points[::2], split_points[1::2])
                )
            )
        n_removed = np.diff(
            lengths_to_offsets(bounds[:, 1] - bounds[:, 0])[row_offsets]
        )
        columns = [
            block["doc_id"],
            pa.array(n_units, pa.int64()),
            n_removed,
            spans,
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_units", "n_removed", "spans", "kept"]
        )
