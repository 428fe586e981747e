"""Byte-level removal of long repeated substrings, using distributed prefix doubling.

Suffixes are first ranked by their leading bytes. Each step then pairs a position's rank with the rank at an increasing
offset, sorts the pairs and reranks them. A position is pruned as soon as its rank is unique, and positions still tied
at the length threshold mark the start of a repeated substring.

Two optimizations keep the cost far below one row per byte per step. First, equal substrings share an anchor (see
:mod:`cratehouse.llm.passages`), so ranks are computed per anchor and all steps reuse a single shuffle. Second, equal
substrings have the same offset from their anchor, so doubling runs on a grid of every ``stride``-th position relative
to the anchor. Only the final step ranks the positions in between.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dense_rank,
    explode,
    greatest,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    substring,
    when,
)

from cratehouse.llm.minimizers import doubling_steps
from cratehouse.llm.passages import BYTES, MAX_PASSAGES_PER_ANCHOR, RepeatSearch
from cratehouse.llm.scratch import compute_num_partitions

CELLS_PER_WINDOW = 8
BYTES_PER_TASK = 4 << 20


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at another position in any document.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based,
    end-exclusive byte offsets), and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a character. All
    occurrences are removed, including the first and any overlapping ones. Matches are computed on the original input
    and never cross document boundaries. ``max_passages_per_anchor`` affects only performance.

    Null text is treated as empty. Each row counts as an occurrence, so duplicate rows match each other regardless of
    their IDs. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def search(passages: DataFrame, n_bytes: int) -> DataFrame:
        n_tasks = compute_num_partitions(passages.sparkSession, n_bytes, BYTES_PER_TASK)
        return _find_repeated_spans(passages.repartition(n_tasks, "anchor"), min_bytes)

    deduplicated = RepeatSearch(
        BYTES, min_bytes, search, max_passages_per_anchor
    ).remove_from(docs)
    return deduplicated.withColumnRenamed("n_units", "n_bytes")


def _find_repeated_spans(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Find the span of each passage that is covered by repeated windows of ``min_bytes`` bytes.

    Regardless of alignment, a window consists of a core of complete grid cells plus a few flanking bytes.
    """
    stride = max(min_bytes // CELLS_PER_WINDOW, 1)
    core_cells = (min_bytes - stride + 1) // stride
    flank_bytes = min_bytes - core_cells * stride

    candidates = _rerank_duplicates(
        _build_grid(passages, stride, core_cells * stride, flank_bytes), "cell"
    ).drop("cell")
    for offset in doubling_steps(core_cells):
        candidates = _rerank_duplicates(
            _with_next_rank(candidates, offset, stride), "rank", "rank_ahead"
        ).drop("rank_ahead")

    duplicates = _rerank_duplicates(
        _expand_windows(candidates, stride, flank_bytes), "rank", "lead", "rest"
    )

    # Every window in a passage contains its anchor, so the repeated windows merge into a single span.
    bounds = [F.min("start").alias("start"), (F.max("start") + min_bytes).alias("end")]
    return (
        duplicates.groupBy("anchor", "digest")
        .agg(*bounds)
        .withColumn("spared_doc", lit(None).cast("long"))
    )


def _slice_bytes(column: str, start: Column, length: Column | int) -> Column:
    return substring(column, start + 1, length)


def _first_window_start(stride: int) -> Column:
    """Return the start offset of the first window whose core begins at the row's grid position."""
    return greatest(col("position") - stride + 1, lit(0))


def _build_grid(
    passages: DataFrame, stride: int, core_bytes: int, flank_bytes: int
) -> DataFrame:
    """Explode passages into one row per grid ``position``, with its ``cell`` bytes and, if a core fits, ``flanks``."""
    position = col("position")
    length = F.length("content")
    positions = sequence(
        (col("anchor_offset") % stride).cast("int"), length - stride, lit(stride)
    )
    left_flank = _slice_bytes(
        "content", _first_window_start(stride), position - _first_window_start(stride)
    )
    right_flank = _slice_bytes("content", position + core_bytes, flank_bytes)
    flanks = when(position + core_bytes <= length, concat(left_flank, right_flank))
    cols = [
        _slice_bytes("content", position, stride).alias("cell"),
        flanks.alias("flanks"),
    ]
    return passages.withColumn("position", explode(positions)).select(
        "anchor", "digest", "copies", position, *cols
    )


def _with_next_rank(candidates: DataFrame, offset: int, stride: int) -> DataFrame:
    """Add the rank ``offset`` cells ahead as ``rank_ahead``.

    If any position in that range was already pruned, the current position is also unique and is dropped.
    """
    passage_window = Window.partitionBy("anchor", "digest").orderBy("position")
    is_contiguous = (
        lead("position", offset).over(passage_window)
        == col("position") + offset * stride
    )
    paired = candidates.withColumn(
        "rank_ahead", when(is_contiguous, lead("rank", offset).over(passage_window))
    )
    return paired.filter(col("rank_ahead").isNotNull())


def _expand_windows(candidates: DataFrame, stride: int, flank_bytes: int) -> DataFrame:
    """Expand duplicate cores into windows keyed by core ``rank``, core offset (``lead``) and flank bytes (``rest``).

    Cores with identical flanks produce identical windows. One representative emits all its windows, since cores with
    different flanks may share some of them. The others emit only their first and last, which is enough to bound the
    span.
    """
    max_shift = F.length("flanks") - flank_bytes
    cores = candidates.filter(max_shift >= 0).withColumn(
        "lead", col("position") - _first_window_start(stride)
    )
    by_flanks = Window.partitionBy("anchor", "rank").orderBy("lead", "flanks")
    n_same_flanks = F.sum("copies").over(
        by_flanks.rangeBetween(Window.currentRow, Window.currentRow)
    )
    n_same_core = F.sum("copies").over(
        by_flanks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    emit_all_windows = (row_number().over(by_flanks) == rank().over(by_flanks)) & (
        n_same_flanks < n_same_core
    )
    flagged = cores.withColumns(
        {"brings_all": emit_all_windows, "copies": n_same_flanks}
    )

    step = when(col("brings_all"), 1).otherwise(greatest(max_shift, lit(1)))
    shifts = sequence(lit(0), max_shift, step)
    core_offset = col("lead") - col("shift")
    start = (col("position") - core_offset).cast("long")
    flanks = _slice_bytes("flanks", col("shift"), flank_bytes)
    cols = [core_offset.alias("lead"), flanks.alias("rest"), start.alias("start")]
    return flagged.withColumn("shift", explode(shifts)).select(
        "anchor", "digest", "copies", "rank", *cols
    )


def _rerank_duplicates(positions: DataFrame, *key_cols: str) -> DataFrame:
    """Set ``rank`` to the key's dense rank within each anchor, and keep positions whose key occurs more than once."""
    by_key = Window.partitionBy("anchor").orderBy(*key_cols)
    n_ties = F.sum("copies").over(
        by_key.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked = positions.withColumns(
        {"rank": dense_rank().over(by_key), "n_ties": n_ties}
    )
    return ranked.filter(col("n_ties") > 1).drop("n_ties")
