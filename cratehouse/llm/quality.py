"""Quality rules and boilerplate removal by cross-document line frequency, using only DataFrame functions.

A line shared by many documents of one host is treated as boilerplate, such as a menu, footer or notice. Lines are
normalised and hashed, their document frequency is computed per host, lines above the thresholds are removed, and
documents that lose too many words are rejected. Evaluation scans the texts once; only hashes and counts are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cratehouse.llm.columns import (
    WORD,
    bind,
    null_to_empty,
    normalize_whitespace,
    unpack_row,
    pack_row,
    word_count,
    extract_words,
)
from cratehouse.llm.scratch import store
from cratehouse.operators.joins import lookup_join

# Characters that indicate markup or decoration rather than prose.
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3
POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A document fails the base rules if it has fewer than ``min_words``, or over ``max_repeat_percent`` of its words in
    repeated windows. A line is boilerplate if it is in more than ``max_line_docs`` documents of a host and also in
    more than ``max_line_share`` of them. A document is flagged as ``depleted`` if over ``max_removed_percent`` of its
    words are removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 5
    max_line_share: float = 0.005
    max_removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    host: str = "source"
) -> DataFrame:
    """Return one quality verdict per row of ``docs``, using only its ``doc_id``, ``text`` and ``host`` columns.

    The result has ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in three-word windows that occur twice or more);
    ``base_failed`` and ``kept``; and ``depleted``, ``n_removed_words`` and the 0-based ``removed_lines``.

    Null text is treated as empty and fails. Null is treated as a regular host. Blank lines are never removed. Rows
    with the same id, host and text count as one document, but each gets its own output row.
    """
    return _compute_verdicts(docs, thresholds, host).drop("key")


def remove_boilerplate(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    host: str = "source"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns and with boilerplate lines removed."""
    passed = store(
        _compute_verdicts(docs, thresholds, host)
        .filter("kept")
        .select("key", "removed_lines")
        .distinct()
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    cleaned = bind(split(null_to_empty("row.text"), "\n"), join_remaining_lines)
    return (
        docs.select(_document_key(host), pack_row())
        .join(passed, "key")
        .select(unpack_row(docs, text=cleaned))
    )


def _compute_verdicts(
    docs: DataFrame, thresholds: QualityThresholds, host: str
) -> DataFrame:
    text = null_to_empty("text")
    lines = split(text, "\n")
    profiles = store(
        docs.select(
            _document_key(host),
            xxhash64(isnull(host), host).alias("host"),
            bind(extract_words(text), _word_counts).alias("words"),
            regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
            bind(
                F.filter(lines, lambda line: line.rlike(WORD)), _count_duplicates
            ).alias("n_dup_lines"),
            F.filter(
                transform(lines, _build_line_struct), lambda line: line["n_words"] > 0
            ).alias("lines"),
        )
    )
    all_lines = profiles.select("key", "host", inline("lines"))
    frequent = store(_frequent_lines(profiles, all_lines, thresholds))
    boilerplate = lookup_join(
        all_lines, frequent, ["host", "line"], spread_by=["key"], how="inner"
    )
    removals = boilerplate.groupBy("key").agg(
        sort_array(collect_set(struct("number", "n_words"))).alias("removed")
    )

    removed_lines = coalesce("removed", array())
    n_words = col("words.n_words")
    n_removed_words = aggregate(
        removed_lines["n_words"], lit(0).cast("long"), lambda total, n: total + n
    )
    is_repetitive = (
        100 * col("words.n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    exceeds_removal_limit = (
        100 * n_removed_words > thresholds.max_removed_percent * n_words
    )
    return profiles.join(removals, "key", "left").select(
        "key",
        "key.doc_id",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        "n_dup_lines",
        "words.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        exceeds_removal_limit.alias("depleted"),
        n_removed_words.alias("n_removed_words"),
        removed_lines["number"].alias("removed_lines"),
    )


def _frequent_lines(
    profiles: DataFrame, all_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the lines above both frequency thresholds.

    Distinct counts are first partitioned by document, so a very common line doesn't cause task skew.
    """
    host_sizes = store(
        profiles.groupBy("host").agg(count_distinct("key").alias("n_host_docs"))
    )
    counts = all_lines.groupBy("host", "line").agg(
        count_distinct("key").alias("n_docs")
    )
    candidates = store(counts.filter(col("n_docs") > thresholds.max_line_docs))
    joined = lookup_join(candidates, host_sizes, ["host"], spread_by=["line"])
    return joined.filter(
        col("n_docs") > thresholds.max_line_share * col("n_host_docs")
    ).select("host", "line")


def _document_key(host: str) -> Column:
    """Build a composite key that distinguishes documents even when their ids are null or duplicated."""
    return struct("doc_id", xxhash64(isnull(host), host, "text").alias("digest")).alias(
        "key"
    )


def _build_line_struct(line: Column, number: Column) -> Column:
    """Build a struct of the line's number, hash and word count.

    The hash ignores case, spacing and the value of numbers such as dates and page counts.
    """
    normalised = regexp_replace(lower(normalize_whitespace(line)), "[0-9]+", "0")
    return struct(
        number.alias("number"),
        xxhash64(normalised).alias("line"),
        word_count(line).alias("n_words"),
    )


def _count_duplicates(items: Column) -> Column:
    return (size(items) - size(array_distinct(items))).cast("long")


def _word_counts(words: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Each window's hash and position are packed into a long for sorting; words are compared only where hashes match.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_window(start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), POSITION_BITS).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    packed_windows = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS), pack_window
    )
    candidates = _filter_duplicate_keys(
        packed_windows, lambda packed: shiftright(packed, POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_window), lambda window: window["words"]
    )
    covered = transform(
        repeated,
        lambda window: sequence(window["start"], window["start"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), filter_adjacent_duplicates)
