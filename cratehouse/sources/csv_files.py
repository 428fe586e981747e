"""Read CSV files with headers in parallel, regardless of size, delimiter or column order.

Spark reads a multiline CSV file in a single task, since a split could start inside a quoted field. This module reads
files as text lines instead, which are splittable. A first pass collects the headers and each split's effect on the
quote state. That determines the state at the start of every split, so a second pass can parse them without a shuffle.
Only the rare records that span a split boundary are reassembled separately.

A line with an even number of quotes leaves the state unchanged. A line with an odd number closes the open record, if
any. Otherwise it opens one if it ends inside a properly quoted field; if not, the quote is literal, as in ``12" mix``.
"""

import io
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cratehouse.functions.csv_records import ends_in_open_field
from cratehouse.runtime import create_local_df, register_module_by_value
from cratehouse.schemas import LONG, TEXT, schema

register_module_by_value(__name__)

# A record's starting line number, counted across all files in path order.
LINE_NUMBER_COLUMN = "_line"
# A line's effect on the quote state.
KEEPS, TOGGLES, CLOSES = 0, 1, 2


class CsvLayout(NamedTuple):
    """A file's delimiter and its column names in file order."""

    delimiter: str
    names: tuple[str, ...]


class Split(NamedTuple):
    """Metadata for parsing a split. ``open_since`` is the first line of a record continued from an earlier split."""

    file: str
    layout: CsvLayout
    header_line: int
    first_line: int
    open_since: int | None


class _LineChunk(NamedTuple):
    """Consecutive lines of a split: complete records, or a fragment of the record starting on line ``part_of``."""

    split: int
    lines: pa.Table
    part_of: int | None


def read_csv_files(
    spark: SparkSession,
    path: str,
    delimiters: str,
    detect_layout: Callable[[str, str], CsvLayout],
) -> DataFrame:
    """Read all files as unmodified strings, aligning columns by name and adding ``LINE_NUMBER_COLUMN``.

    ``detect_layout`` takes a file's path and header, and picks one of ``delimiters``. Missing columns and unquoted
    empty fields are null. A record whose field count differs from its header's fails the job. One row per split is
    collected to the driver, which is comparable to what Spark's own scan plan holds.
    """
    lines_with_metadata = _read_lines(spark, path, delimiters)
    splits = _resolve_splits(lines_with_metadata, detect_layout)
    lines = lines_with_metadata.select("split", "text", "effect")
    names = list(
        dict.fromkeys(name for split in splits.values() for name in split.layout.names)
    )
    output_schema = schema(**{LINE_NUMBER_COLUMN: LONG}, **dict.fromkeys(names, TEXT))
    records = lines.mapInArrow(
        partial(_parse_complete_records, splits, names), output_schema
    )
    spanned_split_ids = {
        split_id
        for pair in pairwise(splits)
        if splits[pair[1]].open_since is not None
        for split_id in pair
    }
    if not spanned_split_ids:
        return records

    spanned_split_lines = lines.join(
        broadcast(create_local_df(spark, zip(spanned_split_ids), schema(split=LONG))),
        "split",
    )
    fragments = spanned_split_lines.mapInArrow(
        partial(_extract_partial_records, splits),
        "split long, part_of long, line long, text binary",
    )
    texts = sort_array(collect_list(struct("line", "text")))["text"].alias("texts")
    reassembled = fragments.groupBy("part_of").agg(F.min("split").alias("split"), texts)
    return records.union(
        reassembled.mapInArrow(
            partial(_parse_reassembled_records, splits, names), output_schema
        )
    )


def _read_lines(spark: SparkSession, path: str, delimiters: str) -> DataFrame:
    """Read lines as binary ``text``, with their quote ``effect`` and their split's ``file``, ``offset`` and id."""
    metadata_columns = [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
    ]
    scan = spark.read.text(path, lineSep="\n").select(
        *metadata_columns, col("value").cast("binary").alias("text")
    )
    # Spark recomputes split sizes for each action based on available cores. Reusing one planned scan keeps them stable.
    planned_scan = DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )

    text = col("text").cast(TEXT)
    has_odd_quotes = (
        octet_length(text) - octet_length(replace(text, lit('"')))
    ) % 2 == 1
    effect = (
        when(~has_odd_quotes, KEEPS)
        .when(ends_in_open_field(text, delimiters), TOGGLES)
        .otherwise(CLOSES)
    )
    return planned_scan.withColumns(
        {"split": xxhash64("file", "offset"), "effect": effect}
    )


def _resolve_splits(
    lines: DataFrame, detect_layout: Callable[[str, str], CsvLayout]
) -> dict[int, Split]:
    """Return all splits in file order, propagating the quote state through summaries computed on the executors."""

    def line_id_when(effect: int) -> Column:
        return when(col("effect") == effect, col("id"))

    # Line ids are consecutive within a split.
    by_split = lines.withColumn("id", monotonically_increasing_id()).groupBy(
        "file", "offset", "split"
    )
    summaries = by_split.agg(
        count("*").alias("n_lines"),
        F.min("id").alias("first_id"),
        min_by(when(col("offset") == 0, col("text")), "id").cast(TEXT).alias("header"),
        F.max(line_id_when(CLOSES)).alias("last_close"),
        collect_list(line_id_when(TOGGLES)).alias("toggles"),
    )
    toggles = F.filter(
        "toggles", lambda toggle: isnull("last_close") | (toggle > col("last_close"))
    )
    toggle_stats = {
        "n_toggles": size(toggles),
        "last_toggle": array_max("toggles") - col("first_id"),
    }

    splits, line_number = {}, 0
    for file, file_summaries in groupby(
        sorted(summaries.withColumns(toggle_stats).drop("toggles").collect()),
        itemgetter("file"),
    ):
        layout = None
        open_since = None
        header_line = line_number
        for summary in file_summaries:
            layout = layout or detect_layout(file, summary.header)
            splits[summary.split] = Split(
                file, layout, header_line, line_number, open_since
            )
            if summary.last_close is not None:
                open_since = None
            if summary.n_toggles:
                is_open = (summary.n_toggles + (open_since is not None)) % 2
                open_since = line_number + summary.last_toggle if is_open else None
            line_number += summary.n_lines
        if open_since is not None:
            raise ValueError(
                f"A quote on line {open_since - header_line + 1} of {file} is never closed."
            )
    return splits


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slice the batches at split boundaries, yielding ``(split_id, batch)`` pairs."""
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["split"])) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch["split"][start].as_py(), batch[start:end]


def _iter_line_chunks(
    splits: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[_LineChunk]:
    for split_id, split_batches in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        *_, line_number, open_since = splits[split_id]
        is_open, pending = open_since is not None, []
        for _, batch in split_batches:
            effects = batch["effect"].to_numpy()
            n_toggles = np.cumsum(effects == TOGGLES) + is_open
            open_after = (
                n_toggles - np.maximum.accumulate(n_toggles * (effects == CLOSES))
            ) % 2 == 1
            line_numbers = line_number + np.arange(len(batch))
            is_continuation = np.append(is_open, open_after[:-1])
            lines = pa.table(
                {
                    "text": batch["text"],
                    "line": line_numbers,
                    "continues": is_continuation,
                }
            )
            line_number = line_number + len(batch)
            is_open = open_after[-1]

            if len(record_ends := np.flatnonzero(~open_after) + 1):
                fragment_end = 0 if open_since is None else record_ends[0]
                if fragment_end:
                    yield _LineChunk(
                        split_id,
                        pa.concat_tables([*pending, lines[:fragment_end]]),
                        open_since,
                    )
                    pending, open_since = [], None
                yield _LineChunk(
                    split_id,
                    pa.concat_tables([*pending, lines[fragment_end : record_ends[-1]]]),
                    None,
                )
                pending, lines = [], lines[record_ends[-1] :]
            pending.append(lines)
        if is_open:
            remainder = pa.concat_tables(pending)
            yield _LineChunk(
                split_id,
                remainder,
                remainder["line"][0].as_py() if open_since is None else open_since,
            )


def _parse_complete_records(
    splits: dict, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, lines, part_of in _iter_line_chunks(splits, batches):
        if part_of is None:
            is_blank = pc.and_not(
                pc.is_in(lines["text"], pa.array([b"", b"\r"])), lines["continues"]
            )
            data_lines = lines.filter(
                pc.and_not(
                    pc.not_equal(lines["line"], splits[split_id].header_line), is_blank
                )
            )
            start_lines = data_lines["line"].filter(pc.invert(data_lines["continues"]))
            yield from _parse_lines(
                splits[split_id],
                names,
                data_lines["text"].combine_chunks(),
                start_lines,
            )


def _extract_partial_records(
    splits: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, lines, part_of in _iter_line_chunks(splits, batches):
        if part_of is not None:
            key_columns = {
                "split": pa.repeat(split_id, len(lines)),
                "part_of": pa.repeat(part_of, len(lines)),
            }
            yield from pa.table(
                {**key_columns, "line": lines["line"], "text": lines["text"]}
            ).to_batches()


def _parse_reassembled_records(
    splits: dict, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, records in _slice_batches_by_split(batches):
        yield from _parse_lines(
            splits[split_id], names, records["texts"].flatten(), records["part_of"]
        )


def _parse_lines(
    split: Split, names: list[str], lines: pa.Array, start_lines: pa.Array
) -> list[pa.RecordBatch]:
    """Parse the lines of complete records. ``start_lines`` holds each record's starting line number."""
    if not len(lines):
        return []
    # Prepend an empty line so the parser doesn't treat a record's first character as a byte order mark.
    csv_bytes = b"\n".join([b"", *lines.to_numpy(zero_copy_only=False), b""])
    layout = split.layout
    column_types = dict.fromkeys(split.layout.names, pa.string())
    try:
        table = arrow_csv.read_csv(
            io.BytesIO(csv_bytes),
            arrow_csv.ReadOptions(
                column_names=layout.names, block_size=len(csv_bytes), use_threads=False
            ),
            arrow_csv.ParseOptions(delimiter=layout.delimiter, newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=column_types,
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )
        columns = {
            name: (
                table[name]
                if name in column_types
                else pa.nulls(len(table), pa.string())
            )
            for name in names
        }
        return pa.table({LINE_NUMBER_COLUMN: start_lines, **columns}).to_batches()
    except pa.ArrowInvalid as error:
        raise ValueError(f"{split.file} holds a broken record: {error}") from error
