"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
)

# A word is a sequence of any characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return coalesce(col(name), lit(""))


def extract_words(text: Column) -> Column:
    """Return the words of a text, in order."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. The regex skips single spaces, by far the most common case."""
    return trim(regexp_replace(text, rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " "))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def array_literal(value: list, data_type: str) -> Column:
    """Build an array literal. As JSON, an array of any length reaches the JVM in one call and is constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")


def unpack_row(source_df: DataFrame, **overrides: Column) -> list[Column]:
    """Unpack the columns of ``source_df`` from :func:`pack_row`; ``overrides`` replaces or adds columns by name."""
    override_names = {name.lower(): name for name in overrides}
    columns = {
        override_names.get(name.lower(), name): col("row")[name]
        for name in source_df.columns
    } | overrides
    return [column.alias(name) for name, column in columns.items()]
