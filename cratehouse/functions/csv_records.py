"""Strict RFC 4180 validation and parsing of CSV records in a string column.

Spark's ``from_csv`` silently repairs stray and unclosed quotes, so it can't distinguish malformed records from valid
ones. All quantifiers here are possessive, so matching takes linear time and constant stack space for any field length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def is_valid_record(line: Column, n_fields: int, delimiter: str = ",") -> Column:
    """Check whether a line is a single well-formed record with exactly ``n_fields`` fields; false for null."""
    escaped_delimiter = re.escape(delimiter)
    field = rf'(?:{QUOTED_FIELD}|[^"{escaped_delimiter}\r\n]*+)'
    return line.isNotNull() & line.rlike(
        rf"\A{field}(?:{escaped_delimiter}{field}){{{n_fields - 1}}}+\z"
    )


def ends_in_open_field(line: Column, delimiters: str) -> Column:
    """Check whether a line, parsed from the start of a record, ends inside a quoted field.

    A quote opens a quoted field only at the start of the field; any of ``delimiters`` ends an unquoted field.
    """
    escaped_delimiters = re.escape(delimiters)
    field = rf'(?:{QUOTED_FIELD}|(?!")[^{escaped_delimiters}]*+)'
    return line.rlike(rf"\A(?:{field}[{escaped_delimiters}])*+{QUOTED_FIELD[:-1]}\z")


def split_record(line: Column) -> Column:
    """Split a well-formed, comma-separated record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
