"""Safe numeric parsing: invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

# Spark's cast is too lenient for validation: it also accepts "NaN", "1d", "0x1p3" and surrounding tabs.
DECIMAL_TEXT = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_TEXT = r"\A *+[+-]?+[0-9]++ *+\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal (optional sign, point, exponent, outer spaces) as a finite double, or return null."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_TEXT) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a number and round it half away from zero to a 32-bit integer; null if invalid or out of range."""
    return when(
        text.rlike(DECIMAL_TEXT), F.round(text.try_cast("double")).try_cast("int")
    )


def decade_of(year: Column) -> Column:
    """Round an integer year down to a multiple of ten."""
    return (floor(year / 10) * 10).try_cast("int")


def value_kind(text: Column) -> Column:
    """Infer the narrowest type of a string value: ``null``, ``integer`` (64-bit), ``decimal`` or ``text``."""
    return (
        when(text.isNull(), "null")
        .when(text.rlike(INTEGER_TEXT) & text.try_cast("long").isNotNull(), "integer")
        .when(parse_number(text).isNotNull(), "decimal")
        .otherwise("text")
    )
