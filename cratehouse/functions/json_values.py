"""Strict JSON parsing with Spark's variant type, which preserves the JSON type of every value."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
)

END_SENTINEL = "\uffff"


def parse_document(spark: SparkSession, text: Column | str) -> Column:
    """Parse a JSON document into a variant, or return null if the text is not valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed as the
    first element of an array and accepted as a single complete document only if the second element is the sentinel.

    For duplicate keys, the last value wins. Spark supports this only through a config setting, which is enabled for
    the session; its only effect is to let the parser accept valid JSON that it would otherwise reject.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{END_SENTINEL}"]')))
    validated = F.filter(
        array(wrapped), lambda pair: text_at(pair, "$[1]") == END_SENTINEL
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def text_at(value: Column, path: str) -> Column:
    """Extract the value at a JSON path as a string; null if it is missing or null."""
    return try_variant_get(value, path, "string")


def as_number(value: Column) -> Column:
    """Convert a JSON number to a double; null otherwise, even for numeric strings and booleans that a cast accepts."""
    return to_json(value).try_cast("double")


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map from keys to variants; null for any other value."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for any other value."""
    return value.try_cast("array<variant>")
