"""Normalisation of names, titles and recording codes into join keys that are consistent across sources."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    trim,
    upper,
    when,
)

# Patterns for a name that only needs lowercasing, bracketed text, a featured-artist suffix, and a well-formed ISRC.
PLAIN_WORDS = r"\A[A-Za-z0-9]++(?: [A-Za-z0-9]++)*+\z"
BRACKETED_SPAN = r"[(\[][^\n)\]]*+[)\]]"
FEATURED_ARTIST_SUFFIX = r" (?:feat|ft|featuring)(?: .*)?\z"
ISRC_FORMAT = r"\A[A-Za-z]{2}[A-Za-z0-9]{3}[0-9]{7}\z"


@cache
def _build_accent_mapping(ascii_only: bool) -> tuple[str, str]:
    """Return the characters that decompose into one base character plus combining marks, and their base characters."""
    base_by_char = {}
    for character in filter(unicodedata.decomposition, map(chr, range(0x80, 0x10000))):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character and (base.isascii() or not ascii_only):
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def fold_accents(text: Column, ascii_only: bool = False) -> Column:
    """Remove precomposed and combining diacritics. Distinct letters such as ø, ß and ł are preserved.

    ``ascii_only`` uses a smaller mapping that leaves precomposed Greek, Cyrillic and kana letters unchanged.
    """
    return regexp_replace(
        translate(text, *_build_accent_mapping(ascii_only)), r"\p{M}", ""
    )


def name_key(name: Column) -> Column:
    """Build the join key for a name or title: lowercase ASCII words, with accents and bracketed text removed.

    Returns an empty string if no words remain, and null for null input. Most names are already plain words and skip
    full normalisation, which costs several times as much as the check.
    """
    unbracketed = regexp_replace(
        lower(fold_accents(name, ascii_only=True)), BRACKETED_SPAN, " "
    )
    normalized = trim(regexp_replace(unbracketed, "[^a-z0-9]+", " "))
    key = when(name.rlike(PLAIN_WORDS), lower(name)).otherwise(normalized)
    # This form lets the optimizer reduce a null check on the key to one on the name, without computing the key.
    return when(name.isNotNull(), coalesce(key, lit("")))


def lead_artist_key(artist_key: Column) -> Column:
    """Strip the featured-artist suffix, which starts at a non-leading "feat", "ft" or "featuring", from a key."""
    return regexp_replace(artist_key, FEATURED_ARTIST_SUFFIX, "")


def song_key(artist_name: Column, title: Column) -> Column:
    """Build the composite ``artist/title`` key, which is empty or null unless both parts have at least one word."""
    return regexp_extract(
        concat(name_key(artist_name), lit("/"), name_key(title)), r"\A[^/]++/.++", 0
    )


def tokenize_key(key: Column) -> Column:
    """Split a non-empty name key or song key into sorted, distinct words."""
    return sort_array(array_distinct(split(replace(key, lit("/"), lit(" ")), " ")))


def valid_isrc(code: Column) -> Column:
    """Return the code in uppercase without spaces or hyphens, or null if it isn't a well-formed ISRC."""
    cleaned = regexp_replace(code, "[ -]", "")
    return when(cleaned.rlike(ISRC_FORMAT), upper(cleaned))
