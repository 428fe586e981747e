"""Tests for word-level and byte-level substring deduplication and their shared sharding logic."""

import random
from collections import Counter

import numpy as np
import pytest

from cratehouse.llm import minimizers, queries
from cratehouse.llm.fm_index import FMIndex
from cratehouse.llm.substring_dedup import remove_seen_passages
from cratehouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    coverage_mask,
    make_documents_df,
    count_runs,
    generate_text,
    sha256,
    read_stored_rows,
    sliding_windows,
    words,
)
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, data_dir, settings


def patchwork(seed: int) -> str:
    """Generate a document that interleaves random substrings of a shared text with document-specific words."""
    rng = random.Random(seed)
    shared_text = generate_text(0, 300, "bb")
    starts = [rng.randrange(len(shared_text)) for _ in range(3)]
    return " ".join(
        shared_text[start : start + rng.randint(5, 600)]
        + generate_text(seed + start, 4)
        for start in starts
    )


SHARED = generate_text(1, 50)
TWICE = generate_text(2, 70)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(patchwork, range(1, 40)),
    *(" ".join(random.Random(seed).choices("ab", k=80)) for seed in range(6)),
    *[
        SHARED,
        SHARED.replace(" ", "\n\t"),
        SHARED.rpartition(" ")[0],
        f"x {SHARED}\ny",
        f"{TWICE} and {TWICE}",
    ],
    *[
        "é" * 100,
        "é" * 100 + "!",
        "z" * 200,
        "y" * 201,
        "w" * 20_000,
        "x" * 199,
        "x" * 199,
    ],
    *["la " * 300, "la " * 120],
    f"{generate_text(3, 12_000)} {SHARED} {generate_text(4, 100)}",
]
ROWS = [
    *zip(random.Random(0).sample(range(-50, 500), len(TEXTS)), TEXTS),
    *[(600, generate_text(5, 60))] * 2,
    (None, SHARED),
]


def expected_word_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    docs = [
        (row[0], float("inf") if row[0] is None else row[0], words(row[1]))
        for row in rows
    ]
    first_seen, result = {}, []
    for _, sort_key, tokens in docs:
        for window in sliding_windows(tokens, window_size):
            first_seen[window] = min(first_seen.get(window, sort_key), sort_key)
    for doc_id, sort_key, tokens in docs:
        mask = coverage_mask(
            len(tokens),
            (
                i
                for i, window in enumerate(sliding_windows(tokens, window_size))
                if first_seen[window] < sort_key
            ),
            window_size,
        )
        deduplicated = " ".join(
            token for token, is_duplicate in zip(tokens, mask) if not is_duplicate
        )
        result.append((doc_id, len(tokens), sum(mask), count_runs(mask), deduplicated))
    return result


def expected_byte_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    docs = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        window for _, text in docs for window in sliding_windows(text, window_size)
    )
    result = []
    for doc_id, text in docs:
        mask = coverage_mask(
            len(text),
            (
                i
                for i, window in enumerate(sliding_windows(text, window_size))
                if counts[window] > 1
            ),
            window_size,
        )
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        result.append((doc_id, len(text), sum(mask), count_runs(mask), deduplicated))
    return result


@pytest.mark.parametrize("window, gram", [(1, 1), (8, 2), (8, 8), (21, 5)])
def test_split_passages_covers_each_window_once_with_consistent_anchors(
    monkeypatch, window, gram
):
    monkeypatch.setattr(minimizers, "WINDOWS_PER_STEP", 37)
    texts = [
        bytes(random.Random(n % 5).choices(b"ab", k=n * 7 % 200)) for n in range(40)
    ]
    tokens = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    starts, anchors = [], {}
    for doc_index, start, length, anchor, offset in zip(
        *minimizers.split_passages(tokens, offsets, window, gram)
    ):
        for shift, content in enumerate(
            sliding_windows(texts[doc_index][start : start + length], window)
        ):
            starts.append((doc_index, start + shift))
            assert 0 <= offset - shift <= window - gram
            assert anchors.setdefault(content, (anchor, offset - shift)) == (
                anchor,
                offset - shift,
            )
    assert starts == [
        (doc_index, start)
        for doc_index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_matching_statistics_match_brute_force_search_of_earlier_documents():
    texts = [
        bytes(random.Random(n % 7).choices([1, 1, 2, 5], k=20 + 3 * n))
        for n in range(12)
    ]
    stream = b"\0" + b"\0".join(texts) + b"\0"
    doc_indices = np.append(
        0, np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    )
    symbols = np.frombuffer(stream, np.uint8).astype(np.int32)
    ends = np.arange(1, len(stream))
    expected = [
        max(
            n
            for n in range(end)
            if not n
            or any(stream[end - n : end] in text for text in texts[: doc_indices[end]])
        )
        for end in ends
    ]
    assert (
        FMIndex(symbols, doc_indices)
        .matching_statistics(symbols, ends, doc_indices[ends])
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    "length, options",
    [(50, {}), (9, {"shard_bytes": 300, "max_passages_per_anchor": 2})],
)
def test_word_dedup_matches_brute_force_regardless_of_sharding(spark, length, options):
    with settings(spark, LARGE_DATA_SETTINGS if options else {}):
        cleaned = remove_seen_passages(
            make_documents_df(spark, ROWS), min_words=length, **options
        ).collect()
    result = [(*row[:3], len(row.spans), " ".join(words(row.text))) for row in cleaned]
    assert to_multiset(result) == to_multiset(expected_word_dedup(ROWS, length))
    assert all(
        row.text == (dict(ROWS)[row.doc_id] or "")
        for row in cleaned
        if not row.n_removed
    )


@pytest.mark.parametrize(
    "length, options", [(200, {}), (37, {"max_passages_per_anchor": 2})]
)
def test_byte_dedup_matches_brute_force_regardless_of_sharding(spark, length, options):
    cleaned = remove_repeated_bytes(
        make_documents_df(spark, ROWS), min_bytes=length, **options
    ).collect()
    assert to_multiset(
        (*row[:3], len(row.spans), row.kept) for row in cleaned
    ) == to_multiset(expected_byte_dedup(ROWS, length))


@pytest.mark.parametrize("operator", [remove_seen_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_substring_dedup_queries_match_reference(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        queries.seen_passages(spark, input_dir), queries.PASSAGE_DEDUP_SQL, input_dir
    )
    expected = expected_byte_dedup(read_stored_rows(input_dir), 200)
    assert to_multiset(queries.repeated_bytes(spark, input_dir)) == to_multiset(
        (*row[:4], sha256(row[4])) for row in expected
    )
