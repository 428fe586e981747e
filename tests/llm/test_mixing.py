import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from cratehouse.llm import queries
from cratehouse.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    explode_copies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    run_and_assert_native_plan,
    read_stored_rows,
    words,
)
from tests.support import LARGE_DATA_SETTINGS, settings

N_DOCS = {"Z": 2, "a": 400, "b": 90, "é": 25, "😀": 60, "￿": 70, None: 50}
SOURCES = [source for source, n_docs in N_DOCS.items() for _ in range(n_docs)]
ROWS = [
    *(
        (doc_id, "w " * random.Random(doc_id).randint(1, 60), None, source)
        for doc_id, source in enumerate(SOURCES)
    ),
    *((1000 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (2000, None, None, "only blank"),
    (2001, "w " * 5000, None, "b"),
    *[(None, "a repeated row", None, "b")] * 2,
]


def expected_targets(rows: list[tuple]) -> dict[str | None, float]:
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(
    mixed_rows: list[tuple[str | None, object]], input_rows: list[tuple]
) -> None:
    by_source = defaultdict(list)
    for source, row in mixed_rows:
        by_source[source].append(row)
    assert len(mixed_rows) == len(input_rows)
    for source, target in expected_targets(input_rows).items():
        docs = by_source[source]
        source_size = sum(doc.size for doc in docs)
        assert all(
            doc.target == pytest.approx(target) and doc.source_size == source_size
            for doc in docs
        )
        assert (
            abs(sum(doc.size * doc.copies for doc in docs) - target)
            <= max(doc.size for doc in docs) / 2
        )
        assert all(
            abs(doc.copies - target / source_size) < 1 if doc.size else doc.copies == 0
            for doc in docs
        )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    mixed_df = mix_sources(make_documents_df(spark, ROWS), cyclic_weights([5, 2, 1]))
    result = mixed_df.collect()
    assert_meets_targets([(row.source, row) for row in result], ROWS)
    assert {row.copies for row in result if row.source in ("Z", "é")} <= {
        2,
        3,
    } and result[0].rank == "extra"
    assert explode_copies(mixed_df).count() == sum(row.copies for row in result)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert to_multiset(
            mix_sources(
                make_documents_df(spark, ROWS[::-1]).repartition(5),
                cyclic_weights([5, 2, 1]),
            )
        ) == to_multiset(result)


def test_sample_has_fixed_size_and_odds_proportional_to_priority(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "word", None, "a" if doc_id < 8000 else "unwanted")
            for doc_id in range(10_000)
        ],
    )
    priority = when(col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    sampled = (
        mix_sources(
            docs_df, named_weights({"a": 1}), total_share=0.4, priority=priority
        )
        .filter("copies > 0")
        .collect()
    )
    assert len(sampled) == 4000 and {row.source for row in sampled} == {"a"}
    # Sampling odds of 3 and 1/3 give inclusion probabilities of 3/4 and 1/4.
    assert sum(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(3000, abs=80)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), cyclic_weights([1])).count() == 0


def test_source_mix_query_meets_targets(spark, sample_dir):
    rows = read_stored_rows(sample_dir)
    result = run_and_assert_native_plan(queries.source_mix, spark, sample_dir).collect()
    source_by_id = {row[0]: row[3] for row in rows}
    assert_meets_targets([(source_by_id[row.doc_id], row) for row in result], rows)
    assert all(row.taken == row.size * row.copies for row in result)
