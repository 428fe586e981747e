import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cratehouse.llm import queries
from cratehouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
    simhash,
    connected_component_ids,
    read_stored_rows,
)

BASE_TEXT = generate_text(0, 400)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "two words",
    "x y z x",
    BASE_TEXT.upper(),
    *(f"{BASE_TEXT} {generate_text(n, n)}" for n in range(1, 40)),
]
ROWS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (None, BASE_TEXT),
    (99, generate_text(1, 70_000)),
]


def find_pairs_within_hamming_distance(
    fingerprints: list[int], max_bits: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits
    ]


def expected_simhash_rows(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [simhash(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            connected_component_ids(
                ids, find_pairs_within_hamming_distance(fingerprints, 3)
            ),
        )
    )


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_near_duplicate_pairs_form_same_components_as_brute_force(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr("cratehouse.llm.simhash.VARIANTS_PER_PASS", 300_000)
    rng = random.Random(max_bits)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 + 2**62 + 2**31}
    for _ in range(300):
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            base_hash,
            base_hash
            ^ sum(
                1 << bit for bit in rng.sample(range(64), max_bits + rng.randint(0, 1))
            ),
        }
    sorted_fingerprints = sorted(fingerprints)
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.array(sorted_fingerprints, np.uint64).view(np.int64)})
    )
    pairs = find_near_duplicate_pairs(
        nodes_df, len(sorted_fingerprints), max_bits
    ).collect()
    edges = [
        [sorted_fingerprints.index(node % 2**64) for node in pair] for pair in pairs
    ]
    assert connected_component_ids(
        sorted_fingerprints, edges
    ) == connected_component_ids(
        sorted_fingerprints,
        find_pairs_within_hamming_distance(sorted_fingerprints, max_bits),
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    groups = simhash_groups(make_documents_df(spark, ROWS)).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    ) == to_multiset(expected_simhash_rows(ROWS))


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {component for _, _, component in expected_simhash_rows(ROWS)}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_simhash_duplicates_query_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected_simhash_rows(
            read_stored_rows(sample_dir)
        )
    ]
    assert to_multiset(queries.simhash_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )
