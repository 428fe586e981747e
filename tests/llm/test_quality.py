import re
from collections import Counter

from cratehouse.llm import queries
from cratehouse.llm.quality import (
    QualityThresholds,
    evaluate_quality,
    remove_boilerplate,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    coverage_mask,
    make_documents_df,
    generate_text,
    run_and_assert_native_plan,
    read_stored_rows,
    sliding_windows,
    words,
)
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

QUALITY_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept n_removed_words".split()
BOILERPLATE_TEXT = generate_text(99, 50)
ROWS = [
    *(
        (n, f"{generate_text(n, 60)}\n\nPage {n}  of\tthe SITE\r", None, "six")
        for n in range(6)
    ),
    *(
        (
            10 + n,
            f"{generate_text(n, 60)}\npage 1 of the site\npage 1 of the site",
            None,
            "five",
        )
        for n in range(5)
    ),
    *(
        (20 + n, f"{BOILERPLATE_TEXT}\n{generate_text(n, 47 + n)}", None, None)
        for n in range(6)
    ),
    *((30 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(None, generate_text(7, 50), None, "repeated")] * 7,
    (40, generate_text(8, 49)),
    (41, "a a a a"),
    (42, "a b c x a b c <b>|#*$%& ab c x"),
    (43, f"{generate_text(1, 20)} {generate_text(2, 40)} {generate_text(1, 20)}"),
    (44, f"{generate_text(1, 20)} {generate_text(2, 39)} {generate_text(1, 20)}"),
    (45, "x\n \n \nx\nx \nx\n"),
    (46, generate_text(3, 60_000)),
]


def expected_quality_rows(
    rows: list[tuple], thresholds: QualityThresholds = QualityThresholds()
) -> list[tuple]:
    def normalize_lines(text: str) -> list[str]:
        return [
            re.sub("[0-9]+", "0", " ".join(words(line)).lower())
            for line in text.split("\n")
            if words(line)
        ]

    docs = [(row[0], row[1] or "", row[3] if len(row) > 3 else None) for row in rows]
    host_doc_counts = Counter(host for _, _, host in set(docs))
    line_doc_counts = Counter(
        (host, line)
        for _, text, host in set(docs)
        for line in set(normalize_lines(text))
    )
    result = []
    for doc_id, text, host in docs:
        tokens = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        counts = Counter(trigrams := sliding_windows(tokens, 3))
        n_repeated = sum(
            coverage_mask(
                len(tokens),
                (i for i, trigram in enumerate(trigrams) if counts[trigram] > 1),
                3,
            )
        )
        max_docs = max(
            thresholds.max_line_docs, thresholds.max_line_share * host_doc_counts[host]
        )
        n_removed = sum(
            len(words(line))
            for line in normalize_lines(text)
            if line_doc_counts[host, line] > max_docs
        )
        failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
        metrics = (
            len(tokens),
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        result.append(
            (
                doc_id,
                *metrics,
                n_repeated,
                failed,
                not failed and 2 * n_removed <= len(tokens),
                n_removed,
            )
        )
    return result


def test_quality_results_match_brute_force_at_threshold_boundaries(spark):
    result = (
        evaluate_quality(make_documents_df(spark, ROWS))
        .select(QUALITY_COLUMNS)
        .collect()
    )
    assert to_multiset(result) == to_multiset(expected_quality_rows(ROWS))
    by_id = {row.doc_id: row for row in result}
    assert [by_id[doc_id].n_removed_words for doc_id in (0, 10, None)] == [5, 0, 0]
    assert [by_id[doc_id].kept for doc_id in (22, 23, 40, None, 44, 43)] == [
        False,
        True,
    ] * 3


def test_boilerplate_line_must_also_exceed_max_line_share(spark):
    thresholds = QualityThresholds(max_line_docs=1, max_line_share=0.5)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert to_multiset(
            evaluate_quality(make_documents_df(spark, ROWS), thresholds).select(
                QUALITY_COLUMNS
            )
        ) == to_multiset(expected_quality_rows(ROWS, thresholds))


def test_removes_only_boilerplate_from_passing_documents(spark):
    cleaned = remove_boilerplate(make_documents_df(spark, ROWS)).collect()
    texts = {row.doc_id: row.text for row in cleaned}
    assert (
        len(cleaned) == sum(row[7] for row in expected_quality_rows(ROWS))
        and cleaned[0].key == "extra"
    )
    assert (texts[0], texts[10], texts[23]) == (
        f"{generate_text(0, 60)}\n",
        ROWS[6][1],
        generate_text(3, 50),
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0


def test_quality_verdicts_query_matches_reference_and_sql(spark, sample_dir):
    quality_df = run_and_assert_native_plan(queries.quality_verdicts, spark, sample_dir)
    assert to_multiset(quality_df.select(QUALITY_COLUMNS)) == to_multiset(
        expected_quality_rows(read_stored_rows(sample_dir))
    )
    assert_matches_sql(quality_df, queries.QUALITY_VERDICTS_SQL, sample_dir)
