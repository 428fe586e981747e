import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cratehouse.llm import queries
from cratehouse.llm.secret_scan import (
    BASE_RULES,
    Ledger,
    Rule,
    redact_findings,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    run_and_assert_native_plan,
    sha256,
    read_stored_rows,
)
from tests.support import LARGE_DATA_SETTINGS, settings

# All credentials in this file are dummy values for testing.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X" * 16
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀é {HEX} {HEX[:-1]} {HEX.upper()} {ACCESS} {ACCESS[:-1]} AKIA{ACCESS}",
    f"TOKEN = \"{HEX}\" and Api_Key:'abcdef' but passwd=short, secret  =  {ACCESS}",
    'token: token : swallowed; toKen=abcdefg; password\t=abcdefg; apikey"=a+/_.=-',
    f"{HEX} é " * 5000,
]


def expected_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(scanned_df) -> list[tuple]:
    return [(row.doc_id, *map(tuple, row.findings)) for row in scanned_df.collect()]


def test_returns_findings_for_every_row_and_records_each_blob_once(spark, tmp_path):
    rows = [*enumerate(TEXTS), (7, TEXTS[8]), (7, TEXTS[8]), (None, TEXTS[7])]
    with settings(spark, LARGE_DATA_SETTINGS):
        scanned_df = scan_secrets(
            make_documents_df(spark, rows), Ledger(spark, str(tmp_path)), BASE_RULES
        )
        assert to_multiset(collect_findings(scanned_df)) == to_multiset(
            (doc_id, *expected_base_spans(text)) for doc_id, text in rows
        )
    assert Ledger(spark, str(tmp_path)).entries().count() == len(
        {text or "" for text in TEXTS}
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path))
    pin_rule = Rule("pin", r"\d{4}")
    updated_pin_rule = Rule("pin", r"\d{3}")
    word_rule = Rule("word", "hush")

    def scan(texts: list[str], *rules: Rule) -> tuple[list, int]:
        result = sorted(
            collect_findings(
                scan_secrets(make_documents_df(spark, enumerate(texts)), ledger, rules)
            )
        )
        return result, ledger.entries().agg(F.sum(size("scanned"))).first()[0]

    assert scan(["hush 1234"], pin_rule, word_rule) == (
        [(0, ("word", 0, 4), ("pin", 5, 9))],
        2,
    )
    (tmp_path / "scan-unfinished").mkdir()
    (tmp_path / "scan-unfinished" / "part-0.parquet").write_text("cut off")
    assert scan(["new", "hush 1234"], updated_pin_rule, word_rule) == (
        [(0,), (1, ("word", 0, 4), ("pin", 5, 8))],
        2 + 3,
    )
    assert scan(["hush 1234"], pin_rule) == ([(0, ("pin", 5, 9))], 5)


def test_redacts_all_findings_and_preserves_other_text(spark, tmp_path):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        None: None,
        "nothing to hide: https://example.org:80/@me": "nothing to hide: https://example.org:80/@me",
        f"😀 token={HEX} é {HEX}": "😀 [REDACTED] é [REDACTED]",
        f"{HEX}{ACCESS}! {ACCESS}{HEX}!": "[REDACTED][REDACTED]! [REDACTED]!",
        f"a {private_key} b ghp_{'x' * 36} c eyJxxxxxxxx.yyyyyyyy.zzzzzzzz": "a [REDACTED] b [REDACTED] c [REDACTED]",
        "ftp://me:pw@example.org": "ftp:[REDACTED]example.org",
    }
    scanned_df = scan_secrets(
        make_documents_df(spark, enumerate(cases)), Ledger(spark, str(tmp_path))
    )
    assert (
        dict(
            scanned_df.select(
                "text", redact_findings(col("text"), col("findings"))
            ).collect()
        )
        == cases
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        scan_secrets(make_documents_df(spark, []), Ledger(spark, str(tmp_path))).count()
        == 0
    )


def test_secret_findings_query_matches_reference(spark, sample_dir):
    result = {
        row.doc_id: row
        for row in run_and_assert_native_plan(
            queries.secret_findings, spark, sample_dir
        ).collect()
    }
    for doc_id, text, *_ in read_stored_rows(sample_dir):
        spans, row = expected_base_spans(text), result.pop(doc_id)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        assert row[1:5] == (*counts, sha256(",".join(span_strings))) and set(
            span_strings
        ) <= set(row.spans.split(","))
    assert not result
