from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from cratehouse.llm.scratch import store
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df, generate_text, words

CLEAN_DOCS = [
    (n, generate_text(n, 300, lang), lang, f"s{n % 3}", 7)
    for n, lang in enumerate(["aa", "bb"] * 15)
]
# Dummy password, used only for testing.
DOC_WITH_SECRET = (40, f"{generate_text(40, 80)} password=hunter22 end", "aa", "s0", 7)
UNLABELLED_DOC = (41, generate_text(41, 80, "bb"), None, None, None)
UNKNOWN_LANGUAGE_DOCS = [(50, None), (51, ""), (52, "1 2 3"), (53, "汉字 漢字")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, *CLEAN_DOCS[1][1:]),
    (61, CLEAN_DOCS[2][1].upper().replace(" ", "\n"), "aa"),
    (None, *CLEAN_DOCS[3][1:]),
]


def test_each_stage_transforms_previous_stage_output(spark):
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            DOC_WITH_SECRET,
            UNLABELLED_DOC,
            *UNKNOWN_LANGUAGE_DOCS,
            *DUPLICATE_DOCS,
        ],
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert not stage_outputs or docs_df.columns == DOCUMENTS_SCHEMA.names
        docs_df = store(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, redacted, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in identified) == Counter(
        row[0]
        for row in [*CLEAN_DOCS, DOC_WITH_SECRET, UNLABELLED_DOC, *DUPLICATE_DOCS]
    )
    assert sorted(deduplicated) == [*CLEAN_DOCS, DOC_WITH_SECRET, UNLABELLED_DOC]
    redacted_text = f"{generate_text(40, 80)} [REDACTED] end"
    assert sorted(redacted) == [
        *CLEAN_DOCS,
        (40, redacted_text, "aa", "s0", len(redacted_text)),
        UNLABELLED_DOC,
    ]

    words_per_source = Counter()
    for row in mixed:
        words_per_source[row.source] += len(words(row.text))
    words_per_weight = (sum(len(words(row.text)) for row in redacted) - 3 * 80) / 8
    assert set(mixed) <= set(redacted) and words_per_source[None] == 3 * 80
    assert all(
        abs(words_per_source[f"s{i}"] - weight * words_per_weight) <= 150
        for i, weight in enumerate((5, 2, 1))
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded)


def test_empty_input_returns_no_rows_and_retains_only_stage_outputs(
    spark, tmp_path, shared_folder
):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(list(shared_folder.iterdir())) == len(corpus_pipeline.PIPELINE_STAGES)
