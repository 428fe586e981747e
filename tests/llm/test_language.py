import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex

from cratehouse.llm import queries
from cratehouse.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

EXAMPLES = [
    *(
        (seed, generate_text(seed, 100, lang), lang)
        for seed in range(5)
        for lang in ("aa", "bb")
    ),
    *((None, text, "aa") for text in EDGE_CASE_TEXTS[:3]),
    (20, "unlabelled words teach nothing", None),
]


def features(word: str, ngram_size: int) -> list[str]:
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) + 1 - ngram_size)
        ]
        if ngram_size
        else [word]
    )


def expected_prediction(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, example, lang in EXAMPLES[:10]:
        for n in range(5):
            counts[lang, n].update(
                feature for word in example.split() for feature in features(word, n)
            )

    def score_word(word: str, lang: str) -> float:
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, n)
                if counts["aa", n][feature] + counts["bb", n][feature]
            ]:
                frequencies = [
                    counts[lang, n][feature] / counts[lang, n].total()
                    for feature in known_features
                ]
                return fmean(
                    math.log(max(frequency / 1e-7, 1)) for frequency in frequencies
                )
        return 0.0

    if not (tokens := regex.findall(r"\p{L}+", (text or "").lower())):
        return "und", 0.0
    likelihoods = {
        lang: math.exp(fmean(score_word(word, lang) for word in tokens))
        for lang in ("aa", "bb")
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / (
        sum(likelihoods.values()) + 1
    )


def test_predictions_match_reference_ngram_backoff(spark):
    texts = [
        *EDGE_CASE_TEXTS[:5],
        "1 2 . !",
        "́",
        "汉字",
        "xxßxx",
        "KA, ki!ka",
        "kakikutatitunani",
        "berg ka unlabelled",
    ]
    texts += [generate_text(50, 30, "aa"), generate_text(51, 3000, "bb")]
    model = train_language_model(make_documents_df(spark, EXAMPLES))
    result = identify_languages(
        make_documents_df(spark, [(1, text) for text in texts * 2]), model
    ).collect()
    assert len(result) == 2 * len(texts) and result[0].verdict == "extra"
    for row in result:
        lang, score = expected_prediction(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score)), row.text


def test_model_respects_max_entries_and_still_predicts_correctly(spark):
    model = train_language_model(make_documents_df(spark, EXAMPLES), max_entries=200)
    assert (
        0
        < sum(len(rows) for table in model.tables for rows, _ in table.by_language)
        <= 200
    )
    held_out_df = make_documents_df(
        spark,
        [
            (seed, generate_text(seed, 8, lang), lang)
            for seed in range(50, 70)
            for lang in ("aa", "bb")
        ],
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(held_out_df, model).collect()
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, [(1, "word")]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicted_languages_query_is_accurate_on_held_out_documents(spark, sample_dir):
    lang_by_id = {row[0]: row[2] for row in read_stored_rows(sample_dir)}
    result = queries.predicted_languages(spark, sample_dir).collect()
    assert len(result) == len(lang_by_id) and all(0 <= row.score <= 1 for row in result)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert (
        fmean(row.lang_pred == lang_by_id[row.doc_id] for row in result if row.held_out)
        >= 0.97
    )
