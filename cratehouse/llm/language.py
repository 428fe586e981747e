"""Language identification using word frequencies with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known character n-grams, starting with the longest and backing off only if none match. The prediction
is the language with the highest mean word score. Counts cover all examples; only the model's size is bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, lit, log

from cratehouse.llm.arrays import (
    block_slices,
    iter_blocks,
    array_from_bytes,
    flatten_to_bytes,
)
from cratehouse.llm.columns import unpack_row, pack_row
from cratehouse.llm.scratch import store
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
# Sentinel gram length for whole-word features.
WHOLE_WORD = 0
COUNTS_SCHEMA = "lang string, gram_length int, feature string, n long"


class FeatureTable(NamedTuple):
    """A vocabulary of words, or n-grams of one length, with each language's feature indices and gains.

    A gain is the log frequency relative to an unseen feature, so features missing from a language score zero.
    """

    features: pa.Array
    by_language: list[tuple[np.ndarray, np.ndarray]]

    def find(self, features: pa.Array) -> np.ndarray:
        """Return the row index of each feature, or -1 if it is out of vocabulary."""
        return pc.index_in(features, self.features).fill_null(-1).to_numpy()

    def gains(self, language: int) -> np.ndarray:
        """Return one language's gains as a dense array with one entry per feature."""
        rows, gains = self.by_language[language]
        return np.bincount(rows, gains, len(self.features))


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, sorted by name, and one feature table per gram length, with whole words at index 0."""

    languages: list[str]
    tables: list[FeatureTable]


def train_language_model(
    examples_df: DataFrame,
    *,
    longest_gram: int = 4,
    max_entries: int = 1_000_000,
    unseen_frequency: float = 1e-7,
) -> LanguageModel:
    """Train on the word and character n-gram counts of every ``text`` that has a ``lang``, including duplicate rows.

    ``max_entries`` limits the model that is collected and sent to the tasks. It is split equally among languages and
    gram lengths, and each keeps its most frequent features; ties spanning the cutoff are all dropped and use backoff.
    """
    labelled_df = examples_df.select(col("lang").cast("string"), "text").dropna()
    word_counts_df = store(
        _sum_counts(labelled_df.mapInArrow(_count_words, COUNTS_SCHEMA))
    )
    ngram_counts_df = store(
        _sum_counts(
            word_counts_df.mapInArrow(
                partial(_count_ngrams, longest_gram), COUNTS_SCHEMA
            )
        )
    )
    counts_df = word_counts_df.unionByName(ngram_counts_df)
    group_keys = ["lang", "gram_length"]

    # Derive the cutoff from the small histogram of counts to avoid sorting each language's vocabulary.
    histogram_df = store(counts_df.groupBy(*group_keys, "n").count())
    max_per_group = max_entries // max(
        histogram_df.select(*group_keys).distinct().count(), 1
    )
    window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "total": F.sum(col("n") * col("count")).over(window),
            "n_as_frequent": F.sum("count").over(window.orderBy(desc("n"))),
        }
    )
    cutoffs_df = (
        cumulative_df.filter(col("n_as_frequent") <= max_per_group)
        .groupBy(*group_keys, "total")
        .agg(F.min("n").alias("least"))
    )
    top_features_df = lookup_join(
        counts_df, store(cutoffs_df), group_keys, spread_by=["feature"], how="inner"
    ).filter("n >= least")
    gain = greatest(log(col("n") / col("total") / unseen_frequency), lit(0.0))
    return _build_model(
        top_features_df.select(*group_keys, "feature", gain.alias("gain")).toArrow(),
        longest_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text`` and without a shuffle.

    The score is the predicted language's per-word likelihood, normalised over all languages and a "no language" class.
    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the first language by name. Existing columns with the output names are replaced.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict(model, texts[row_slice]) for row_slice in block_slices(texts)]
        )

    prediction_columns = {name: col("verdict")[name] for name in ("lang_pred", "score")}
    return docs.select(pack_row(), predict("text").alias("verdict")).select(
        unpack_row(docs, **prediction_columns)
    )


class _TokenizedBlock(NamedTuple):
    """A block of whitespace-tokenized texts. Each distinct token (a "spelling") is split into words only once."""

    text_of_token: np.ndarray
    spelling_of_token: np.ndarray
    n_spellings: int
    spelling_of_word: np.ndarray
    words: pa.Array

    def sum_by_text(self, word_values: np.ndarray, n_texts: int) -> np.ndarray:
        token_sums = np.bincount(self.spelling_of_word, word_values, self.n_spellings)
        return np.bincount(
            self.text_of_token, token_sums[self.spelling_of_token], n_texts
        )


def _split_words(texts: pa.Array) -> _TokenizedBlock:
    """Split texts into lowercase words: sequences of letters and combining marks with at least one letter."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded_tokens = tokens.flatten().dictionary_encode()
    candidates = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(candidates.flatten(), r"\pL")
    return _TokenizedBlock(
        tokens.value_parent_indices().to_numpy(),
        encoded_tokens.indices.to_numpy(),
        len(candidates),
        candidates.value_parent_indices().filter(has_letter).to_numpy(),
        candidates.flatten().filter(has_letter),
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, pa.Array]:
    """Return the source word indices and character n-grams of ``words``, space-padded except for unigrams."""
    padding = " " if length > 1 else ""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    )
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    word_by_char = np.searchsorted(offsets, char_starts, "right") - 1
    char_offsets = np.append(char_starts, len(data))
    word_indices, ngrams = [], []
    # N-grams taken at a stride of `length` are contiguous, so each shift is a view of the same bytes.
    for shift in range(min(length, len(char_offsets))):
        end_words = word_by_char[shift + length - 1 :: length]
        is_within_word = word_by_char[shift::length][: len(end_words)] == end_words
        word_indices.append(end_words[is_within_word])
        ngrams.append(
            array_from_bytes(data, char_offsets[shift::length]).filter(is_within_word)
        )
    return np.concatenate(word_indices), pa.concat_arrays(ngrams)


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("lang", "gram_length", "feature").agg(
        F.sum("n").alias("n")
    )


def _preaggregate_counts(
    langs: pa.Array, gram_length: int, features: pa.Array, counts: pa.Array
) -> list[pa.RecordBatch]:
    """Sum counts by language and feature within the task, before the shuffle."""
    table = pa.table(
        {"lang": langs.cast(pa.string()), "feature": features, "n": counts}
    )
    sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    lengths = np.full(sums.num_rows, gram_length, np.int32)
    columns = {
        "lang": sums["lang"],
        "gram_length": lengths,
        "feature": sums["feature"],
        "n": sums["n_sum"],
    }
    return pa.table(columns).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for block in iter_blocks(
                [batch.filter(pc.equal(batch["lang"], lang))], "text"
            ):
                tokenized = _split_words(block["text"])
                counts = np.bincount(
                    tokenized.spelling_of_token, minlength=tokenized.n_spellings
                )[tokenized.spelling_of_word]
                yield from _preaggregate_counts(
                    pa.repeat(lang, len(counts)),
                    WHOLE_WORD,
                    tokenized.words,
                    pa.array(counts),
                )


def _count_ngrams(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "feature"):
        for length in range(1, longest_gram + 1):
            word_indices, ngrams = _extract_ngrams(block["feature"], length)
            yield from _preaggregate_counts(
                block["lang"].take(word_indices),
                length,
                ngrams,
                block["n"].take(word_indices),
            )


def _build_model(entries: pa.Table, longest_gram: int) -> LanguageModel:
    languages = sorted(entries["lang"].unique().to_pylist())
    tables = []
    for length in range(longest_gram + 1):
        rows = entries.filter(pc.equal(entries["gram_length"], length))
        features = (
            rows["feature"].cast(pa.string()).combine_chunks().dictionary_encode()
        )
        language_masks = [
            pc.equal(rows["lang"], language).to_numpy() for language in languages
        ]
        by_language = [
            (features.indices.to_numpy()[mask], rows["gain"].to_numpy()[mask])
            for mask in language_masks
        ]
        tables.append(FeatureTable(features.dictionary, by_language))
    return LanguageModel(languages, tables)


def _lookup_with_backoff(
    model: LanguageModel, words: pa.Array
) -> Iterator[tuple[FeatureTable, np.ndarray, np.ndarray]]:
    """Yield each table in backoff order, with the indices of the words first matched in it and their feature rows."""
    rows = model.tables[WHOLE_WORD].find(words)
    yield model.tables[WHOLE_WORD], np.flatnonzero(rows >= 0), rows[rows >= 0]
    unmatched = np.flatnonzero(rows < 0)
    for length in reversed(range(1, len(model.tables))):
        if not len(unmatched):
            return
        word_indices, ngrams = _extract_ngrams(words.take(unmatched), length)
        rows = model.tables[length].find(ngrams)
        yield model.tables[length], unmatched[word_indices[rows >= 0]], rows[rows >= 0]
        unmatched = np.delete(unmatched, word_indices[rows >= 0])


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    tokenized = _split_words(texts)
    n_words = tokenized.sum_by_text(np.ones(len(tokenized.words)), len(texts))
    matches = list(_lookup_with_backoff(model, tokenized.words))
    word_indices = np.concatenate([indices for _, indices, _ in matches])
    n_features = np.maximum(
        np.bincount(word_indices, minlength=len(tokenized.words)), 1
    )

    # The last row is the "no language" class; its gain is zero and it loses every tie.
    mean_gains = np.zeros((len(model.languages) + 1, len(texts)))
    for language in range(len(model.languages)):
        gains = np.concatenate(
            [table.gains(language)[rows] for table, _, rows in matches]
        )
        word_gains = np.bincount(word_indices, gains, len(tokenized.words)) / n_features
        mean_gains[language] = tokenized.sum_by_text(
            word_gains, len(texts)
        ) / np.maximum(n_words, 1)

    best_indices = np.where(
        n_words > 0, mean_gains.argmax(axis=0), len(model.languages)
    )
    score = np.where(
        best_indices < len(model.languages),
        1 / np.exp(mean_gains - mean_gains.max(axis=0)).sum(axis=0),
        0.0,
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(best_indices), pa.array(score)], ["lang_pred", "score"]
    )
