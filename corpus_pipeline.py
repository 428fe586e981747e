"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
materialized to Parquet and read back, so losing an executor recomputes at most part of one stage. The stage's
intermediate tables are then deleted, so only one stage's intermediates occupy disk at a time.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUTS OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cratehouse.llm.language import identify_languages, train_language_model
from cratehouse.llm.mixing import cyclic_weights, mix_sources, explode_copies
from cratehouse.llm.queries import (
    SOURCE_WEIGHTS,
    load_corpus_vocabulary,
    read_table,
    token_report,
)
from cratehouse.llm.scratch import materialize_with_cleanup
from cratehouse.llm.secret_scan import Ledger, redact_findings, scan_secrets
from cratehouse.llm.simhash import drop_near_duplicates
from cratehouse.runtime import build_session, create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep those scoring above ``MIN_LANGUAGE_SCORE``.

    Documents whose text is null or has no letters are dropped, and the result is empty if no document has a label.
    Retained rows, labelled or not, are unchanged.
    """
    predictions = identify_languages(
        docs.select(DOCUMENT_COLUMNS), train_language_model(docs)
    )
    return predictions.filter(col("score") > MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates with SimHash, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_bits=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No rows are dropped, and clean rows are unchanged."""
    scanned = scan_secrets(
        docs.select(DOCUMENT_COLUMNS), Ledger(spark, create_scratch_folder(spark))
    )
    redacted = scanned.withColumn("text", redact_findings(col("text"), col("findings")))
    n_chars = when(size("findings") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times and keeps its id."""
    mixed = mix_sources(docs.select(DOCUMENT_COLUMNS), cyclic_weights(SOURCE_WEIGHTS))
    return explode_copies(mixed).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as token ids, with digests of the ids and of the decoded text."""
    return token_report(docs, load_corpus_vocabulary())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
