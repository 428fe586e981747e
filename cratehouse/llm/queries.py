"""Predefined queries that run each corpus operator on a folder of tables, reducing texts, ids and spans to digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cratehouse.llm.bpe import round_trip
from cratehouse.llm.columns import SPACE, WORD, normalize_whitespace
from cratehouse.llm.embedding_dedup import cluster_embeddings
from cratehouse.llm.language import identify_languages, train_language_model
from cratehouse.llm.mixing import cyclic_weights, mix_sources
from cratehouse.llm.quality import SYMBOL, evaluate_quality
from cratehouse.llm.secret_scan import BASE_RULES, Ledger, scan_secrets
from cratehouse.llm.simhash import simhash_groups
from cratehouse.llm.substring_dedup import remove_seen_passages
from cratehouse.llm.suffix_dedup import remove_repeated_bytes
from cratehouse.llm.vocabulary import Vocabulary, load_vocabulary
from cratehouse.llm.warc import read_archive, write_archive
from cratehouse.runtime import create_scratch_folder
from cratehouse.sources.inputs import input_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
N_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(input_path(data_dir, name))


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to encode the corpus from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_report(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token count, the digests of its token ids and decoded text, and the packed ids."""
    decoded = round_trip(docs.select("doc_id", "text"), vocabulary)
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests, "token_ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, and return the records read back from it."""
    archive_dir = create_scratch_folder(spark)
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[n:n + 4])::INTEGER] FOR n IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_report(read_table(spark, data_dir), load_corpus_vocabulary()).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with round-robin source weights of 5, 2, 1."""
    mixed = mix_sources(read_table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    selected_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", selected_words, "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after per-source boilerplate removal."""
    verdicts = evaluate_quality(read_table(spark, data_dir))
    return verdicts.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


_WITH_WORDS_SQL = f"""
WITH texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
lists AS (SELECT *, regexp_extract_all(text, '{WORD}') AS words FROM texts),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM lists)"""

QUALITY_VERDICTS_SQL = f"""{_WITH_WORDS_SQL},
triples AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(line, '{WORD}') AS line_words,
        regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, n_docs, unnest(string_split(text, chr(10))) AS line
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS n_docs FROM texts))
    WHERE len(line_words) > 0
), removals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup, count(*) FILTER (common) AS n_lines,
        sum(len(line_words)) FILTER (common) AS n_gone
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) > greatest(5, 0.005 * n_docs) AS common
        FROM lines
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '{SPACE}', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '{SYMBOL}')) AS n_symbols, coalesce(n_dup, 0) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(n_gone, 0) <= n_words AS kept, 2 * coalesce(n_gone, 0) > n_words AS depleted,
    coalesce(n_gone, 0)::BIGINT AS n_removed_words, coalesce(n_lines, 0) AS n_removed_lines
FROM lists LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts and a digest for the base rules, plus the spans of all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, data_dir), Ledger(spark, create_scratch_folder(spark))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS linked FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT reach.vec_id, linked FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = component_id AS kept
FROM reach GROUP BY vec_id"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash over three-word shingles, linking pairs with a Hamming distance of at most 3."""
    groups = simhash_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == HELD_OUT_FOLD
    docs = read_table(spark, data_dir).withColumn(
        "held_out", coalesce(is_held_out, lit(False))
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def seen_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that occur in an earlier document, and summarise the result per document."""
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return remove_seen_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


PASSAGE_DEDUP_SQL = f"""{_WITH_WORDS_SQL},
runs AS (
    SELECT *, if(count(*) OVER ahead = 50, array_to_string(list(word) OVER ahead, ' '), NULL) AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, bool_or(is_seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_seen FROM runs)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and summarise the result per document."""
    summary = [
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", *summary
    )
