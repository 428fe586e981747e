import json
import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from cratehouse.llm import queries
from cratehouse.llm.bpe import decode_documents, encode_documents, ids_as_array
from cratehouse.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
    sha256,
    read_stored_rows,
)

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *"a a e t h S 1 ! . ' é ß İ Σ ς 😀 汉 ² ǅ ﬁ Å".split(),
    *[" ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1f", "\x85", "́", "̸", "가"],
    *[
        "'s",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(letters * n for letters in ("a", "ab", "!", "ha", " ") for n in (2, 3, 7, 1001)),
    *("".join(random.Random(seed).choices(FRAGMENTS, k=30)) for seed in range(400)),
    generate_text(0, 50_000, "bb"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, block_bytes", [(WORD_ENDS, 1), (WORD_ENDS, 1 << 20), (BYTE_LEVEL, 5000)]
)
def test_encode_and_decode_match_tokenizers_library(spark, name, block_bytes):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    vocabulary = load_vocabulary(tokenizer_path(name))
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[3])]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), vocabulary, block_bytes=block_bytes
    )
    result = (
        decode_documents(encoded_df, vocabulary)
        .withColumn("ids", ids_as_array("token_ids"))
        .collect()
    )
    assert len(result) == len(rows)
    for row in result:
        text = TEXTS[3 if row.doc_id is None else row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.rank) == (ids, len(ids), "extra"), text
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)
        assert name != BYTE_LEVEL or row.text == text


def test_truncated_multibyte_character_decodes_to_replacement_character(spark):
    vocabulary = load_vocabulary(tokenizer_path(BYTE_LEVEL))
    encoded_df = encode_documents(make_documents_df(spark, [(1, "😀")]), vocabulary)
    truncated_df = encoded_df.withColumn("token_ids", substring("token_ids", 1, 4))
    assert decode_documents(truncated_df, vocabulary).first().text == "�"


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.token_report(
            make_documents_df(spark, []), queries.load_corpus_vocabulary()
        ).count()
        == 0
    )


def test_load_vocabulary_rejects_add_prefix_space(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="prefix space"):
        load_vocabulary(tmp_path / "other.json")


def test_tokenized_documents_query_matches_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_ENDS))
    expected = []
    for doc_id, text, *_ in read_stored_rows(sample_dir):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            tokenizer.decode(ids, skip_special_tokens=False)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.tokenized_documents(spark, sample_dir)) == to_multiset(
        expected
    )
