"""BPE encoding and decoding using a pair occurrence index, without a shuffle.

Each task splits its partition into blocks, deduplicates each block's pieces, and merges them all at once with a
:class:`~cratehouse.llm.pair_index.PairIndex`. Token ids are stored as packed little-endian 32-bit integers, a format
that trainers read directly and that Spark transfers as a single value instead of element by element.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cratehouse.llm.arrays import (
    BLOCK_BYTES,
    iter_blocks,
    array_from_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
)
from cratehouse.llm.pair_index import PairIndex
from cratehouse.llm.vocabulary import Vocabulary
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

TOKEN_ID = np.dtype("<u4")
TOKEN_IDS = StructField("token_ids", BinaryType())
TEXT = StructField("text", StringType())


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each row's ``text`` with its packed ``token_ids`` and token count, ``n_tokens``.

    The ids match the ``tokenizers`` library with no inserted tokens, truncation or padding; special tokens that appear
    in the text get their own ids. Null is treated as an empty string and produces no tokens. Rows are encoded
    independently, including duplicates. Other columns pass through unless their names collide with the output columns.
    ``block_bytes`` sets how much text shares one index; it trades memory for speed and never affects the ids.
    """
    input_df = docs.drop("token_ids", "n_tokens")
    schema = StructType([*input_df.drop("text").schema, TOKEN_IDS])
    return _with_token_count(
        input_df.mapInArrow(partial(_encode_batches, vocabulary, block_bytes), schema)
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding each row's ``token_ids``, including special tokens.

    A byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD. Without a decoder, the token strings
    are joined with spaces. Null or empty ids decode to an empty string; an unknown id raises an error.
    """
    input_df = encoded_df.drop("text")
    return input_df.mapInArrow(
        partial(_decode_batches, vocabulary), StructType([*input_df.schema, TEXT])
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply :func:`encode_documents` then :func:`decode_documents`, in one Python worker per task instead of two."""

    def encode_then_decode(batches: Batches) -> Batches:
        return _decode_batches(
            vocabulary, _encode_batches(vocabulary, block_bytes, batches)
        )

    input_df = docs.drop("token_ids", "n_tokens")
    return _with_token_count(
        input_df.mapInArrow(
            encode_then_decode,
            StructType([*input_df.drop("text").schema, TOKEN_IDS, TEXT]),
        )
    )


def ids_as_array(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an array of integers."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        return _unpack_token_ids(packed)

    return unpack(token_ids)


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (octet_length("token_ids") / TOKEN_ID.itemsize).cast("long")
    )


def _encode_batches(
    vocabulary: Vocabulary, block_bytes: int, batches: Batches
) -> Batches:
    for block in iter_blocks(batches, "text", block_bytes):
        yield block.append_column(
            "token_ids", _encode(vocabulary, block["text"])
        ).drop_columns("text")


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for block in iter_blocks(batches, "token_ids"):
        yield block.append_column("text", _decode(vocabulary, block["token_ids"]))


def _build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _concat_list_groups(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, group_offsets: np.ndarray
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them within each group delimited by ``group_offsets``."""
    selected = lists.take(indices)
    return _build_list_array(
        selected.offsets.to_numpy()[group_offsets], selected.values
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    data, text_offsets = flatten_to_bytes(texts)
    # A space after a visible character is always a piece boundary, so chunks can be pre-tokenized independently.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = array_from_bytes(data, chunk_offsets).dictionary_encode()
    # Arrow would otherwise retain its freed buffers while NumPy, which can't reuse them, builds the index.
    pa.default_memory_pool().release_unused()

    chunk_token_ids = _encode_chunks(
        vocabulary, chunks.dictionary.to_numpy(zero_copy_only=False)
    )
    ids = _concat_list_groups(
        chunk_token_ids, chunks.indices, np.searchsorted(chunk_offsets, text_offsets)
    )
    return array_from_bytes(
        ids.values.to_numpy().astype(TOKEN_ID),
        ids.offsets.to_numpy() * TOKEN_ID.itemsize,
        pa.binary(),
    )


def _encode_chunks(vocabulary: Vocabulary, chunks: np.ndarray) -> pa.ListArray:
    index_by_piece = defaultdict(count().__next__)
    indices, n_pieces = [], []
    for pieces in map(vocabulary.pieces, chunks):
        indices += map(index_by_piece.__getitem__, pieces)
        n_pieces.append(len(pieces))
    return _concat_list_groups(
        _encode_pieces(vocabulary, list(index_by_piece)),
        np.array(indices, np.int32),
        lengths_to_offsets(n_pieces),
    )


def _encode_pieces(vocabulary: Vocabulary, pieces: list[str | int]) -> pa.ListArray:
    """Encode each piece as token ids. A special token becomes a single-symbol piece, so it is never merged."""
    special_ids = {
        index: piece for index, piece in enumerate(pieces) if isinstance(piece, int)
    }
    data, offsets = flatten_to_bytes(
        pa.array(
            [" " if isinstance(piece, int) else piece for piece in pieces], pa.string()
        )
    )
    symbols = vocabulary.byte_ids[0][data]
    ends = offsets[1:] - 1
    symbols[ends] = vocabulary.byte_ids[1][data[ends]]
    symbols[ends[list(special_ids)]] = list(special_ids.values())
    ids, id_offsets = PairIndex(vocabulary.merges, symbols, offsets).merge_all()
    return _build_list_array(id_offsets, ids)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_to_bytes(packed)
    return _build_list_array(
        offsets // TOKEN_ID.itemsize, data.view(TOKEN_ID).astype(np.int32)
    )


def _decode(vocabulary: Vocabulary, packed: pa.Array) -> pa.Array:
    ids = _unpack_token_ids(packed)
    text_bytes = pc.binary_join(
        _build_list_array(ids.offsets, vocabulary.spellings.take(ids.values)),
        vocabulary.separator,
    )
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )
