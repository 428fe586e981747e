"""Load byte-level BPE vocabularies, with an optional end-of-word suffix, from ``tokenizers`` JSON files."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from cratehouse.llm.pair_index import MergeTable
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

# Default byte-level pre-tokenizer pattern, used when the tokenizer file doesn't specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in byte-level tokens. The rest map to consecutive code points from 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Encoding and decoding tables, stored as arrays that are cheap to serialize to tasks.

    ``byte_ids`` has two rows: each byte's token ID within a piece, and at the end of a piece. ``spellings`` maps each
    token ID to its decoded bytes, and ``separator`` is inserted between decoded tokens.
    """

    merges: MergeTable
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    special_pattern: regex.Pattern
    normalizers: list[Callable[[str], str]]
    piece_pattern: regex.Pattern
    spellings: pa.Array
    separator: bytes

    def pieces(self, text: str) -> list[str | int]:
        """Pre-tokenize ``text`` into normalized pieces and special token IDs. Merges apply only within a piece."""
        pretokens = []
        for i, segment in enumerate(self.special_pattern.split(text)):
            if i % 2:
                pretokens.append(self.special_ids[segment])
            else:
                for normalize in self.normalizers:
                    segment = normalize(segment)
                pretokens += self.piece_pattern.findall(segment)
        return pretokens


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file, raising ``ValueError`` for any unsupported setting that would affect token IDs."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    _require(model["type"] == "BPE", f"a {model['type']} model")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require(not model.get(option), option)
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        _require(
            not any(token[option] for token in added_tokens),
            f"an added token with {option}",
        )

    vocab = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    _require(
        not any(" " in token for token in special_ids), "an added token with a space"
    )
    alphabet = _byte_level_alphabet()
    suffixes = ("", model.get("end_of_word_suffix") or "")
    _require(
        all(char + suffix in vocab for char in alphabet for suffix in suffixes),
        "a byte without a token",
    )
    longest_first = sorted(special_ids, key=len, reverse=True)
    return Vocabulary(
        merges=_build_merge_table(model["merges"], vocab),
        byte_ids=np.array(
            [[vocab[char + suffix] for char in alphabet] for suffix in suffixes],
            np.int32,
        ),
        special_ids=special_ids,
        special_pattern=regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ),
        normalizers=[
            _build_normalizer(step)
            for step in _get_steps(config["normalizer"], "normalizers")
        ],
        piece_pattern=_build_pretokenizer_pattern(
            _get_steps(config["pre_tokenizer"], "pretokenizers")
        ),
        spellings=_build_decode_table(vocab, special_ids, config["decoder"]),
        separator=b"" if config["decoder"] else b" ",
    )


def _require(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(
            f"This tokenizer file isn't supported, because it has {feature}."
        )


def _byte_level_alphabet() -> list[str]:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _build_merge_table(merges: list, vocab: dict[str, int]) -> MergeTable:
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    table = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int32,
    ).reshape(-1, 3)
    ranks = np.arange(len(table))
    token_ranks = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(token_ranks, table[:, 2], ranks)
    _require(
        (token_ranks[table[:, :2]] < ranks[:, None]).all(),
        "a merge that ranks before one that makes its parts",
    )
    return MergeTable(table)


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # Lowercase each character independently; str.lower() alone would use the word-final form of sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        _require(
            step["pattern"] == {"Regex": r"\s+"} and step["content"] == " ",
            "a replacement of more than spacing",
        )
        whitespace_pattern = regex.compile(r"\s+")
        return lambda text: whitespace_pattern.sub(" ", text)
    _require(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"a {step['type']} normalizer"
    )
    return partial(unicodedata.normalize, step["type"])


def _build_pretokenizer_pattern(steps: list[dict]) -> regex.Pattern:
    step_types = [step["type"] for step in steps]
    _require(
        step_types in (["ByteLevel"], ["Split", "ByteLevel"]),
        f"the pre-tokenizers {step_types}",
    )
    *split, byte_level = steps
    _require(not byte_level["add_prefix_space"], "a prefix space")
    _require(byte_level["use_regex"] != bool(split), "no split pattern or two")
    if not split:
        return regex.compile(BYTE_LEVEL_PATTERN)
    _require(
        split[0]["behavior"] == "Removed" and split[0]["invert"],
        "a split that keeps more than its matches",
    )
    pattern = regex.compile(split[0]["pattern"]["Regex"])
    _require(not pattern.groups, "a split pattern with capturing groups")
    _require(
        not any(
            " " in piece.lstrip() for piece in pattern.findall("a a 1 1 . . a . 1 a")
        ),
        "pieces of two words",
    )
    return pattern


def _build_decode_table(
    vocab: dict[str, int], special_ids: dict[str, int], decoder: dict | None
) -> pa.Array:
    """Build the lookup table from token ID to bytes. Without a decoder, a token decodes to its vocabulary string."""
    _require(
        not decoder or decoder["type"] == "ByteLevel", "a decoder that isn't byte-level"
    )
    byte_map = {ord(char): byte for byte, char in enumerate(_byte_level_alphabet())}
    table = {
        id_: token.translate(byte_map).encode("latin-1") if decoder else token.encode()
        for token, id_ in vocab.items()
    }
    table |= {id_: token.encode() for token, id_ in special_ids.items()}
    return pa.array([table.get(id_, b"") for id_ in range(max(table) + 1)], pa.binary())
