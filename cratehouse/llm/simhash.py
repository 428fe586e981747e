"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` have a midpoint within half that radius of both. Each distinct
fingerprint therefore emits its variants within half the radius, and shuffling by variant co-locates similar
fingerprints. Variants keep all 64 bits, so unrelated documents don't collide regardless of corpus size. There are also
no hot keys: a variant can only be emitted by the fingerprints in its own Hamming ball.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    greatest,
    inline,
    least,
    lit,
    xxhash64,
)

from cratehouse.llm.columns import array_literal, null_to_empty, unpack_row, pack_row
from cratehouse.llm.groups import with_component_ids
from cratehouse.llm.scratch import store, materialize_with_sum, compute_num_partitions
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.ranking import first_row_per_key
from cratehouse.operators.reshaping import union_all
from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

BITS = 64
# The value of each bit in a two's complement long.
BIT_VALUES = [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15
VARIANTS_PER_TASK = 4_000_000
VARIANTS_PER_PASS = 64_000_000
# A variant's parity bits under these masks assign it to a pass, so there are at most eight passes.
PASS_MASKS = (0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F)


def simhash_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected when they differ in at most ``max_bits`` bits, with no false negatives. ``component_id``
    is the smallest ID in the connected component, and is null only if the component has no non-null ID. Null and blank
    texts have fingerprint zero and are matched like any other text. Duplicate rows are preserved. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = store(
        docs.select(
            "doc_id", fingerprint(null_to_empty("text"), shingle_words).alias("node")
        )
    )
    nodes, n_nodes = materialize_with_sum(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = store(
        with_component_ids(
            nodes, find_near_duplicate_pairs(nodes.select("node"), n_nodes, max_bits)
        )
    )
    joined = lookup_join(fingerprints, components, ["node"], spread_by=["doc_id"])
    return joined.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the document with the smallest ID in each :func:`simhash_groups` cluster, preserving all columns.

    Rows that share a ``doc_id`` are deduplicated to one row, and rows with a null ``doc_id`` are dropped.
    """
    groups = simhash_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    canonical_ids = store(
        groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    )
    canonical_docs = docs.select("doc_id", pack_row()).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return first_row_per_key(canonical_docs, ["doc_id"], [xxhash64("row.text")]).select(
        unpack_row(docs)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lowercased, and duplicates are counted. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_pairs(
    nodes: DataFrame, n_nodes: int, max_bits: int
) -> DataFrame:
    """Find verified near-duplicate pairs among the distinct fingerprints in ``node``.

    The result has the same connected components as the full set of pairs within ``max_bits``. The smallest fingerprint
    whose Hamming ball contains a variant is within ``max_bits`` of every other fingerprint that emits it. Using it as
    the hub of a star graph yields one pair per member instead of all pairs.

    The variants take more space than the texts, so large corpora are shuffled in multiple passes. Each pass handles a
    subset of the variants and frees its disk space before the next. A pair may appear in more than one pass.
    """
    ball = _hamming_ball_flips(max_bits // 2)
    boundary = _hamming_boundary_flips(max_bits // 2 + 1) if max_bits % 2 else []
    n_variants = n_nodes * (len(ball) + len(boundary) // 2)
    pass_masks = PASS_MASKS[: (n_variants // VARIANTS_PER_PASS).bit_length()]
    n_passes = 2 ** len(pass_masks)
    n_tasks = compute_num_partitions(
        nodes.sparkSession, n_variants // n_passes, VARIANTS_PER_TASK
    )
    partitioned = nodes.repartition(n_tasks, "node")
    node = col("node")

    # Parity is linear under XOR, so a fingerprint's parity bits determine which flips produce variants in a given pass.
    node_parity = sum(
        (
            bit_count(node.bitwiseAND(mask)) % 2 * 2**n
            for n, mask in enumerate(pass_masks)
        ),
        lit(0),
    )

    def generate_variants(flips: list[dict], pass_id: int) -> DataFrame:
        flips_by_parity = [[] for _ in range(n_passes)]
        for flip in flips:
            flip_parity = sum(
                (flip["mask"] & mask).bit_count() % 2 * 2**n
                for n, mask in enumerate(pass_masks)
            )
            flips_by_parity[flip_parity ^ pass_id].append(flip)
        flip_lookup = array_literal(
            flips_by_parity, "array<array<struct<mask: long, if_set: long>>>"
        )
        exploded = partitioned.select(node, inline(flip_lookup[node_parity])).filter(
            "(node & if_set) = if_set"
        )
        return exploded.select(
            node, node.bitwiseXOR(col("mask")).alias("variant")
        ).repartition(n_tasks, "variant")

    def find_verified_pairs(pass_id: int) -> DataFrame:
        hubs = (
            generate_variants(ball, pass_id)
            .groupBy("variant")
            .agg(F.min(node).alias("hub"))
        )
        collisions = (
            generate_variants(ball + boundary, pass_id)
            .join(hubs.hint("shuffle_hash"), "variant")
            .filter(node != col("hub"))
        )
        pairs = collisions.select(
            greatest(node, "hub").alias("one"), least(node, "hub").alias("other")
        ).distinct()
        return pairs.filter(bit_count(col("one").bitwiseXOR(col("other"))) <= max_bits)

    return union_all(store(find_verified_pairs(pass_id)) for pass_id in range(n_passes))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int(np.packbits(votes > 0, bitorder="little").view("<i8")[0])


def _hamming_ball_flips(radius: int) -> list[dict]:
    """Return all masks that flip at most ``radius`` bits."""
    return [
        {"mask": sum(bits), "if_set": 0}
        for size in range(radius + 1)
        for bits in combinations(BIT_VALUES, size)
    ]


def _hamming_boundary_flips(n_bits: int) -> list[dict]:
    """Return the flip masks one bit beyond the Hamming ball.

    An odd distance has no exact midpoint, so one fingerprint must flip an extra bit. At most a quarter of these flips
    are needed. Over half of the differing bits always fall in the same 32-bit half, and since the fingerprints differ
    in each of them, only the one with the lowest of those bits set needs to apply the flip.
    """
    halves = (BIT_VALUES[: BITS // 2], BIT_VALUES[BITS // 2 :])
    return [
        {"mask": sum(bits), "if_set": bits[0]}
        for half in halves
        for bits in combinations(half, n_bits)
    ]
