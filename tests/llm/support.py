"""Small corpora, and brute-force versions of the operators. All texts and credentials are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cratehouse.llm.scratch import store
from tests.support import recorded_plans

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch berg ö ung ver ß ei ch".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b\x1cc d\x85e",
    "ÉCOLE Σ İ 😀 汉字 \x00 ￿",
    "1 2 . !",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key node rank size copies target blob path findings content anchor digest scope start kept score verdict "
    "token_ids n_words place payload shard _salt"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding extra columns to expose name collisions."""
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_and_assert_native_plan(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Materialize a query and assert its plans have no Python UDFs, RDD scans, or Cartesian or nested loop joins."""
    with recorded_plans(spark) as plans:
        result = store(query(spark, data_dir))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
    return result


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens: list | bytes, window_size: int) -> list[Hashable]:
    hashable_tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [
        hashable_tokens[start : start + window_size]
        for start in range(len(tokens) - window_size + 1)
    ]


def coverage_mask(n_tokens: int, starts: Iterable[int], window_size: int) -> list[bool]:
    mask = [False] * n_tokens
    for start in starts:
        mask[start : start + window_size] = [True] * window_size
    return mask


def count_runs(mask: list[bool]) -> int:
    return sum(is_set for is_set, _ in groupby(mask))


def connected_component_ids(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[src]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits)
        ),
        2,
    )
