"""A many-to-one join that handles skewed join keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cratehouse.runtime import create_local_df, materialize
from cratehouse.schemas import INT, LONG, schema

SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000
# Matches query plan operators that shuffle or call Python, which are too expensive to recompute for a sample.
EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[\s:+-]*(Aggregate|Window|Join|Sort|Repartition|MapInArrow|ArrowEvalPython)",
    re.MULTILINE,
)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    scan_twice: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, with the same result as a plain left or inner join.

    If the lookup is within the session's broadcast threshold, Spark broadcasts it and ``df`` isn't shuffled. Above the
    threshold, the rows of each hot key, including null, are salted by a hash of ``spread_by``, and only those keys'
    lookup rows are replicated for each salt. AQE skew join handling can't be relied on here: Spark skips it when the
    lookup is the result of an aggregation on the join key, as most lookups are.

    Hot keys are estimated by sampling ``keys_like``, a plain scan with a similar key distribution. If it is omitted,
    ``df`` is sampled instead, and is materialized first if its plan is expensive so that it is computed only once.

    With ``scan_twice``, hot keys aren't salted: the lookup rows of at most ``MAX_HOT_KEYS`` frequent keys are broadcast
    to one scan of ``df``, and a second scan shuffles only the remaining keys. This suits wide rows and a narrow lookup.
    """
    if fits_broadcast(lookup) or fits_broadcast(df):
        return df.join(lookup, list(on), how)
    if keys_like is None:
        keys_like = df = materialize(df) if _has_expensive_plan(df) else df
    frequent_keys = _estimate_hot_keys(keys_like, on, rows_per_salt)
    hot_keys = [
        (key_hash, n_salts) for key_hash, n_salts in frequent_keys if n_salts > 1
    ]
    if not hot_keys:
        return df.join(lookup, list(on), how)
    if scan_twice:
        return _broadcast_join_hot_keys(
            df, lookup, on, how, [key_hash for key_hash, _ in frequent_keys]
        )

    salt_counts = broadcast(
        create_local_df(df.sparkSession, hot_keys, schema(_key_hash=LONG, _n_salts=INT))
    )
    is_hot = xxhash64(*on) == col("_key_hash")
    n_salts = coalesce("_n_salts", lit(1))
    row_salt = pmod(xxhash64(*spread_by), n_salts).cast("int")
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    salted = df.join(salt_counts, is_hot, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    replicated_lookup = lookup.join(salt_counts, is_hot, "left").select(
        *lookup.columns, exploded_salts.alias("_salt")
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _has_expensive_plan(df: DataFrame) -> bool:
    return bool(
        EXPENSIVE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
    )


def _broadcast_join_hot_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, key_hashes: list[int]
) -> DataFrame:
    hot_keys = broadcast(
        create_local_df(df.sparkSession, zip(key_hashes), schema(_key_hash=LONG))
    )
    reusable_lookup = materialize(lookup) if _has_expensive_plan(lookup) else lookup

    def filter_keys(table: DataFrame, join_type: str) -> DataFrame:
        return table.join(hot_keys, xxhash64(*on) == col("_key_hash"), join_type)

    hot_joined = filter_keys(df, "left_semi").join(
        broadcast(filter_keys(reusable_lookup, "left_semi")), list(on), how
    )
    return hot_joined.unionByName(
        filter_keys(df, "left_anti").join(reusable_lookup, list(on), how)
    )


def _estimate_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> list[tuple[int, int]]:
    """Return the hashes and salt counts of the most frequent keys. The estimate affects only partition balance."""
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_per_salt = rows_per_salt * SAMPLE_FRACTION
    counts = (
        df.select(*on).sample(SAMPLE_FRACTION, seed=0).groupBy(xxhash64(*on)).count()
    )
    frequent_keys = (
        counts.filter(col("count") > min(sampled_per_salt, 1))
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [
        (key_hash, min(math.ceil(count / sampled_per_salt), max_salts))
        for key_hash, count in frequent_keys
    ]
