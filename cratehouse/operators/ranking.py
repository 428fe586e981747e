"""Top-k selection, globally or per key, and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64

Columns = Sequence[Column | str]


def top_k_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so even a hot key sends at
    most ``k`` rows per task to its reducer.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def first_row_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key, with all its columns. Safe for hot keys, like :func:`top_k_per_key`."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_k_rows(
    df: DataFrame, order_by: Columns, k: int, rank_by: Columns | None = None
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position`` ordered by ``rank_by``, which defaults to ``order_by``.

    Each task keeps only its local top ``k``, and the ranking window processes at most ``k`` rows.
    """
    position = row_number().over(Window.orderBy(*(rank_by or order_by)))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of exactly ``n`` rows, or all rows if there are fewer.

    Sampling uses a hash of the unique ``key``, so it is stable across repartitioning and task retries.
    """
    return df.orderBy(hash_to_uniform(key, seed), key).limit(n)


def hash_to_uniform(key: str, seed: int = 0) -> Column:
    """Hash a key to a deterministic, uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed), key) / 2.0**64 + 0.5
