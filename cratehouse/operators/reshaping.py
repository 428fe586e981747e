"""Union, upsert and unpivot helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.runtime import create_local_df
from cratehouse.schemas import FEATURES, TEXT, schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates`` plus the rows of ``target`` whose key is not in ``updates``."""
    return updates.unionByName(target.join(updates, list(keys), "left_anti"))


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, so Spark computes them in a single action."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def unpivot_features(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str] = FEATURES,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot features to long format with ``id_cols``, the ``feature`` name and its value, keeping null values."""
    return df.unpivot(list(id_cols), list(features), "feature", value_col)


def pad_with_labels(
    df: DataFrame, label_col: str, labels: Sequence[str | None]
) -> DataFrame:
    """Add a row of nulls for each label, so that grouping by ``label_col`` includes labels with no data."""
    return union_all(
        [df, create_local_df(df.sparkSession, zip(labels), schema(**{label_col: TEXT}))]
    )
