"""Tests for the skew-resistant operators: row numbering, top rows per key, salted joins and connected components."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    spark_partition_id,
    when,
)

from cratehouse.operators.components import connected_components
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.numbering import add_row_numbers, add_running_total
from cratehouse.operators.ranking import first_row_per_key, sample_rows
from cratehouse.operators.worklists import batch_track_ids
from cratehouse.runtime import create_local_df
from cratehouse.schemas import TEXT, schema
from tests.support import (
    LARGE_DATA_SETTINGS,
    physical_plan,
    raw_tracks,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    values = [None, *(f"{i:04d}" for i in range(2000))]
    df = create_local_df(
        spark, zip(Random(0).sample(values, len(values))), schema(value=TEXT)
    )
    numbered_df = add_row_numbers(df, [asc_nulls_last("value")], "number", after=10)
    assert collect_sorted_rows(numbered_df) == list(
        enumerate([*values[1:], None], start=11)
    )
    assert len(numbered_df.inputFiles()) > 1 and "SinglePartition" not in physical_plan(
        numbered_df
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).withColumn("weight", col("id") % 7).repartition(5)
    expected = list(enumerate(accumulate(i % 7 for i in range(500))))
    assert (
        collect_sorted_rows(
            add_running_total(df, ["id"], "weight", "total"), "id", "total"
        )
        == expected
    )


def test_batches_preserve_file_order_with_many_duplicates(spark):
    indexes = sorted([*range(51), *[20] * 30])
    raw_df = raw_tracks(
        spark, *[{"row_idx": index, "track_id": f"t{index}"} for index in indexes]
    ).repartition(6)
    batches = [
        [f"t{index}" for index in indexes[start : start + 40]] for start in (0, 40, 80)
    ]
    assert collect_sorted_rows(batch_track_ids(raw_df)) == [
        (n, len(ids), ",".join(ids)) for n, ids in enumerate(batches)
    ]


def test_first_row_per_key_applies_partial_limit_before_shuffle(spark):
    result_df = first_row_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")]
    )
    map_side_plan = physical_plan(result_df).split("Exchange")[1]
    assert "WindowGroupLimit" in map_side_plan and "Partial" in map_side_plan
    assert collect_sorted_rows(result_df) == [(98, 0), (99, 1)]


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    sampled = collect_sorted_rows(sample_rows(spark.range(100_000), "id", 2500))
    assert len(set(sampled)) == 2500
    assert sum(row_id for (row_id,) in sampled) / 2500 == pytest.approx(
        50_000, abs=4 * 28_868 / 50
    )
    assert sampled == collect_sorted_rows(
        sample_rows(spark.range(100_000).repartition(3), "id", 2500)
    )
    assert sampled != collect_sorted_rows(
        sample_rows(spark.range(100_000), "id", 2500, seed=1)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_balances_hot_and_null_keys_without_changing_results(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    skewed_df = spark.range(60_000).withColumn("key", join_key)
    lookup_df = (
        spark.range(900)
        .groupBy(col("id").alias("key"))
        .agg(F.max(-col("id")).alias("value"))
    )
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], spread_by=["id"], how=how, rows_per_salt=1000
    )

    expected = collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    assert collect_sorted_rows(joined_df) == expected
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(expected) / 4


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


GRAPHS = {
    "chain": [(node, node + 1) for node in range(600)],
    "hub": [(node, 0) for node in range(400)]
    + [(1000, 1001), (1001, 1000), (2000, 2000)],
    "random": [tuple(Random(seed).sample(range(900), 2)) for seed in range(600)],
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_merge_across_chunks(spark, shape):
    edges = [(f"{src:04d}", f"{dst:04d}") for src, dst in GRAPHS[shape]]
    components_df = connected_components(
        create_local_df(spark, edges, schema(a=TEXT, b=TEXT)), edges_per_chunk=50
    )
    actual = [
        nodes
        for _, nodes in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, reference_connected_components(edges))
    )
