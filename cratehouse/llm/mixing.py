"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

A source whose target is 2.3 times its size contributes two guaranteed copies of every document, plus a sample of 0.3
times its words. To draw the sample, documents are ranked by their random odds divided by their inclusion odds, and the
lowest ranks are selected until the sample size is reached. The sampling plan has one row per source and is computed
from document sizes alone; the texts are never sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    least,
    lit,
    log1p,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cratehouse.llm.columns import null_to_empty, unpack_row, pack_row, word_count
from cratehouse.llm.scratch import store, materialize_with_sum
from cratehouse.operators.joins import lookup_join
from cratehouse.operators.numbering import add_row_numbers

# Takes one row per ``source`` with its ``source_size``, and adds a non-negative ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

RANDOM_BITS = 52


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources, including the null source, get ``default``."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = coalesce(
        try_element_at(weight_map.cast("map<string, double>"), col("source")),
        lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [asc_nulls_last("source")], "place", after=-1
        )
        return numbered.withColumn(
            "weight", get(lit(list(map(float, weights))), col("place") % len(weights))
        )

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A budget of ``total_share`` times the corpus word count is allocated to the sources by weight. Each target is capped
    at ``max_copies`` times the source size and the excess is redistributed. The number of words selected from a source
    is within half a document of its target.

    Within a source, the odds of being sampled are proportional to ``priority``, an expression over ``size`` and the
    columns of ``docs`` such as a quality score. The default, the logarithm of the size, mildly prefers whole documents
    to fragments. A document whose priority isn't positive gets only the guaranteed copies.

    Sampling uses a hash of ``seed``, ``doc_id`` and ``text``, so it is deterministic across reruns and retries.
    Duplicate rows each count towards the target and get the same result. Null is treated as a regular source. Null and
    blank texts get zero copies. Input columns with the same names as the added columns are overwritten.
    """
    sized_docs = docs.withColumn("size", word_count(null_to_empty("text")))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - RANDOM_BITS)
        + 0.5
    ) / 2.0**RANDOM_BITS
    candidates = sized_docs.select(
        pack_row(),
        # Null struct fields compare as equal, so wrapping the source in a struct gives a null-safe join key.
        struct("source").alias("pool"),
        "size",
        (uniform / (1 - uniform)).alias("random_odds"),
        (log1p("size") if priority is None else priority)
        .cast("double")
        .alias("priority"),
    )
    sizes, total_size = materialize_with_sum(candidates.drop("row"), col("size"))
    quotas = store(
        _compute_quotas(sizes, weighting, total_share * total_size, max_copies)
    )
    plan = store(
        quotas.join(
            _compute_cutoffs(_with_pareto_rank(sizes, quotas, sizes)), "pool", "left"
        )
    )

    is_sampled = col("rank").isNotNull() & (struct("bucket", "rank") <= col("cutoff"))
    copies = when(
        col("size") > 0, col("certain") + when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    added_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return _with_pareto_rank(candidates, plan, sizes).select(
        unpack_row(docs, **added_columns, copies=copies.cast("int"))
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row returned by :func:`mix_sources` ``copies`` times, numbering the repeats in ``copy``."""
    return mixed.withColumn(
        "copy", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )


def _compute_quotas(
    sizes: DataFrame, weighting: Weighting, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target and split it into guaranteed copies (``certain``) and words ``to_sample``."""
    totals = sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = store(weighting(totals.withColumn("source", col("pool.source"))))
    max_target = col("source_size") * float(max_copies)
    target = least(
        max_target, col("weight") * _solve_words_per_weight(sources, max_target, budget)
    )
    guaranteed_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    to_sample = target - guaranteed_copies * col("source_size")
    quota_columns = [
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        to_sample.alias("to_sample"),
    ]
    return sources.select("pool", "source_size", "n_docs", *quota_columns)


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Find the words per unit of weight at which the capped targets sum to the budget.

    Uses water-filling: the level rises on each iteration until no further source reaches its cap.
    """
    level, weight = 0.0, col("weight")
    while True:
        is_capped = max_target <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_target)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_pareto_rank(df: DataFrame, quotas: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the source's quota, the Pareto ``rank``, and a ``bucket`` that bins ranks into about sqrt(n) ordered ranges."""
    joined = lookup_join(
        df, quotas, ["pool"], spread_by=["random_odds"], keys_like=sizes
    )
    inclusion_odds = col("priority") * try_divide(
        "to_sample", col("source_size") - col("to_sample")
    )
    is_eligible = nanvl(inclusion_odds, lit(0.0)) > 0
    ranked = joined.withColumn(
        "rank", when(is_eligible, try_divide("random_odds", inclusion_odds))
    )
    return ranked.withColumn("bucket", floor(-sqrt("n_docs") / (1 + col("rank"))))


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the last bucket and rank included in each source's sample.

    A running total over the buckets finds the one where the sample size is reached, and a second running total covers
    only that bucket. Neither processes much more than the square root of a source's rows, which avoids task skew.
    """

    def with_remaining_quota(df: DataFrame, order_by: str) -> DataFrame:
        preceding_words = F.sum("size").over(
            Window.partitionBy("pool").orderBy(order_by)
        ) - col("size")
        return df.withColumn("to_sample", col("to_sample") - preceding_words)

    eligible = ranked.filter(col("rank").isNotNull())
    buckets = eligible.groupBy("pool", "to_sample", "bucket").agg(
        F.sum("size").alias("size")
    )
    sampled_buckets = with_remaining_quota(buckets, "bucket").filter(
        col("to_sample") > 0
    )
    last_buckets = sampled_buckets.groupBy("pool").agg(
        F.max("bucket").alias("bucket"), F.min("to_sample").alias("to_sample")
    )

    boundary_rows = eligible.drop("to_sample").join(
        store(last_buckets), ["pool", "bucket"]
    )
    ranks = boundary_rows.groupBy("pool", "to_sample", "bucket", "rank").agg(
        F.sum("size").alias("size")
    )
    last_rank = F.max(
        when(col("size") <= 2 * col("to_sample"), col("rank")).otherwise(-1.0)
    )
    cutoff = struct(F.max("bucket").alias("bucket"), last_rank.alias("rank"))
    return (
        with_remaining_quota(ranks, "rank").groupBy("pool").agg(cutoff.alias("cutoff"))
    )
