"""Regression of popularity on audio features with artist, genre and year fixed effects.

Artist effects, whose number grows with the data, are absorbed by demeaning every variable within artist
(Frisch-Waugh-Lovell). The remaining system has one unknown per genre and year and is solved by a matrix-free block
Krylov method: each iteration multiplies a block of directions by the system matrix in Spark. Iteration stops when the
basis spans all unknowns or the explained variance converges, which takes two passes for 100 to 200 unknowns.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from cratehouse.functions.predicates import all_not_null
from cratehouse.functions.statistics import varies
from cratehouse.models.moments import RANK_TOLERANCE, Moments, has_full_rank
from cratehouse.operators.joins import lookup_join
from cratehouse.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    register_module_by_value,
)
from cratehouse.schemas import DOUBLE, FEATURES, LONG, TEXT, schema

register_module_by_value(__name__)

VARIABLES = (*FEATURES, "popularity")
FACTORS = ("artist_key", "genre", "year")
EXTRA_DIRECTIONS = 121
CONVERGENCE_TOLERANCE = 1e-15
EFFECTS_SCHEMA = schema(feature=TEXT, coefficient=DOUBLE, n=LONG)


def adjusted_feature_effects(
    tracks: DataFrame, extra_directions: int = EXTRA_DIRECTIONS
) -> DataFrame:
    """Estimate each feature's coefficient in popularity points per unit; all null if the fit is rank-deficient.

    ``extra_directions`` increases the block size so that fewer passes are needed; it doesn't change the result.
    """
    spark = tracks.sparkSession
    complete_df = materialize(tracks.select("track_id", *FACTORS, *VARIABLES)).filter(
        all_not_null(*FACTORS, *VARIABLES)
    )
    levels = array(
        *[
            concat(lit(f"{factor} "), col(factor).cast(TEXT))
            for factor in ("genre", "year")
        ]
    )
    with_levels_df = complete_df.withColumn("levels", levels)
    demeaned_df = _demean_by_artist(with_levels_df)
    moments, level_sums, terms_df = run_concurrently(
        spark,
        lambda: Moments.of(demeaned_df, VARIABLES),
        lambda: demeaned_df.withColumn("level", explode("levels"))
        .groupBy("level")
        .sum(*VARIABLES)
        .toArrow(),
        lambda: materialize(_rank_one_terms(with_levels_df)),
    )
    coefficients = [None] * len(FEATURES)
    if has_full_rank(moments.correlation[:-1, :-1]):
        level_names, *sums = level_sums.sort_by("level").columns
        scaled_sums = np.column_stack(sums) * moments.scale
        explained = _explained_cross_products(
            terms_df,
            level_names.combine_chunks(),
            scaled_sums,
            extra_directions,
            moments.n,
        )
        residual_covariance = moments.correlation - explained / moments.n
        if has_full_rank(residual_covariance[:-1, :-1]):
            standardized_coefficients = np.linalg.solve(
                residual_covariance[:-1, :-1], residual_covariance[:-1, -1]
            )
            coefficients = (
                standardized_coefficients * moments.scale[:-1] * moments.deviation[-1]
            )
    return create_local_df(
        spark,
        [(*estimate, moments.n) for estimate in zip(FEATURES, coefficients)],
        EFFECTS_SCHEMA,
    )


def _demean_by_artist(df: DataFrame) -> DataFrame:
    """Subtract the artist mean from each variable, giving exactly 0 where it is constant within the artist."""
    means = struct(
        *[when(varies(col(name)), avg(name)).alias(name) for name in VARIABLES]
    )
    artist_means_df = materialize(df.groupBy("artist_key").agg(means.alias("mean")))
    demeaned_columns = {
        name: coalesce(col(name) - col("mean")[name], lit(0.0)) for name in VARIABLES
    }
    return (
        lookup_join(df, artist_means_df, ["artist_key"], spread_by=["track_id"])
        .withColumns(demeaned_columns)
        .drop("mean")
    )


def _rank_one_terms(df: DataFrame) -> DataFrame:
    """Decompose the system matrix into weighted outer products of sparse vectors, given by ``levels`` and ``counts``.

    Each (genre, year) pair contributes a positive term for its tracks, and each artist a negative term for its mean.
    """
    genre_year_terms_df = df.groupBy("levels").agg(
        lit([1, 1]).alias("counts"), count("*").alias("weight")
    )
    level_counts_df = (
        df.select("artist_key", explode("levels").alias("level"))
        .groupBy("artist_key", "level")
        .count()
    )
    # The collected list is bounded: an artist has at most one entry per genre and year, regardless of track count.
    entries = collect_list(struct("level", "count"))
    n_tracks = F.sum("count") / 2
    artist_terms_df = level_counts_df.groupBy("artist_key").agg(
        entries["level"], entries["count"], -1 / n_tracks
    )
    return genre_year_terms_df.union(artist_terms_df.drop("artist_key"))


def _explained_cross_products(
    terms_df: DataFrame,
    levels: pa.Array,
    sums: np.ndarray,
    extra_directions: int,
    n_rows: int,
) -> np.ndarray:
    """Compute the part of the variables' cross products explained by the factor levels, which may be collinear."""
    scale = 1 / np.sqrt(
        _multiply_by_matrix(
            terms_df.filter(col("weight") > 0), levels, np.ones((len(levels), 1))
        )
    )
    sums, explained = sums * scale, np.zeros((sums.shape[1],) * 2)
    basis = products = np.empty((len(levels), 0))
    block = np.hstack(
        [
            sums / np.sqrt(n_rows),
            np.random.default_rng(0).normal(size=(len(levels), extra_directions)),
        ]
    )
    while (block := _orthonormalize_block(block, basis)).size:
        product = scale * _multiply_by_matrix(terms_df, levels, scale * block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        block = product
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        is_nonzero = eigenvalues > RANK_TOLERANCE
        projected = (
            sums.T
            @ basis
            @ eigenvectors[:, is_nonzero]
            / np.sqrt(eigenvalues[is_nonzero])
        )
        previous_explained = explained
        explained = projected @ projected.T
        if np.trace(explained - previous_explained) < CONVERGENCE_TOLERANCE * n_rows:
            break
    return explained


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against ``basis``, dropping dependent directions. A second pass removes rounding error."""
    for _ in range(2):
        singular_vectors, singular_values, _ = np.linalg.svd(
            block - basis @ (basis.T @ block), full_matrices=False
        )
        block = singular_vectors[:, singular_values > RANK_TOLERANCE]
    return block


def _multiply_by_matrix(
    terms_df: DataFrame, levels: pa.Array, block: np.ndarray
) -> np.ndarray:
    """Multiply the matrix defined by ``terms_df`` by ``block``, which has one row per level."""
    partials_df = terms_df.mapInArrow(
        partial(_compute_partial_product, levels, block), "entry long, value double"
    )
    entries = partials_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(entries["entry"], entries["value"], block.size).reshape(
        block.shape
    )


def _compute_partial_product(
    levels: pa.Array, block: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero entries of one partition's contribution to the matrix product."""
    product = np.zeros(block.shape)
    for batch in batches:
        level_idx = pc.index_in(batch["levels"].flatten(), levels).to_numpy()
        term_idx = np.repeat(np.arange(len(batch)), batch["levels"].value_lengths())
        counts = batch["counts"].flatten().to_numpy()
        weights = batch["weight"].to_numpy()
        for column, direction in enumerate(block.T):
            projections = (
                np.bincount(term_idx, counts * direction[level_idx], len(batch))
                * weights
            )
            product[:, column] += np.bincount(
                level_idx, counts * projections[term_idx], len(levels)
            )
    entries = np.flatnonzero(product)
    yield pa.record_batch({"entry": entries, "value": product.flat[entries]})
