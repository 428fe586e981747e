"""Data quality metrics for the silver and gold layers, and quality gates that fail a job on invalid keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from cratehouse.functions.predicates import all_of, any_of
from cratehouse.functions.statistics import percentage, total
from cratehouse.operators.key_filters import split_duplicate_candidates
from cratehouse.operators.reshaping import combine_summaries, union_all, pad_with_labels
from cratehouse.operators.star import FACT_DIMENSIONS, StarSchema
from cratehouse.schemas import UNIT_FEATURES, VALID_RANGES

PROFILED_COLUMNS = ("track_id", "year", "genre", "country", *VALID_RANGES)

# Load metrics that must be 0, mapped to the descriptions used in failure messages.
BLOCKING_LOAD_MEASURES = {
    "duplicate_track_sk": "duplicate track keys",
    **{
        f"orphan_{dimension.name}": f"orphan {dimension.name} keys"
        for dimension in FACT_DIMENSIONS
    },
}


class QualityGateError(ValueError):
    """Raised when data fails a quality check that downstream stages rely on."""


def out_of_range(*fields: str) -> Column:
    """Check whether any field is outside its inclusive valid range. NaN is flagged; nulls are not."""
    return any_of(~col(field).between(*VALID_RANGES[field]) for field in fields)


def violates_contract() -> Column:
    """Check whether a track has a null ID or an out-of-range value."""
    return isnull("track_id") | out_of_range(*VALID_RANGES)


def find_contract_violations(tracks: DataFrame) -> DataFrame:
    """Return one row per track and out-of-range field, with the value and the track's violation count."""
    checks = [
        when(
            out_of_range(field),
            struct(lit(field).alias("field"), col(field).cast("double").alias("value")),
        )
        for field in VALID_RANGES
    ]
    checked = tracks.select("track_id", array_compact(array(*checks)).alias("broken"))
    violations = checked.select(
        "track_id", inline_outer("broken"), size("broken").alias("n_broken")
    )
    return violations.filter(isnotnull("field"))


def compute_key_metrics(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_null`` and ``n_surplus`` (rows minus distinct keys, so it includes nulls)."""
    return df.agg(
        F.count("*").alias("n_rows"),
        count_if(isnull(key)).alias("n_null"),
        (F.count("*") - count_distinct(key)).alias("n_surplus"),
    )


def run_key_checks(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Check each layer for null and duplicate track IDs. Return one row per check instead of raising on failure."""

    def build_check(name: str, metric_col: str) -> Column:
        return struct(
            lit(name).alias("check_name"), col(metric_col).alias("violations")
        )

    checks = inline(
        array(
            build_check("null_track_id", "n_null"),
            build_check("duplicate_track_id", "n_surplus"),
        )
    )
    results = union_all(
        compute_key_metrics(df, "track_id").select(lit(name).alias("layer"), checks)
        for name, df in layers.items()
    )
    return results.withColumn("passed", col("violations") == 0)


def validate_track_ids(tracks: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any track ID is null or duplicated."""
    metrics = compute_key_metrics(tracks, "track_id").first()
    raise_on_bad_ids(metrics.n_null, metrics.n_surplus)


def raise_on_bad_ids(n_null: int, n_duplicate: int) -> None:
    """Raise :class:`QualityGateError` if either count is nonzero, checking nulls before duplicates."""
    for count, kind in ((n_null, "null"), (n_duplicate, "duplicate")):
        if count:
            raise QualityGateError(f"Found {count} {kind} track ids.")


def compute_quality_metrics(matched_tracks: DataFrame) -> DataFrame:
    """Profile the matched tracks in one row: counts, year range, duplicates, nulls, violations and origin coverage.

    Distinct track IDs are counted separately to shuffle only that column and avoid expanding rows.
    """
    profile = matched_tracks.agg(
        F.count("*").alias("n_rows"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        count_distinct("genre").alias("n_genres"),
        lit(None).cast("long").alias("duplicate_ids"),
        *[
            count_if(isnull(name)).alias(f"null_{name}")
            for name in ("track_id", "popularity", "genre", "year")
        ],
        count_if(out_of_range("popularity")).alias("bad_popularity"),
        count_if(out_of_range(*UNIT_FEATURES)).alias("bad_features"),
        count_if(violates_contract()).alias("invalid_rows"),
        F.count("country").alias("with_country"),
        percentage(F.count("country"), F.count("*")).alias("country_pct"),
    )
    return combine_summaries(
        profile,
        compute_key_metrics(matched_tracks, "track_id").select(
            col("n_surplus").alias("duplicate_ids")
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null statistics and, if numeric, min, max and range violations, in one scan."""

    def profile_column(field: StructField) -> Column:
        name, null_value = field.name, lit(None)
        numeric_value = (
            col(name) if isinstance(field.dataType, NumericType) else null_value
        ).cast("double")
        n_null = count_if(isnull(name))
        return struct(
            lit(name).alias("column_name"),
            n_null.alias("n_null"),
            percentage(n_null, F.count("*")).alias("null_pct"),
            F.min(numeric_value).alias("lowest"),
            F.max(numeric_value).alias("highest"),
            (
                count_if(out_of_range(name))
                if name in VALID_RANGES
                else null_value.cast("long")
            ).alias("n_out_of_range"),
        )

    return df.agg(array(*map(profile_column, df.schema)).alias("columns")).select(
        inline("columns")
    )


def count_orphan_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row counting, per foreign key column, the fact rows whose non-null key is missing from its dimension.

    The fact table is scanned once and matched to the dimension keys by aggregation, so hot keys cause no skew.
    """
    fact_keys = fact.unpivot([], list(dimensions), "column", "key").withColumn(
        "is_member", lit(False)
    )
    dim_keys = [
        dim_df.select(lit(column), column, lit(True))
        for column, dim_df in dimensions.items()
    ]
    by_key = union_all(
        [fact_keys, *(keys.toDF(*fact_keys.columns) for keys in dim_keys)]
    ).groupBy("column", "key")
    key_counts = by_key.agg(
        F.count("*").alias("n"), F.max("is_member").alias("is_member")
    )
    orphans = key_counts.filter(isnotnull("key") & ~col("is_member"))
    return orphans.agg(
        *[
            total(when(col("column") == column, col("n"))).alias(column)
            for column in dimensions
        ]
    )


def compute_load_metrics(star: StarSchema) -> DataFrame:
    """Return one row with gold table row counts, duplicate and orphan fact key counts, and a ``passed`` flag."""
    fact = star.fact_track
    all_rows = union_all(
        df.select(
            lit(name).alias("table"), *(["genre_sk"] if name == "fact_track" else [])
        )
        for name, df in star._asdict().items()
    )
    n_null_genre = count_if((col("table") == "fact_track") & isnull("genre_sk")).alias(
        "null_genre_sk"
    )
    row_counts = [
        count_if(col("table") == name).alias(f"{name}_rows") for name in star._fields
    ]
    duplicates = compute_key_metrics(fact, "track_sk").select(
        col("n_surplus").alias("duplicate_track_sk")
    )
    dimensions = {
        dimension.surrogate_key: getattr(star, dimension.table)
        for dimension in FACT_DIMENSIONS
    }
    orphans = count_orphan_keys(fact, dimensions).toDF(
        *[f"orphan_{dimension.name}" for dimension in FACT_DIMENSIONS]
    )
    passed = all_of(col(metric) == 0 for metric in BLOCKING_LOAD_MEASURES)
    metrics = combine_summaries(
        all_rows.agg(*row_counts, n_null_genre), duplicates, orphans
    )
    return metrics.select(
        *metrics.drop("null_genre_sk").columns, "null_genre_sk", passed.alias("passed")
    )


def describe_load_failures(metrics: Row) -> list[str]:
    """Return a message for each failed check in a row from :func:`compute_load_metrics`."""
    return [
        f"{metrics[name]} {description}"
        for name, description in BLOCKING_LOAD_MEASURES.items()
        if metrics[name]
    ]


def count_rows_and_keys(
    datasets: Mapping[str, tuple[DataFrame, str]], label: str = "dataset"
) -> DataFrame:
    """Return ``n_rows`` and distinct non-null ``n_keys`` per dataset, given as ``{name: (df, key_column)}``."""
    keys = union_all(
        df.select(
            lit(name).alias(label),
            col(key).cast("string").alias("key"),
            lit(1).alias("row"),
        )
        for name, (df, key) in datasets.items()
    )
    # Shuffle only potential duplicates; keys known to be unique are counted map-side.
    duplicate_candidates, unique_keys = split_duplicate_candidates(keys, [label, "key"])
    key_counts = (
        duplicate_candidates.groupBy(label, "key")
        .agg(F.count("*").alias("row"))
        .unionByName(unique_keys)
    )
    by_dataset = pad_with_labels(key_counts, label, list(datasets)).groupBy(label)
    return by_dataset.agg(
        total(col("row")).alias("n_rows"), F.count("key").alias("n_keys")
    )
