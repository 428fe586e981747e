"""Parse incremental catalog deliveries, which arrive as one raw CSV record per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif, when

from cratehouse.functions.csv_records import is_valid_record, split_record
from cratehouse.functions.evaluation import evaluate_once
from cratehouse.schemas import CATALOG_FIELDS

# Values of the status column.
STATUS_OK = "ok"
STATUS_HEADER = "header"
STATUS_MALFORMED = "malformed"

FIELD_POSITIONS = {
    name: position for position, name in enumerate(CATALOG_FIELDS, start=1)
}


def has_status(status: str) -> Column:
    """Check whether a parsed record has the given status."""
    return col("status") == status


def deduplicate_records(deliveries: DataFrame) -> DataFrame:
    """Deduplicate delivered records by ``record_id``. Also works on streaming DataFrames."""
    return deliveries.dropDuplicates(["record_id"])


def parse_records(deliveries: DataFrame) -> DataFrame:
    """Add a ``status`` and the catalog's string fields to each row. Fields are null if empty or the status isn't ok."""
    line, fields = col("line"), col("_fields")
    parsed_fields = when(
        is_valid_record(line, 1 + len(CATALOG_FIELDS)), split_record(line)
    )
    records = deliveries.withColumn("_fields", evaluate_once(parsed_fields))
    is_header = fields[FIELD_POSITIONS["track_id"]] == "track_id"
    status = (
        when(fields.isNull(), STATUS_MALFORMED)
        .when(is_header, STATUS_HEADER)
        .otherwise(STATUS_OK)
    )
    data_fields = when(~is_header, fields)
    empty_string = lit("")
    catalog_cols = [
        nullif(data_fields[position], empty_string).alias(name)
        for name, position in FIELD_POSITIONS.items()
    ]
    return records.select(*deliveries.columns, status.alias("status"), *catalog_cols)


def get_rejected_records(
    parsed: DataFrame, require_track_id: bool = False
) -> DataFrame:
    """Return the raw records to quarantine, with the rejection ``reason``."""
    reason = when(has_status(STATUS_MALFORMED), STATUS_MALFORMED)
    if require_track_id:
        reason = reason.when(has_status(STATUS_OK) & isnull("track_id"), "no_track_id")
    with_reason = parsed.select(
        "record_id", "file_name", "landed_at", "line", reason.alias("reason")
    )
    return with_reason.filter(isnotnull("reason"))
