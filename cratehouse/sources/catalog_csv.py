"""Read and write the catalogue as UTF-8 CSV with a header. An unnamed first column is the row index."""

import csv
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cratehouse.schemas import CATALOG_FIELDS, LONG, RAW_TRACKS_SCHEMA, TEXT
from cratehouse.sources import files
from cratehouse.sources.csv_files import LINE_NUMBER_COLUMN, CsvLayout, read_csv_files

# Candidate field delimiters, most likely first.
DELIMITERS = ",;\t|"
RECORDS_PER_FILE = 250_000


def read_catalog(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read a CSV file, folder or glob, with ``row_idx`` as a long and every other field as an unmodified string.

    Each file is parsed with its own header. Unless ``delimiter`` is given, the delimiter that yields a ``track_id``
    column is used. Missing catalogue fields are null, and extra columns follow the known ones. A missing row index
    defaults to the record's line number. Files of any size are split across tasks.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no catalogue CSV at {path}.")
    delimiters = delimiter or DELIMITERS
    records = read_csv_files(
        spark, path, delimiters, partial(_detect_layout, delimiters)
    )
    if "track_id" not in records.columns:
        raise ValueError(f"{path} is empty, so it names no track_id.")

    missing_columns = {
        name: lit(None).cast(TEXT)
        for name in RAW_TRACKS_SCHEMA.names
        if name not in records.columns
    }
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in records.drop(*RAW_TRACKS_SCHEMA.names, LINE_NUMBER_COLUMN).columns
    ]
    row_idx = coalesce(col("row_idx").try_cast(LONG), LINE_NUMBER_COLUMN).alias(
        "row_idx"
    )
    return records.withColumns(missing_columns).select(
        row_idx, *CATALOG_FIELDS, *extra_columns
    )


def write_catalog(
    records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write raw records as CSV that round-trips through :func:`read_catalog`, overwriting previous output."""
    output_df = records.select(*RAW_TRACKS_SCHEMA.names).withColumnRenamed(
        "row_idx", ""
    )
    writer = files.safe_overwrite_writer(output_df, folder).options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.save(
        format="csv", header=True, escape='"', maxRecordsPerFile=records_per_file
    )


def export_sample(records: DataFrame, folder: str, n: int = 1000) -> None:
    """Write the first ``n`` records in file order as a single CSV file in ``folder``, for trial runs."""
    write_catalog(
        records.orderBy("row_idx").limit(n).coalesce(1), folder, records_per_file=n
    )


def _detect_layout(delimiters: str, file: str, header: str) -> CsvLayout:
    for delimiter in delimiters:
        names = _parse_column_names(header, delimiter)
        if "track_id" in names:
            if len({name.lower() for name in names}) < len(names):
                raise ValueError(f"The header of {file} names a column twice.")
            return CsvLayout(delimiter, names)
    raise ValueError(
        f"The header of {file} names no track_id under any of the delimiters {delimiters!r}."
    )


@cache
def _parse_column_names(header: str, delimiter: str) -> tuple[str, ...]:
    """Parse a header, matching known names case-insensitively. Rename ``decade``, since bronze derives its own."""
    name_mapping = {name: name for name in RAW_TRACKS_SCHEMA.names} | {
        "decade": "source_decade",
        LINE_NUMBER_COLUMN: "source_line",
    }
    raw_names = [
        name.strip()
        for name in next(csv.reader([header.replace("\r", "")], delimiter=delimiter))
    ]
    return tuple(
        name_mapping.get(name.lower(), name)
        or (f"column_{index + 1}" if index else "row_idx")
        for index, name in enumerate(raw_names)
    )
