"""Export feed rows to spreadsheet-ready files and import such files as typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    input_file_name,
    lit,
    lower,
    raise_error,
    when,
)

from ledgersync.functions.columns import all_not_null, to_ddl
from ledgersync.functions.dates import parse_date
from ledgersync.operators.running import add_row_number, skew_aware_sort
from ledgersync.plans.feeds import FEED_SCHEMA, SALES, SHEET_SCHEMA, delivery_order
from ledgersync.storage.frames import create_empty_df
from ledgersync.storage.scratch import materialize
from ledgersync.storage.tables import Table, TableSet

# RFC 4180 CSV, preserving leading and trailing whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Just under the row limit of common spreadsheets. This also caps the size of each read task,
# since multiline CSV files are not splittable.
ROWS_PER_FILE = 1_000_000
ROWS_PER_CHUNK = 100

CURSOR_COLUMNS = ("col_date", "col_time", "col_nfno")
IMPORTED = Table("imported", SHEET_SCHEMA)
# Also retain the raw strings, so the original values are available when fixing a record.
REJECTED = Table("quarantine", {**SHEET_SCHEMA, "cells": "array<string>"})
CELL_SCHEMA = dict.fromkeys(SHEET_SCHEMA, "string")
CHUNK_SCHEMA = {
    **FEED_SCHEMA,
    "feed": "string",
    "position": "bigint",
    "chunk": "bigint",
}


def as_cells(rows: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Cast the sheet columns to strings, with ISO dates and empty strings for nulls."""
    col_names = (*leading, *SHEET_SCHEMA)
    return rows.selectExpr(
        *(f"coalesce(CAST({c} AS STRING), '') AS {c}" for c in col_names)
    )


def export_sheet(
    rows: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    leading: Sequence[str] = (),
) -> bool:
    """Write feed rows in delivery order to a new folder of CSV files, each with a header.

    The ``leading`` columns precede the sheet columns. For empty input, returns False without
    creating the folder. ``rows`` is evaluated more than once, so it should be materialized, e.g.
    read from a ledger, a backfill or a scratch copy.
    """
    if rows.isEmpty():
        return False
    cells = as_cells(skew_aware_sort(rows, delivery_order()), leading)
    cells.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    ).csv(path)
    return True


def export_chunks(
    rows: DataFrame, path: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Number feed rows in delivery order, write them to a new folder and return the output.

    ``position`` is a row number across both feeds. ``chunk`` restarts for each feed and groups the
    rows that an uploader sends in one request. Chunks are stored as a column, not as separate
    files, to avoid the small files problem.
    """
    if rows_per_chunk < 1:
        raise ValueError("a chunk holds at least one row")
    numbered = add_row_number(
        rows.select("feed", *FEED_SCHEMA), delivery_order(), "position"
    )
    sales_count = numbered.filter(SALES.owns_row()).count()
    index_in_feed = (
        col("position") - 1 - when(SALES.owns_row(), 0).otherwise(sales_count)
    )
    chunked = numbered.withColumn("chunk", floor(index_in_feed / rows_per_chunk) + 1)
    chunked.select(*CHUNK_SCHEMA).write.parquet(path)
    return rows.sparkSession.read.schema(to_ddl(CHUNK_SCHEMA)).parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read sheet files from any source as string columns, with nulls for empty fields.

    Fails if a header does not match the sheet schema or a record has the wrong number of fields.
    """
    # Spark's header validation is case-insensitive, so also read the headers as data rows.
    records = _csv_reader(spark).options(header=False, mode="PERMISSIVE").csv(path)
    line = concat_ws(",", *SHEET_SCHEMA)
    expected_header = ",".join(SHEET_SCHEMA)
    case_mismatches = records.filter(
        (lower(line) == expected_header) & (line != expected_header)
    )
    if mismatch := case_mismatches.select(input_file_name()).first():
        raise ValueError(
            f"the header of {mismatch[0]} differs from the sheet's in case"
        )
    return _csv_reader(spark).csv(path)


def read_exported(
    spark: SparkSession, paths: Sequence[str], leading: Sequence[str] = ()
) -> DataFrame:
    """Read the output of `export_sheet` as a spreadsheet would display it.

    ``quantity`` and ``total_value`` are doubles. All other columns are strings, empty if missing.
    """
    if paths:
        cells = _csv_reader(spark, leading).csv(list(paths))
    else:
        cells = create_empty_df(spark, dict.fromkeys(leading, "string") | CELL_SCHEMA)
    numeric_cols = {
        name: col(name).cast("double") for name in ("quantity", "total_value")
    }
    return cells.withColumns(numeric_cols).fillna("")


def import_sheet(cells: DataFrame, target: TableSet) -> DataFrame:
    """Load records with a valid cursor key into a typed table and quarantine the rest.

    Both tables are overwritten atomically. Returns all typed records with an ``accepted`` flag.
    """
    has_key = all_not_null(CURSOR_COLUMNS)
    typed = cells.select(
        *map(_cast_cell, SHEET_SCHEMA), array(*SHEET_SCHEMA).alias("cells")
    )
    typed = materialize(
        typed.withColumn("cells", when(~has_key, col("cells"))), "sheet"
    )
    target.replace_all(
        [(IMPORTED, typed.filter(has_key)), (REJECTED, typed.filter(~has_key))]
    )
    stored = target.read(IMPORTED).unionByName(target.read(REJECTED).drop("cells"))
    return stored.withColumn("accepted", has_key)


def _csv_reader(spark: SparkSession, leading: Sequence[str] = ()) -> DataFrameReader:
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    reader = spark.read.schema(to_ddl(dict.fromkeys(leading, "string") | CELL_SCHEMA))
    return reader.options(**_CSV_OPTIONS, **strict_options, recursiveFileLookup=True)


def _cast_cell(name: str) -> Column:
    data_type = SHEET_SCHEMA[name]
    value = parse_date(name) if data_type == "date" else col(name).try_cast(data_type)
    if data_type in ("bigint", "double") and name not in CURSOR_COLUMNS:
        # A malformed key quarantines its record, but a malformed amount would silently become null.
        parse_error = raise_error(concat(lit(f"{name} is not a number: "), name))
        value = when(col(name).isNotNull(), coalesce(value, parse_error))
    return value.alias(name)
