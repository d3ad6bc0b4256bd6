"""Quarantine headers and movements that would yield null dates, be dropped or corrupt a cursor."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from ledgersync.functions.columns import all_not_null
from ledgersync.functions.dates import is_valid_date, is_valid_time, to_date
from ledgersync.sources.schemas import SOURCE_SCHEMAS
from ledgersync.sources.tables import Sources
from ledgersync.storage.tables import Table, TableSet

VALIDATED_TABLES = ("sale_header", "movement")
CLEAN_TABLES = {
    name: Table(f"clean_{name}", SOURCE_SCHEMAS[name]) for name in VALIDATED_TABLES
}
QUARANTINE_TABLES = {
    name: Table(f"quarantine_{name}", {**SOURCE_SCHEMAS[name], "faults": "string"})
    for name in VALIDATED_TABLES
}


def get_validation_rules(table_name: str) -> dict[str, Column]:
    """Map each of the table's error codes to its failure condition, in reporting order."""
    rules = {
        "no_txn": isnull("txn_id"),
        "no_store": isnull("store_id"),
        "no_client": isnull("client_id"),
        "bad_date": ~is_valid_date().eqNullSafe(True),
        "future_date": (to_date() > col("posted_at").cast("date")).eqNullSafe(True),
        "bad_time": ~is_valid_time().eqNullSafe(True),
    }
    if table_name == "sale_header":
        return rules | {"no_invoice": isnull("invoice_no")}
    return rules | {
        "no_amount": ~all_not_null(["qty_milli", "price_cents", "discount_cents"])
    }


def quarantine(sources: Sources, target: TableSet) -> Sources:
    """Split the validated tables into valid and invalid rows; return sources with the valid ones.

    Every row is written to exactly one output table, and all tables are replaced in one commit.
    Each table is read twice, so take a snapshot first if the source can change between reads.
    """
    writes = []
    for name in VALIDATED_TABLES:
        rules = get_validation_rules(name)
        is_invalid = reduce(or_, rules.values())
        error_codes = concat_ws(
            ",", *(when(cond, code) for code, cond in rules.items())
        )
        invalid_df = sources[name].filter(is_invalid).withColumn("faults", error_codes)
        writes += [
            (CLEAN_TABLES[name], sources[name].filter(~is_invalid)),
            (QUARANTINE_TABLES[name], invalid_df),
        ]
    target.replace_all(writes)
    return sources.replace(
        **{name: target.read(table) for name, table in CLEAN_TABLES.items()}
    )


def read_quarantined_rows(target: TableSet) -> DataFrame:
    """Return the identifying columns and error codes of every quarantined row."""
    headers, movements = (
        target.read(table).select(
            lit(name).alias("source"),
            "txn_id",
            "store_id",
            "date_key",
            "time_s",
            "faults",
        )
        for name, table in QUARANTINE_TABLES.items()
    )
    return headers.unionByName(movements)
