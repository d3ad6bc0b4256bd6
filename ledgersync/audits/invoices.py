"""Find missing, reused or out-of-order invoice numbers, and returns without an invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from ledgersync.functions.columns import all_not_null, total
from ledgersync.functions.dates import event_time, month_start
from ledgersync.functions.money import movement_value, to_cents
from ledgersync.operators.lookup import skew_aware_join
from ledgersync.operators.running import add_running_totals, running_max
from ledgersync.plans.events import with_valid_date
from ledgersync.plans.joins import INVOICE_KEY
from ledgersync.plans.scope import is_client_return

_SERIES_KEY = ["store_id", "invoice_series"]


def find_invoice_gaps(headers: DataFrame) -> DataFrame:
    """Return the ranges of missing invoice numbers per store and series."""
    invoice_numbers = headers.select(*_SERIES_KEY, "invoice_no")
    invoice_numbers = invoice_numbers.filter(
        all_not_null(invoice_numbers.columns)
    ).distinct()
    with_previous = add_running_totals(
        invoice_numbers,
        _SERIES_KEY,
        ["invoice_no"],
        include_current=False,
        previous=running_max("invoice_no"),
    )
    gap_start = col("previous") + 1
    gap_end = col("invoice_no") - 1
    return with_previous.filter(gap_start < col("invoice_no")).select(
        *_SERIES_KEY,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (col("invoice_no") - gap_start).alias("missing_count"),
    )


def find_irregular_invoices(headers: DataFrame) -> DataFrame:
    """Return invoice numbers reused by multiple sales or issued before the preceding number.

    A reused number makes a return's order code ambiguous. Duplicate headers count once. The reuse
    check covers all headers, while the ordering check only covers numbers that have a header with
    a valid date and time.
    """
    invoices = (
        headers.filter(all_not_null([*_SERIES_KEY, "invoice_no"]))
        .groupBy(*_SERIES_KEY, "invoice_no")
        .agg(
            F.min(event_time()).alias("issued_at"),
            (F.min("txn_id") < F.max("txn_id")).eqNullSafe(True).alias("is_reused"),
        )
    )
    previous = running_max(
        when(isnotnull("issued_at"), struct("invoice_no", "issued_at"))
    )
    with_previous = add_running_totals(
        invoices, _SERIES_KEY, ["invoice_no"], include_current=False, previous=previous
    )
    is_early = (col("issued_at") < col("previous.issued_at")).eqNullSafe(True)
    return with_previous.select(
        *invoices.columns,
        is_early.alias("is_early"),
        col("previous.invoice_no").alias("previous_no"),
        col("previous.issued_at").alias("previous_issued_at"),
    ).filter("is_reused OR is_early")


def summarize_uninvoiced_returns(
    movements: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Summarize uninvoiced refunds, which are excluded from every ledger, per store and month."""
    returns = with_valid_date(movements, "store_id").filter(is_client_return())
    return (
        skew_aware_join(
            returns, invoices.select(*INVOICE_KEY).distinct(), INVOICE_KEY, "anti"
        )
        .groupBy("store_id", month_start("day").alias("month"))
        .agg(
            count("*").alias("item_count"),
            count_distinct("txn_id").alias("txn_count"),
            total(to_cents(movement_value())).alias("amount_cents"),
        )
    )
