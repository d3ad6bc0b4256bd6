"""Classify each source row as delivered, or by the join or filter that drops it from its feed.

Lookup tables are deduplicated on the join key first to prevent join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from ledgersync.functions.columns import ColumnOrName, all_not_null, total
from ledgersync.operators.lookup import skew_aware_join
from ledgersync.plans.feeds import union_all
from ledgersync.plans.joins import LINE_KEY
from ledgersync.plans.scope import Scope, is_return
from ledgersync.sources.tables import Sources
from ledgersync.storage.scratch import materialize

_PRODUCT_DROP_REASONS = ("no_product", "not_listed", "no_category")
_SUM_COLUMNS = ("line_count", "qty_milli")


def sales_drop_reasons(sources: Sources, scope: Scope) -> DataFrame:
    """Aggregate sale line count, transaction count and quantity by the first drop reason.

    Lines and headers are combined in one shuffle into a row per transaction with per-reason totals.
    """
    reasons = (*_PRODUCT_DROP_REASONS, "no_price", "delivered")
    reason = col("reason")
    validated = _validate_lines(sources, scope.resolve(sources))
    validated = validated.unionByName(
        _validate_headers(sources, scope), allowMissingColumns=True
    )
    reason_totals = (
        struct(
            lit(name).alias("reason"),
            *(total(c, reason == name).alias(c) for c in _SUM_COLUMNS),
        )
        for name in reasons
    )
    transactions = validated.groupBy("txn_id").agg(
        F.max("header_steps").alias("header_steps"),
        *(total(name).alias(name) for name in _SUM_COLUMNS),
        array(*reason_totals).alias("outcomes"),
    )
    header_reason = _first_failure_reason(
        "header_steps", "no_header", "other_store", "no_client"
    )
    header_drop_totals = array(struct(header_reason.alias("reason"), *_SUM_COLUMNS))
    reason_totals = transactions.select(
        "txn_id", inline(nvl2(header_reason, header_drop_totals, "outcomes"))
    )
    line_count, qty_milli = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    by_reason = reason_totals.filter(col("line_count") > 0).groupBy("reason")
    return by_reason.agg(line_count, count("txn_id").alias("txn_count"), qty_milli)


def _validate_headers(sources: Sources, scope: Scope) -> DataFrame:
    """Count the successive checks each header passes: exists, store in scope, known client."""
    headers = sources["sale_header"].filter(col("txn_id").isNotNull())
    out_of_scope = headers.filter(~scope.in_store().eqNullSafe(True)).withColumn(
        "header_steps", lit(1)
    )
    clients = (
        sources["client"].select("client_id", lit(3).alias("header_steps")).distinct()
    )
    in_scope = skew_aware_join(
        headers.filter(scope.in_store()), clients, ["client_id"]
    ).fillna(2, "header_steps")
    return union_all(
        df.select("txn_id", "header_steps") for df in (out_of_scope, in_scope)
    )


def _validate_lines(sources: Sources, scope: Scope) -> DataFrame:
    """Assign line drop reasons, assuming a valid header. Only in-scope lines get a price lookup."""
    lines = sources["sale_line"].withColumn("line_count", lit(1))
    lines = _with_product_drop_reason(lines, sources, scope)
    product_reason = col("product_fault")
    dropped_lines = lines.filter(product_reason.isNotNull()).withColumn(
        "reason", product_reason
    )
    valid_lines = scope.keep_products(
        lines.filter(product_reason.isNull()), sources["product"]
    )
    prices = scope.keep_products(sources["sale_price"], sources["product"])
    has_price = F.max(isnull("line_count"))
    price_checked_lines = (
        valid_lines.unionByName(
            prices.filter(all_not_null(LINE_KEY)), allowMissingColumns=True
        )
        .groupBy(*LINE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            when(has_price, "delivered").otherwise("no_price").alias("reason"),
        )
    )
    return union_all(
        df.select("txn_id", "reason", *_SUM_COLUMNS)
        for df in (dropped_lines, price_checked_lines)
    )


def returns_drop_reasons(sources: Sources, scope: Scope) -> DataFrame:
    """Aggregate negative movements by the first reason they drop out of a store's returns feed."""
    if scope.store is None:
        raise ValueError("returns are accounted for one store at a time")
    invoices = sources["return_invoice"]
    invoice_steps = _count_steps_passed(
        "txn_id", "invoice_steps", [invoices, invoices.filter(scope.in_store())]
    )
    client_steps = _count_steps_passed("client_id", "client_steps", [sources["client"]])
    returns = _with_product_drop_reason(
        sources["movement"].filter(is_return()), sources, scope
    )
    item_reason = coalesce(
        when(~scope.in_store().eqNullSafe(True), "other_store"),
        _first_failure_reason("client_steps", "no_client"),
        "product_fault",
    )
    item_totals = (
        skew_aware_join(returns, client_steps, ["client_id"])
        .groupBy("txn_id", item_reason.alias("item_fault"))
        .agg(count("*").alias("line_count"), F.sum("qty_milli").alias("qty_milli"))
    )
    invoice_reason = _first_failure_reason(
        "invoice_steps", "no_invoice", "invoice_elsewhere"
    )
    return _aggregate_by_reason(
        item_totals.join(invoice_steps, "txn_id", "left"), "item_fault", invoice_reason
    )


def _count_steps_passed(
    key: str, output_col: str, step_outputs: list[DataFrame]
) -> DataFrame:
    """Return the highest step passed by any row of each key; steps are successively stricter."""
    steps = (
        df.select(key, lit(step).alias(output_col))
        for step, df in enumerate(step_outputs, 1)
    )
    return union_all(steps).groupBy(key).agg(F.max(output_col).alias(output_col))


def _first_failure_reason(steps_passed_col: str, *reasons: str) -> Column:
    """Return the reason for the first failed step, or null if all steps passed."""
    return get(lit(list(reasons)), coalesce(steps_passed_col, lit(0)))


def _with_product_drop_reason(
    df: DataFrame, sources: Sources, scope: Scope
) -> DataFrame:
    listed = scope.catalogue(sources["product"])
    categorized = listed.join(sources["category"], "category_id", "semi")
    product_steps = _count_steps_passed(
        "product_code", "steps", [sources["product"], listed, categorized]
    )
    product_reason = _first_failure_reason("steps", *_PRODUCT_DROP_REASONS)
    with_steps = df.join(materialize(product_steps, "codes"), "product_code", "left")
    return with_steps.withColumn("product_fault", product_reason)


def _aggregate_by_reason(df: DataFrame, *reason_cols: ColumnOrName) -> DataFrame:
    return df.groupBy(coalesce(*reason_cols, lit("delivered")).alias("reason")).agg(
        total("line_count").alias("line_count"),
        count_distinct("txn_id").alias("txn_count"),
        total("qty_milli").alias("qty_milli"),
    )
