"""Migrate a live ledger to a different product selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from ledgersync.functions.codes import sku
from ledgersync.functions.positions import ORIGIN, is_after
from ledgersync.jobs.backfill import filter_up_to_cursors, get_recorded_scope
from ledgersync.operators.lookup import skew_aware_join
from ledgersync.plans.feeds import build_combined_feed
from ledgersync.plans.scope import Scope
from ledgersync.sources.tables import Sources
from ledgersync.storage.ledger import Ledger, TrackingMode
from ledgersync.storage.scratch import materialize


def change_scope(sources: Sources, scope: Scope, ledger: Ledger) -> bool:
    """Withdraw the rows of removed products and backfill added products up to the cursors.

    The rows and the selection are updated in a single commit and the cursors are unchanged, so the
    next sync resumes with the new scope. Rows of retained products are matched by SKU and left
    untouched. If the catalogue lists a SKU under several categories, a subsequent repair
    reconciles those rows. Returns False if the ledger already has this selection.
    """
    ledger.expect_store(scope.store)
    if ledger.tables.notes.get("selection") == scope.selection:
        return False
    if ledger.tracking is TrackingMode.STORE_CURSORS and scope.store is not None:
        raise ValueError(
            "the selection can only be changed for all of the ledger's stores at once"
        )
    previous_scope = get_recorded_scope(ledger) or scope
    product = sources["product"]
    selected = scope.catalogue(product)
    added_products = materialize(
        selected.exceptAll(previous_scope.catalogue(product)), "products"
    )
    history = build_combined_feed(
        sources.replace(product=added_products), scope, is_after(ORIGIN)
    )
    selected_skus = selected.select(
        sku().alias("sku"), lit(True).alias("stays")
    ).distinct()

    def flag_removed(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, selected_skus, ["sku"]).withColumn(
            "goes", isnull("stays")
        )

    ledger.replace_rows(
        flag_removed,
        filter_up_to_cursors(history, ledger),
        origin="history",
        scope=scope,
    )
    return True
