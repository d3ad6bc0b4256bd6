"""Maintain lifetime totals per client by incrementally merging batches of facts.

A batch affects few clients, but their IDs span the whole key range. Updated totals are therefore
written to a small table of recent clients, which overrides the base table on read and is
periodically compacted into it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgersync.plans.feeds import RETURNS, SALES
from ledgersync.storage.scratch import materialize
from ledgersync.storage.tables import Table, TableSet

_SCHEMA = {
    "client_id": "bigint",
    "row_count": "bigint",
    "sales_cents": "bigint",
    "returns_cents": "bigint",
    "first_date": "date",
    "last_date": "date",
    "last_batch": "int",
}
FOLDED = Table("client_totals", _SCHEMA)
RECENT = Table("recent_totals", _SCHEMA)
# Compact once the recent and incoming rows exceed this fraction of the base table's row count.
_COMPACTION_RATIO = 0.25


def applied_batches(target: TableSet) -> list[int]:
    return list(target.notes.get("applied_batches", []))


def read_client_totals(target: TableSet) -> DataFrame:
    return _upsert_totals(target.read(FOLDED), target.read(RECENT))


def merge_client_totals(facts: DataFrame, batch_id: int, target: TableSet) -> bool:
    """Merge a batch of facts into the stored totals, returning False if it was already applied.

    The batch ID is committed atomically with the totals, so retries are idempotent.
    """
    applied_ids = applied_batches(target)
    if batch_id in applied_ids:
        return False
    changes = materialize(_aggregate_totals(_as_totals(facts, batch_id)), "totals")
    base = target.read(FOLDED)
    recent = target.read(RECENT)
    affected = _upsert_totals(
        *(df.join(changes, "client_id", "semi") for df in (base, recent))
    )
    updated = _aggregate_totals(affected.unionByName(changes))
    if recent.count() + changes.count() > _COMPACTION_RATIO * base.count():
        table = FOLDED
        existing = read_client_totals(target)
        stale_folders = target.folders(FOLDED)
    else:
        table = RECENT
        existing = recent
        stale_folders = []
    new_folders = target.write(
        table, existing.join(changes, "client_id", "anti").unionByName(updated)
    )
    metadata = {"applied_batches": [*applied_ids, batch_id]}
    target.commit(new_folders, stale_folders + target.folders(RECENT), metadata)
    return True


def _as_totals(facts: DataFrame, batch_id: int) -> DataFrame:
    amount = col("amount_cents")
    return facts.select(
        "client_id",
        lit(1).alias("row_count"),
        when(SALES.owns_row(), amount).otherwise(0).alias("sales_cents"),
        when(RETURNS.owns_row(), amount).otherwise(0).alias("returns_cents"),
        col("col_date").alias("first_date"),
        col("col_date").alias("last_date"),
        lit(batch_id).alias("last_batch"),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("client_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "sales_cents", "returns_cents")
        ),
        F.min("first_date").alias("first_date"),
        *(F.max(name).alias(name) for name in ("last_date", "last_batch")),
    )


def _upsert_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, "client_id", "anti").unionByName(updates)
