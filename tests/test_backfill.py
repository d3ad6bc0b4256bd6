import pytest

from ledgersync.audits.delivery import reconcile
from ledgersync.jobs.backfill import backfill, merge_backfill, repair
from ledgersync.jobs.compaction import compact
from ledgersync.jobs.run import Mode, run
from ledgersync.jobs.stores import sync_stores
from ledgersync.jobs.sync import sync
from ledgersync.plans.feeds import FEED_SCHEMA, build_combined_feed
from ledgersync.plans.scope import Scope, between_days
from ledgersync.storage.ledger import MONTHS, Ledger
from ledgersync.storage.tables import TableSet
from tests.compare import to_multiset
from tests.made_up import SHOP, SHOP_SCOPE, shop_with_edit, shop_with_sale

JANUARY = (20260101, 20260131)


@pytest.fixture
def ledger(spark, shop, root):
    synced_ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, synced_ledger)
    return synced_ledger


def test_backfill_applies_refund_sign_and_overwrites_on_rerun(spark, shop, root):
    for refunds_positive, sign in ((True, 1), (False, -1)):
        target = TableSet(spark, root)
        df = backfill(
            shop, SHOP_SCOPE, target, *JANUARY, refunds_positive=refunds_positive
        )
        assert df.count() == 11
        refunds = {
            value
            for (value,) in to_multiset(df.filter("feed = 'returns'"), "total_value")
        }
        assert refunds == {sign * 404.8, sign * 0.12, sign * 1.01, None}


def test_run_reports_empty_feed_and_validates_date_range(spark, shop, root):
    report = run(spark, shop, SHOP_SCOPE, root, Mode.BACKFILL, 20260131, 20260131)
    assert to_multiset(report) == {("sales", 4): 1, ("returns", 0): 1}
    with pytest.raises(ValueError, match="first and a last day"):
        run(spark, shop, SHOP_SCOPE, root, Mode.BACKFILL, 20260131)
    with pytest.raises(ValueError, match="no first day"):
        run(spark, shop, SHOP_SCOPE, root, Mode.INCREMENTAL, 20260131)


def test_merge_recovers_late_row_idempotently_and_rewrites_only_its_partition(
    ledger, shop, sources_of
):
    with pytest.raises(ValueError, match="folder of its own"):
        backfill(shop, SHOP_SCOPE, ledger.tables, *JANUARY)
    late_sources = sources_of(**shop_with_sale(20260115))
    cursors = ledger.feed_cursors()
    source_df = build_combined_feed(late_sources, SHOP_SCOPE)
    assert to_multiset(reconcile(source_df, ledger.rows())) == {
        ("sales", 20260115, 1, 0, 1000, 100): 1
    }
    compact(ledger)
    other_partitions = {
        f for f in ledger.tables.folders(MONTHS) if not f.endswith("2026-01")
    }
    for _ in range(2):
        merge_backfill(late_sources, SHOP_SCOPE, ledger, between_days(*JANUARY))
        assert to_multiset(ledger.rows(), *FEED_SCHEMA) == to_multiset(
            source_df, *FEED_SCHEMA
        )
    assert to_multiset(ledger.rows(), "origin") == {("backfill",): 12, ("sync",): 2}
    assert set(ledger.tables.folders(MONTHS)) == other_partitions
    assert ledger.feed_cursors() == cursors


def test_failed_merge_commit_causes_no_data_loss(
    spark, ledger, shop, root, monkeypatch
):
    def fail_commit(*args):
        raise OSError("made-up outage")

    rows_before = to_multiset(ledger.rows())
    monkeypatch.setattr(ledger.tables, "commit", fail_commit)
    with pytest.raises(OSError):
        merge_backfill(shop, SHOP_SCOPE, ledger, between_days(*JANUARY))
    assert to_multiset(Ledger(spark, root).rows()) == rows_before


def test_merge_defers_rows_after_cursor_to_next_sync(spark, shop, root):
    ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, ledger, until=20260106)
    merge_backfill(shop, SHOP_SCOPE, ledger, between_days(*JANUARY))
    sync(shop, SHOP_SCOPE, ledger)
    assert to_multiset(ledger.rows(), *FEED_SCHEMA) == to_multiset(
        build_combined_feed(shop, SHOP_SCOPE), *FEED_SCHEMA
    )


def test_single_store_merge_preserves_other_stores(spark, shop, sources_of, root):
    ledger = Ledger(spark, root)
    sync_stores(shop, Scope(products=SHOP_SCOPE.products), ledger)
    late_sources = sources_of(**shop_with_sale(20260115))
    merge_backfill(late_sources, SHOP_SCOPE, ledger, between_days(*JANUARY))
    assert to_multiset(ledger.rows(), "store_id") == {(1,): 14, (2,): 1}


def test_repair_handles_deletes_and_null_dates(ledger, sources_of):
    updated_sources = sources_of(
        **shop_with_sale(None) | {"movement": SHOP["movement"][1:]}
    )
    assert set(to_multiset(repair(updated_sources, SHOP_SCOPE, ledger))) == {
        ("sales", 0),
        ("returns", 20260101),
    }
    assert to_multiset(ledger.rows(), *FEED_SCHEMA) == to_multiset(
        build_combined_feed(updated_sources, SHOP_SCOPE), *FEED_SCHEMA
    )
    assert repair(updated_sources, SHOP_SCOPE, ledger).isEmpty()


def test_repair_detects_updates_that_preserve_totals(ledger, sources_of):
    tables = shop_with_edit("movement", 21, client_id=2)
    for table in ("sale_line", "sale_price"):
        tables = shop_with_edit(table, 5, tables, product_code="  102")
    for txn_id, price in ((1, 19990 - 40), (2, 550 + 40)):
        tables = shop_with_edit("sale_price", txn_id, tables, unit_price_cents=price)
    updated_sources = sources_of(**tables)
    assert reconcile(
        build_combined_feed(updated_sources, SHOP_SCOPE), ledger.rows()
    ).isEmpty()
    expected_days = {("returns", 20260101), ("sales", 20260201), ("sales", 20260105)}
    assert (
        set(to_multiset(repair(updated_sources, SHOP_SCOPE, ledger))) == expected_days
    )
    assert to_multiset(ledger.rows(), *FEED_SCHEMA) == to_multiset(
        build_combined_feed(updated_sources, SHOP_SCOPE), *FEED_SCHEMA
    )
    assert (
        set(
            to_multiset(ledger.rows().filter("origin = 'backfill'"), "feed", "date_key")
        )
        == expected_days
    )


def test_repair_and_merge_reject_mismatched_scope(ledger, shop):
    version = ledger.tables.version
    for scope, expected_error in (
        (Scope(2, SHOP_SCOPE.products), "belong to store 1"),
        (Scope(None, SHOP_SCOPE.products), "belong to store 1"),
        (Scope(1, [102]), "other products"),
        (Scope(1, SHOP_SCOPE.products, categories=[5]), "other products"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            repair(shop, scope, ledger)
        with pytest.raises(ValueError, match=expected_error):
            merge_backfill(shop, scope, ledger, between_days(*JANUARY))
    assert repair(shop, Scope(1, shop["listed_product"]), ledger).isEmpty()
    assert ledger.tables.version == version
