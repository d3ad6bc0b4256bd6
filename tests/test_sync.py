from pathlib import Path

import pytest

from ledgersync.audits.delivery import control_totals
from ledgersync.functions.positions import Position
from ledgersync.jobs.compaction import compact
from ledgersync.jobs.scope_change import change_scope
from ledgersync.jobs.stores import sync_stores
from ledgersync.jobs.sync import rewind, sync
from ledgersync.plans.feeds import FEED_SCHEMA, SALES, build_combined_feed
from ledgersync.plans.scope import Scope
from ledgersync.storage.ledger import BATCHES, MONTHS, Ledger
from ledgersync.storage.tables import ConcurrentCommit
from tests.compare import to_multiset
from tests.made_up import SHOP_SCOPE, shop_with_sale

SALES_END = (20260201, 100, 503)
RETURNS_END = (20260230, 700, 906)
ALL_STORES_SCOPE = Scope(products=SHOP_SCOPE.products)


def feed_rows(df):
    return to_multiset(df, "feed", *FEED_SCHEMA)


def list_files(root):
    return {path for path in Path(root).rglob("*") if path.is_file()}


def test_initial_sync_loads_full_history_and_rerun_writes_nothing(spark, shop, root):
    first_run = sync(shop, SHOP_SCOPE, Ledger(spark, root))
    assert first_run == [("sales", 8, 1, SALES_END), ("returns", 5, 1, RETURNS_END)]
    files_before = list_files(root)
    second_run = sync(shop, SHOP_SCOPE, Ledger(spark, root))
    assert second_run == [("sales", 0, 1, SALES_END), ("returns", 0, 1, RETURNS_END)]
    assert list_files(root) == files_before


def test_incremental_syncs_with_cutoff_date_match_full_sync(spark, shop, root):
    for until, expected_counts in ((20260106, [3, 2]), (None, [5, 3])):
        runs = sync(shop, SHOP_SCOPE, Ledger(spark, root), until)
        assert [run.rows_delivered for run in runs] == expected_counts
    assert feed_rows(Ledger(spark, root).rows()) == feed_rows(
        build_combined_feed(shop, SHOP_SCOPE)
    )


def test_late_row_is_skipped_and_new_row_advances_only_its_feed_cursor(
    spark, shop, sources_of, root
):
    ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, ledger)
    assert (
        sync(sources_of(**shop_with_sale(20260115)), SHOP_SCOPE, ledger)[
            0
        ].rows_delivered
        == 0
    )
    sync(sources_of(**shop_with_sale(20260202)), SHOP_SCOPE, ledger)
    new_position = (20260202, 100, 550)
    assert ledger.feed_cursors() == {
        "sales": (2, new_position),
        "returns": (1, RETURNS_END),
    }


@pytest.mark.parametrize(
    ("step", "calls_that_succeed", "rows_visible"),
    [("write", 1, 0), ("commit", 0, 0), ("commit", 1, 8)],
)
def test_sync_recovers_from_failure_without_data_loss_or_duplicates(
    spark, shop, root, monkeypatch, step, calls_that_succeed, rows_visible
):
    failing_ledger = Ledger(spark, root)
    original_method = getattr(failing_ledger.tables, step)
    calls = []

    def fail_after_n_calls(*args, **kwargs):
        if len(calls) == calls_that_succeed:
            raise OSError("made-up outage")
        calls.append(args)
        return original_method(*args, **kwargs)

    monkeypatch.setattr(failing_ledger.tables, step, fail_after_n_calls)
    with pytest.raises(OSError, match="made-up outage"):
        sync(shop, SHOP_SCOPE, failing_ledger)
    restarted_ledger = Ledger(spark, root)
    assert restarted_ledger.rows().count() == rows_visible
    sync(shop, SHOP_SCOPE, restarted_ledger)
    assert feed_rows(restarted_ledger.rows()) == feed_rows(
        build_combined_feed(shop, SHOP_SCOPE)
    )
    assert restarted_ledger.feed_cursors() == {
        "sales": (1, SALES_END),
        "returns": (1, RETURNS_END),
    }


def test_only_one_concurrent_sync_commits(spark, shop, root):
    first_ledger = Ledger(spark, root)
    second_ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, first_ledger, feeds=[SALES])
    with pytest.raises(ConcurrentCommit):
        sync(shop, SHOP_SCOPE, second_ledger, feeds=[SALES])
    assert Ledger(spark, root).rows().count() == first_ledger.rows().count() == 8
    assert second_ledger.rows().isEmpty()


def test_adopted_cursors_use_latest_batch_and_never_overwrite_state(
    spark, shop, sources_of, root
):
    rewound_cursor_rows = [
        ("sales", 1, 20260301, 0, 0),
        ("sales", 2, 20260131, 100, 502),
    ]
    cursors_df = sources_of(sync_cursor=rewound_cursor_rows)["sync_cursor"]
    ledger = Ledger(spark, root)
    ledger.adopt_cursors(cursors_df)
    runs = sync(shop, SHOP_SCOPE, ledger)
    assert [run[:3] for run in runs] == [("sales", 1, 3), ("returns", 5, 1)]
    with pytest.raises(ValueError, match="already has state"):
        Ledger(spark, root).adopt_cursors(cursors_df)
    with pytest.raises(ValueError, match="one cursor per feed"):
        sync_stores(shop, ALL_STORES_SCOPE, ledger)
    with pytest.raises(ValueError, match="belong to store 1"):
        sync(shop, Scope(store=2), ledger)


def test_each_store_has_independent_cursor(spark, shop, sources_of, root):
    columns = ("feed", "store_id", "batch", "rows_delivered", "date_key")
    assert set(
        to_multiset(sync_stores(shop, ALL_STORES_SCOPE, Ledger(spark, root)), *columns)
    ) == {
        ("sales", 1, 1, 8, 20260201),
        ("sales", 2, 1, 1, 20260110),
        ("returns", 1, 1, 5, 20260230),
    }
    lagging_store_sources = sources_of(**shop_with_sale(20260115, store=2))
    ledger = Ledger(spark, root)
    cursors_df = sync_stores(lagging_store_sources, ALL_STORES_SCOPE, ledger)
    assert to_multiset(cursors_df, *columns) == {("sales", 2, 2, 1, 20260115): 1}
    new_store_sources = sources_of(**shop_with_sale(20250101, store=3))
    assert to_multiset(
        sync_stores(new_store_sources, ALL_STORES_SCOPE, ledger), *columns
    ) == {("sales", 3, 1, 1, 20250101): 1}
    assert to_multiset(ledger.rows(), "store_id") == {(1,): 13, (2,): 2, (3,): 1}
    assert ledger.current_cursors().count() == 4


def test_compaction_preserves_rows_cursors_and_untouched_partitions(
    spark, shop, sources_of, root
):
    ledger = Ledger(spark, root)
    for until in (20260106, None):
        sync(shop, SHOP_SCOPE, ledger, until)
    snapshot_before = Ledger(spark, root)
    compact(ledger)
    compact(ledger)
    assert to_multiset(ledger.rows()) == to_multiset(snapshot_before.rows())
    assert ledger.feed_cursors() == snapshot_before.feed_cursors()
    assert not ledger.tables.folders(BATCHES)
    assert set(to_multiset(control_totals(ledger.rows()))) == {
        ("sales", "2026-01", 7, 10500, 80540),
        ("sales", "2026-02", 1, 1000, 19990),
        ("returns", "2026-01", 4, -4000, -40593),
        ("returns", "unknown", 1, -1000, -1100),
    }

    partitions_before = set(ledger.tables.folders(MONTHS))
    sync(sources_of(**shop_with_sale(20260202)), SHOP_SCOPE, ledger)
    assert ledger.rows("sales", "2026-02").count() == 2
    compact(ledger)
    (rewritten_partition,) = partitions_before - set(ledger.tables.folders(MONTHS))
    assert rewritten_partition.endswith("feed=sales/month=2026-02")
    assert ledger.rows().count() == 14


def test_compaction_with_data_loss_is_not_committed(spark, shop, root, monkeypatch):
    ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, ledger, feeds=[SALES])
    original_write = ledger.tables.write
    monkeypatch.setattr(
        ledger.tables,
        "write",
        lambda table, df: original_write(table, df.filter("sku = '101'")),
    )
    with pytest.raises(RuntimeError, match="sales of 2026-01"):
        compact(ledger)
    assert Ledger(spark, root).rows(store=1).count() == 8


def test_rewind_recovers_late_rows_once_without_affecting_other_feed(
    spark, shop, sources_of, root
):
    ledger = Ledger(spark, root)
    late_sources = sources_of(**shop_with_sale(20260115))
    sync(shop, SHOP_SCOPE, ledger)
    returns_before = to_multiset(ledger.rows("returns"))
    rewind_position = Position(20260105, 36000, 500)
    assert not rewind(ledger, SALES, Position(20260202, 0, 0))
    for batch in (2, 4):
        assert rewind(ledger, SALES, rewind_position)
        # Simulate a job that fails after the rewind and is rerun from the beginning.
        ledger = Ledger(spark, root)
        assert not rewind(ledger, SALES, rewind_position)
        assert to_multiset(ledger.rows("sales"), "col_nfno") == {(500,): 1}
        assert sync(late_sources, SHOP_SCOPE, ledger)[0] == (
            "sales",
            8,
            batch + 1,
            SALES_END,
        )
        assert feed_rows(ledger.rows()) == feed_rows(
            build_combined_feed(late_sources, SHOP_SCOPE)
        )
    assert to_multiset(ledger.rows("returns")) == returns_before
    assert to_multiset(ledger.cursor_history(), "feed") == {
        ("sales",): 5,
        ("returns",): 1,
    }


def test_scope_change_replaces_products_and_preserves_cursors(
    spark, shop, sources_of, root
):
    boards_scope = Scope(1, categories=[5])
    hinges_scope = Scope(1, products=[102])
    ledger = Ledger(spark, root)
    sync(shop, boards_scope, ledger, until=20260105)
    cursors_before = ledger.feed_cursors()
    late_sources = sources_of(**shop_with_sale(20260102))
    with pytest.raises(ValueError, match="other products"):
        sync(shop, SHOP_SCOPE, ledger)

    assert change_scope(late_sources, SHOP_SCOPE, ledger)
    assert not change_scope(
        late_sources, Scope(1, shop["listed_product"]), Ledger(spark, root)
    )
    existing_rows = {(500, "sync"): 1, (499, "sync"): 1, (900, "sync"): 1}
    assert to_multiset(ledger.rows(), "col_nfno", "origin") == existing_rows | {
        (501, "history"): 1
    }
    assert change_scope(late_sources, hinges_scope, ledger)
    assert to_multiset(ledger.rows(), "col_nfno") == {(501,): 1}
    assert ledger.feed_cursors() == cursors_before
    sync(shop, hinges_scope, ledger)
    assert feed_rows(ledger.rows()) == feed_rows(
        build_combined_feed(shop, hinges_scope)
    )
    with pytest.raises(ValueError, match="belong to store 1"):
        change_scope(shop, Scope(2, products=[101]), ledger)


def test_failed_scope_change_preserves_previous_scope_and_rows(
    spark, shop, root, monkeypatch
):
    def failing_commit(*args):
        raise OSError("made-up outage")

    ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, ledger)
    monkeypatch.setattr(ledger.tables, "commit", failing_commit)
    with pytest.raises(OSError):
        change_scope(shop, Scope(1, products=[104]), ledger)
    restarted_ledger = Ledger(spark, root)
    assert restarted_ledger.scope().selection == SHOP_SCOPE.selection
    assert restarted_ledger.rows().count() == 13
