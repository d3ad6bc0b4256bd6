"""The job is restarted after each input file arrives, so every test also covers restarts."""

import os
import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgersync.plans.feeds import FEED_SCHEMA, FEEDS, SALES, build_combined_feed
from ledgersync.plans.scope import listed_products_scope
from ledgersync.session import RECOMMENDED_SETTINGS, session_settings
from ledgersync.storage.ledger import Ledger
from ledgersync.storage.tables import TableSet
from ledgersync.streaming import headers, invoices, stores, visits
from ledgersync.streaming.ledger import stream_feed
from ledgersync.streaming.runner import (
    StreamOptions,
    await_queries,
    read_parquet_stream,
)
from tests.compare import to_multiset, get_physical_plan
from tests.made_up import SHOP, SHOP_SCOPE, make_row, shop_with_sale, write_table

STREAM_OPTIONS = StreamOptions(state_partitions=2)


class Inbox:
    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = count()

    def land(self, table, *rows):
        path = self._folder / table / f"{next(self._numbers)}.parquet"
        write_table(path, table, rows)
        return path

    def stream(self, table):
        return read_parquet_stream(self._spark, table, str(self._folder / table))

    def stored(self):
        return TableSet(self._spark, str(self._folder / "stored"))

    def deliver(self, job, table, *rows):
        self.land(table, *rows)
        await_queries(job(self.stream(table), self.stored(), STREAM_OPTIONS))
        return self.stored()


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def make_header(date_key=20260105, time_s=0, **overrides):
    defaults = {"store_id": 1, "client_id": 1, "date_key": date_key, "time_s": time_s}
    return make_row("sale_header", **defaults | overrides)


def test_rows_are_delivered_exactly_once_even_if_backdated(
    spark, inbox, shop, sources_of, root
):
    def run_and_verify_feeds(sources):
        ledger = Ledger(spark, root)
        event_streams = {feed: inbox.stream(feed.event_table) for feed in FEEDS}
        await_queries(
            *(
                stream_feed(f, event_streams[f], lambda: sources, SHOP_SCOPE, ledger)
                for f in FEEDS
            )
        )
        actual = to_multiset(Ledger(spark, root).rows(), "feed", *FEED_SCHEMA)
        assert actual == to_multiset(
            build_combined_feed(sources, SHOP_SCOPE), "feed", *FEED_SCHEMA
        )

    for feed in FEEDS:
        inbox.land(feed.event_table, *SHOP[feed.event_table])
    run_and_verify_feeds(shop)
    run_and_verify_feeds(shop)
    updated_tables = shop_with_sale(20250101)
    os.utime(
        inbox.land("sale_header", updated_tables["sale_header"][-1]), (10**9, 10**9)
    )
    run_and_verify_feeds(sources_of(**updated_tables))


@pytest.mark.parametrize("longest_filter", [0, 1000])
def test_product_added_between_batches_is_delivered(
    spark, inbox, shop, sources_of, root, monkeypatch, longest_filter
):
    monkeypatch.setattr("ledgersync.plans.scope.MAX_CODES_IN_FILTER", longest_filter)
    without_boards = sources_of(**SHOP | {"product": SHOP["product"][1:]})
    scope = listed_products_scope(without_boards).resolve(without_boards)
    ledger = Ledger(spark, root)
    for sources, batch_slice in ((without_boards, slice(2)), (shop, slice(2, None))):
        inbox.land("sale_header", *SHOP["sale_header"][batch_slice])
        await_queries(
            stream_feed(
                SALES, inbox.stream("sale_header"), lambda: sources, scope, ledger
            )
        )
    assert to_multiset(ledger.rows(), "batch", "sku") == {(1, "102"): 1, (2, "101"): 6}


@pytest.mark.parametrize("stops_after_commit", [False, True])
def test_deduplicates_headers_across_batch_retry(
    inbox, monkeypatch, stops_after_commit
):
    job = headers.stream_distinct_headers
    blank = make_row("sale_header")
    first = make_header(txn_id=1, invoice_series="1")
    second = make_header(txn_id=1, invoice_series="1 ")
    inbox.deliver(job, "sale_header", first, first, blank)
    inbox.land("sale_header", (*first[:-1], datetime(2040, 1, 1)), second, second)
    target = inbox.stored()
    original_commit = target.commit

    def failing_commit(*args, **kwargs):
        if stops_after_commit:
            original_commit(*args, **kwargs)
        raise OSError("made-up outage")

    monkeypatch.setattr(target, "commit", failing_commit)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_queries(job(inbox.stream("sale_header"), target, STREAM_OPTIONS))
    distinct_df = inbox.deliver(job, "sale_header", second, blank).read(
        headers.DISTINCT_HEADERS
    )
    assert to_multiset(distinct_df) == Counter(
        row[:-1] for row in (first, second, blank)
    )


def test_store_cursors_ignore_late_rows_and_invalid_dates(inbox):
    job = stores.stream_store_cursors
    initial_rows = [
        make_header(time_s=None, invoice_no=7),
        make_header(20260230, store_id=2),
    ]
    inbox.deliver(job, "sale_header", *initial_rows)
    late_rows = [
        make_header(20260104, 999),
        make_header(20620101),
        make_header(store_id=None),
    ]
    cursors_df = inbox.deliver(job, "sale_header", *late_rows).read(
        stores.STORE_CURSORS
    )
    assert to_multiset(cursors_df) == {
        (1, 3, 1, 20260105, 0, 7): 1,
        (2, 1, 1, 0, 0, 0): 1,
    }


def test_late_movement_updates_daily_aggregate(inbox):
    def make_movement(date_key, qty_milli, price_cents=200):
        amounts = {
            "qty_milli": qty_milli,
            "price_cents": price_cents,
            "discount_cents": -10,
        }
        return make_row("movement", store_id=1, date_key=date_key, **amounts)

    job = stores.stream_daily_movements
    inbox.deliver(
        job,
        "movement",
        make_movement(20250101, 1500),
        make_movement(20260101, 1000),
        make_movement(20260102, 0),
    )
    _, untouched_partition = inbox.stored().folders(stores.DAILY_MOVEMENTS)
    late_rows = [
        make_movement(20250101, -500),
        make_movement(20250101, 1000, None),
        make_movement(0, 1000),
    ]
    assert to_multiset(
        stores.read_daily_movements(inbox.deliver(job, "movement", *late_rows))
    ) == {
        (1, date(2025, 1, 1), 2, 2500, 1, -500, 1.8): 1,
        (1, date(2026, 1, 1), 1, 1000, 0, 0, 1.9): 1,
    }
    assert untouched_partition in inbox.stored().folders(stores.DAILY_MOVEMENTS)


def test_far_future_sale_does_not_close_windows(inbox):
    job = stores.stream_store_traffic
    sold_at = datetime(2026, 3, 8, 2, 15)
    inbox.deliver(
        job,
        "sale_header",
        make_header(20620101),
        make_header(20260308, 8100, posted_at=sold_at),
    )
    late_rows = [
        make_header(20260308, 8100, posted_at=sold_at + timedelta(seconds=s))
        for s in (3600, 3601)
    ]
    target = inbox.deliver(job, "sale_header", *late_rows, make_header(time_s=86400))
    assert to_multiset(stores.read_store_traffic(target)) == Counter(
        (1, last_window_start - timedelta(minutes=minutes), *counts)
        for last_window_start, counts in (
            (sold_at, (3, 1)),
            (datetime(2062, 1, 1), (1, 0)),
        )
        for minutes in (0, 15, 30, 45)
    )


def test_late_sale_merges_visits_across_year_boundary(inbox):
    job = visits.stream_visits
    initial_rows = [
        make_header(20251231, 84600),
        make_header(20260101, 1800),
        make_header(20260101, 3601),
    ]
    assert (
        visits.read_visits(inbox.deliver(job, "sale_header", *initial_rows)).count()
        == 3
    )
    late_rows = [
        make_header(20260101, 0),
        make_header(20260101, 0),
        make_header(20260101, 2700, client_id=None),
    ]
    assert to_multiset(
        visits.read_visits(inbox.deliver(job, "sale_header", *late_rows))
    ) == {
        (1, 1, datetime(2025, 12, 31, 23, 30), datetime(2026, 1, 1, 0, 30), 4): 1,
        (1, 1, datetime(2026, 1, 1, 1, 0, 1), datetime(2026, 1, 1, 1, 0, 1), 1): 1,
    }


def test_returns_match_invoices_within_seven_days_inclusive(inbox):
    start = datetime(2026, 3, 5)
    week_seconds = 604_800

    def make_return(txn_id, posted_at=start):
        return make_row(
            "movement", txn_id=txn_id, store_id=1, qty_milli=-1, posted_at=posted_at
        )

    def make_invoice(txn_id, offset_seconds):
        posted_at = start + timedelta(seconds=offset_seconds)
        return make_row(
            "return_invoice", txn_id=txn_id, store_id=1, posted_at=posted_at
        )

    columns = ("txn_id", "matched", "wait_seconds")

    def run_matching():
        streams = map(inbox.stream, ("movement", "return_invoice"))
        await_queries(invoices.stream_return_matches(*streams, inbox.stored()))
        return to_multiset(invoices.read_return_matches(inbox.stored()), *columns)

    inbox.land(
        "return_invoice",
        make_invoice(1, -week_seconds),
        make_invoice(None, 0),
        make_invoice(4, 0),
    )
    inbox.land("movement")
    assert not run_matching()
    inbox.land("movement", *map(make_return, (1, 2, 2, 3, None)))
    base_expected = {
        (1, True, -week_seconds): 1,
        (3, False, None): 1,
        (None, False, None): 1,
    }
    assert run_matching() == base_expected | {(2, False, None): 2}
    inbox.land(
        "return_invoice",
        make_invoice(2, week_seconds),
        make_invoice(3, week_seconds + 1),
    )
    assert run_matching() == base_expected | {(2, True, week_seconds): 2}
    assert inbox.stored().read(invoices.SETTLED).isEmpty()

    inbox.land("movement", make_return(6, start + timedelta(days=70)))
    inbox.land("return_invoice", make_invoice(6, 10 * week_seconds - 0.5))
    assert run_matching() == base_expected | {
        (2, True, week_seconds): 2,
        (6, True, 0): 1,
    }
    assert to_multiset(
        inbox.stored().read(invoices.SETTLED), *columns
    ) == base_expected | {(2, True, week_seconds): 2}
    assert to_multiset(inbox.stored().read(invoices.PENDING), "txn_id") == {(6,): 2}

    # Rows that arrive ten weeks late are still matched and do not block later rows.
    expected = base_expected | {(2, True, week_seconds): 2, (6, True, 0): 1}
    del expected[3, False, None]
    expected |= {
        (3, True, 60): 1,
        (4, True, 0): 1,
        (5, False, None): 1,
        (None, False, None): 2,
    }
    inbox.land("movement", *map(make_return, (4, 5, None)))
    inbox.land("return_invoice", make_invoice(3, 60))
    assert run_matching() == expected
    inbox.land("movement", make_return(7, start + timedelta(days=71)))
    assert run_matching() == expected | {(7, False, None): 1}


def test_unmatched_invoices_on_hot_key_use_skew_join(spark, root):
    pending_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id div 3 + 1) AS txn_id",
        "1 AS store_id",
        "NULL AS product_code",
        "if(id % 3 = 1, -1, NULL) AS qty_milli",
        "xxhash64(id) AS invoice_no",
        "id AS posted",
    )
    target = TableSet(spark, root)
    target.replace(invoices.PENDING, pending_df)
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, RECOMMENDED_SETTINGS | skew_join_settings):
        summary_df = invoices.read_return_matches(target).agg(F.count("invoice_no"))
        assert summary_df.collect()[0][0] == 30_000
        assert re.search(r"skew=true\) LeftSemi", get_physical_plan(summary_df))
