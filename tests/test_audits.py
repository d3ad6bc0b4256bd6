"""Test each audit on a small input against hand-computed results."""

from datetime import date, datetime

import pytest

from ledgersync.audits import queries
from tests.compare import assert_rows
from tests.made_up import POSTED_AT, SHOP, make_row, shop_with_edit, write_tables


@pytest.fixture
def audit(spark, tmp_path):
    """Return a function that runs a query on the given tables; omitted tables are empty."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def shop_with_rows(**extra_rows) -> dict:
    return SHOP | {
        table: SHOP.get(table, []) + rows for table, rows in extra_rows.items()
    }


def make_header(txn_id, invoice_no=None, series="1", **values) -> tuple:
    id_fields = {"txn_id": txn_id, "invoice_no": invoice_no, "invoice_series": series}
    return make_row("sale_header", **{"store_id": 1} | id_fields | values)


def make_movement(qty_milli, doc=None, product_code="a", **values) -> tuple:
    line_fields = {"qty_milli": qty_milli, "doc": doc, "product_code": product_code}
    return make_row(
        "movement",
        **{"txn_id": 9, "store_id": 1, "client_id": 1} | line_fields | values
    )


def shop_from_sales(*sales: tuple) -> dict:
    """Build single-line sales, with IDs from 1, from (date key, time, January posting day)."""
    txn_ids = range(1, len(sales) + 1)
    return SHOP | {
        "sale_header": [
            (n, 1, 1, date_key, time_s, n, "1", datetime(2026, 1, posted_day))
            for n, (date_key, time_s, posted_day) in zip(txn_ids, sales)
        ],
        "sale_line": [(n, 1, "  101", 1000) for n in txn_ids],
        "sale_price": [(n, 1, "  101", 100) for n in txn_ids],
        "movement": [],
    }


def test_sales_drop_reasons(audit):
    dropped_lines = [
        (9, 1, "  101", 7),
        (None, 1, "  101", None),
        (8, 1, "101", 3),
        (8, 1, "101", 3),
    ]
    tables = shop_with_rows(
        sale_line=dropped_lines,
        sale_header=[make_header(1), make_header(None, client_id=1)],
    )
    assert_rows(
        audit(queries.sales_drop_reasons, **tables),
        ("delivered", 6, 5, 8500),
        ("no_header", 2, 1, 7),
        ("other_store", 1, 1, 1000),
        ("no_client", 1, 1, 1000),
        ("no_product", 2, 1, 6),
        ("not_listed", 1, 1, 1000),
        ("no_category", 1, 1, 1000),
        ("no_price", 1, 1, 1000),
    )


def test_returns_drop_reasons(audit):
    dropped_returns = [
        make_movement(-1, store_id=None),
        make_movement(-2, client_id=0),
        make_movement(-3),
        make_movement(-3),
    ]
    dropped_returns += [
        make_movement(-n, product_code=code)
        for n, code in enumerate(["  104", "  103", "  101"], 4)
    ]
    assert_rows(
        audit(queries.returns_drop_reasons, **shop_with_rows(movement=dropped_returns)),
        ("delivered", 5, 5, -5000),
        ("other_store", 1, 1, -1),
        ("no_client", 1, 1, -2),
        ("no_product", 2, 1, -6),
        ("not_listed", 1, 1, -4),
        ("no_category", 1, 1, -5),
        ("no_invoice", 1, 1, -6),
        ("invoice_elsewhere", 1, 1, -1000),
    )


def test_price_fanout(audit):
    prices = [(1, 1, "  101", None), (1, 1, "  101", 19990), *[(77, 1, "  101", 5)] * 2]
    assert_rows(
        audit(queries.price_fanout_audit, **shop_with_rows(sale_price=prices)),
        (4, 1, "  101", 2, 2, 2, 2, 10000, 11000),
        (1, 1, "  101", 1, 3, 2, 1, 19990, 19990),
    )


def test_cross_store_lines(audit):
    headers = [
        make_header(1),
        make_header(1),
        make_header(1, store_id=2),
        make_header(2),
        make_header(2, store_id=None),
    ]
    lines = [(1, 1, "a", 10), (1, 2, "a", 20), (2, 2, "a", None), (2, None, "a", 40)]
    result = audit(queries.cross_store_lines, sale_header=headers, sale_line=lines)
    assert_rows(result, (1, 2, 3, 2, 40, 2), (2, 1, 1, 1, 10, 1))


def test_duplicate_keys(audit):
    reposted_header = make_header(1, posted_at=datetime(2026, 4, 1))
    headers = [
        make_header(1),
        reposted_header,
        reposted_header,
        make_header(2),
        make_header(2, 5),
        make_header(3),
        make_header(None),
    ]
    tables = {"sale_header": headers, "sale_price": SHOP["sale_price"]}
    tables |= {
        "category": [(5, "a"), (5, "A")],
        "return_invoice": [(1, None, 1, POSTED_AT)],
    }
    assert_rows(
        audit(queries.repeated_key_audit, **tables),
        ("sale_header", 7, 1, 3, 2, 1, 3),
        ("sale_price", 10, 0, 9, 1, 1, 2),
        ("return_invoice", 1, 1, 0, 0, 0, 0),
        ("client", 0, 0, 0, 0, 0, 0),
        ("product", 0, 0, 0, 0, 0, 0),
        ("category", 2, 0, 1, 1, 1, 2),
    )


def test_invoice_gaps(audit):
    headers = [make_header(1, invoice_no) for invoice_no in (3, 4, 4, 6, 10, None)]
    headers += [
        make_header(1, 5, "1 "),
        make_header(1, 8, store_id=2),
        make_header(1, 1, ""),
        make_header(1, 3, ""),
    ]
    result = audit(queries.invoice_gaps, sale_header=headers)
    assert_rows(result, (1, "1", 5, 5, 1), (1, "1", 7, 9, 3), (1, "", 2, 2, 1))


def test_undated_invoices_are_checked_for_reuse_but_not_ordering(audit):
    def make_timestamp(hour):
        return datetime(2026, 1, 5, hour)

    invoices = [
        (1, 10, 9),
        (1, 10, 9),
        (2, 11, 11),
        (3, 11, None),
        (4, 12, None),
        (5, 12, None),
    ]
    invoices += [(6, 13, 10), (7, 14, 10)]
    headers = [
        make_header(txn_id, invoice_no, date_key=20260105, time_s=hour and hour * 3600)
        for txn_id, invoice_no, hour in invoices
    ]
    assert_rows(
        audit(queries.invoice_sequence_audit, sale_header=headers),
        (1, "1", 11, make_timestamp(11), True, False, 10, make_timestamp(9)),
        (1, "1", 12, None, True, False, 11, make_timestamp(11)),
        (1, "1", 13, make_timestamp(10), False, True, 11, make_timestamp(11)),
    )


def test_uninvoiced_returns(audit):
    refund = {"date_key": 20260120, "price_cents": 300, "discount_cents": -10}
    extra_returns = [make_movement(-500, **refund)] * 2 + [
        make_movement(-500, client_id=0, **refund),
        make_movement(-1, date_key=0),
    ]
    result = audit(queries.uninvoiced_returns, **shop_with_rows(movement=extra_returns))
    assert_rows(result, (1, date(2026, 1, 1), 3, 2, -1000 - 160 - 160))


def test_movement_reconcile(audit):
    lines = [(9, 1, code, qty) for code, qty in zip("aabcc", (2, 3, 4, 6, -6))]
    lines.append((9, None, "a", 1))
    movements = [
        make_movement(qty, product_code=code) for code, qty in zip("abbd", (5, 4, 4, 7))
    ]
    assert_rows(
        audit(
            queries.movement_reconcile,
            sale_line=lines,
            movement=[*movements, make_movement(-5)],
        ),
        (9, 1, "b", 4, 8, "differs"),
        (9, 1, "c", 6, 0, "line_only"),
        (9, 1, "d", 0, 7, "movement_only"),
    )


def test_scope_mismatch(audit):
    tables = shop_with_rows(
        listed_product=[(7,)], sale_line=[(6, 2, "  104", 5), (1, 1, "  104", None)]
    )
    assert_rows(
        audit(queries.scope_mismatch, **tables),
        ("listed_only", "  102", 2, 2000),
        ("listed_only", "  103", 1, 1000),
        ("category_only", "  104", 2, 1000),
        ("category_only", "  AB1", 0, 0),
        ("unknown_number", "7", 0, 0),
    )


def test_product_code_mismatch(audit):
    tables = shop_with_rows(
        product=[("0102", "Hinge", 6)],
        sale_line=[(1, 1, code, 1) for code in ("00101 ", "00101 ", "ab1", None)],
        movement=[make_movement(1, product_code="102")],
    )
    assert_rows(
        audit(queries.product_code_mismatch, **tables),
        ("sale_line", "00101 ", 2, 1, "  101"),
        ("sale_line", "ab1", 1, 0, None),
        ("movement", "102", 1, 2, None),
    )


def test_late_arriving_rows(audit):
    first_batch = [(20260105, 90, 5), (20260104, 10, 5), (None, 10, 5)]
    tables = shop_from_sales(
        *first_batch, (20260105, 89, 6), (20260105, 90, 6), (20260105, None, 7)
    )
    columns = (
        "col_nfno",
        "arrival_date",
        "cursor_date_key",
        "cursor_time_s",
        "cursor_invoice_no",
    )
    assert_rows(
        audit(queries.late_row_audit, **tables).select(*columns),
        (3, date(2026, 1, 5), 0, 0, 0),
        (4, date(2026, 1, 6), 20260105, 90, 1),
        (6, date(2026, 1, 7), 20260105, 90, 5),
    )


def test_closing_delay(audit):
    sales = [
        (20260105, 1, 5),
        (20260109, 1, 5),
        (20260104, 1, 5),
        (20260101, 1, 8),
        (0, 1, 8),
    ]
    assert_rows(
        audit(queries.closing_delay, **shop_from_sales(*sales)),
        ("sales", 0, 2, 2, 0.5),
        ("sales", 1, 1, 1, 0.75),
        ("sales", 7, 1, 0, 1.0),
    )


def test_cursor_hazards_counts_rows_blocked_solely_by_future_date(audit):
    tables = shop_from_sales(
        (20620101, 10, 5),
        (20260105, 10, 5),  # arrives in the same nightly batch
        (20260106, 10, 6),  # blocked
        (20260106, 20, 7),  # blocked
        (20260106, 5, 7),  # behind the cursor even without the future-dated row
        (20260100, 10, 8),  # invalid date
        (20300101, 10, 9),  # also future-dated
    )
    result = audit(queries.cursor_hazards, **tables)
    assert_rows(result, ("sales", 1, 2, date(2026, 1, 5), 20620101, 2))


def test_batch_attribution(audit):
    cursors = [("sales", 1, 20260105, 36000, 501), ("sales", 2, 20260101, 0, 0)]
    cursors.append(("sales", 3, 20260131, 100, 502))
    assert_rows(
        audit(queries.batch_attribution, **SHOP, sync_cursor=cursors),
        ("sales", 1, False, 2, 20260105, 20260105),
        ("sales", 3, False, 5, 20260105, 20260131),
        ("sales", 4, True, 1, 20260201, 20260201),
        ("returns", 1, True, 5, 20260101, 20260230),
    )


def test_sheet_hazards(audit):
    tables = shop_with_edit("client", 2, client_name="=1+1", tax_id="1234567890123456")
    assert_rows(
        audit(queries.sheet_hazards, **tables),
        ("client_name", "runs_as_formula", 2, 1, "=1+1"),
        ("document", "loses_digits", 2, 1, "1234567890123456"),
        ("document", "loses_leading_zeros", 11, 1, "00000000001"),
        # Seven sales and two returns; "/12" and "7/1/" do not parse as dates.
        ("order_code", "becomes_date", 9, 6, "499/1"),
    )


def test_client_contacts(audit):
    # All contact details are fictitious.
    clients = [
        (1, "000.000.000-01", "A", "11", "33334444", " a@example.com "),
        (2, "11111111111", "B", "011", "33334444", "a@b@example.com"),
        (3, "123", "C", "11", "3333-4444", "a@example"),
        (None, " ", "D", None, "33334444", ""),
    ]
    headers = [make_header(1, client_id=client_id) for client_id in (1, 1, 3, None)]
    assert_rows(
        audit(queries.client_contact_audit, client=clients, sale_header=headers),
        (1, "ok", "ok", "ok", 2),
        (2, "malformed", "cut", "malformed", 0),
        (3, "malformed", "malformed", "malformed", 1),
        (None, "missing", "missing", "missing", 0),
    )


def test_matches_returns_to_sales(audit):
    headers = [
        make_header(txn_id, 5, "10", date_key=date_key)
        for txn_id, date_key in ((1, None), (3, 20260105))
    ]
    headers += [
        make_header(2, 5, "10", date_key=20260105),
        make_header(4, 6, store_id=2),
    ]
    movements = [
        make_movement(-1, "5/101", date_key=20260204),
        make_movement(-2, "6/1"),
        make_movement(-3),
    ]
    movements.append(make_movement(4, "5/10"))
    assert_rows(
        audit(queries.return_origin, sale_header=headers, movement=movements),
        (9, 1, "a", -1, "5/10", 3, 2, 20260105, 30),
        (9, 1, "a", -2, "6/1", 0, None, None, None),
        (9, 1, "a", -3, None, 0, None, None, None),
    )


def test_order_code_repair(audit):
    headers = [
        make_header(1, 5, "101"),
        make_header(2, 5, "10"),
        make_header(3, 7, "U"),
    ]
    movements = [
        make_movement(-1, doc)
        for doc in ("5/101", " 007/u", " 007/u", "5/10", "08/1", "7")
    ]
    assert_rows(
        audit(queries.order_code_repair, sale_header=headers, movement=movements),
        (1, "5/101", "5/10", "5/101", 1, True),
        (1, " 007/u", " 007/u", "7/U", 2, False),
    )


def test_over_returns(audit):
    lines = [
        (1, 1, "a", 2),
        (1, 1, "a", 2),
        (1, 1, "b", 3),
        (1, 1, "c", -1),
        (1, 2, "c", 9),
    ]
    movements = [make_movement(-3, "5/1", code) for code in "aabc"] + [
        make_movement(-9, "6/1")
    ]
    tables = {
        "sale_header": [make_header(1, 5)] * 2,
        "sale_line": lines,
        "movement": movements,
    }
    assert_rows(
        audit(queries.over_returns, **tables),
        (1, "5/1", "a", 6, 4),
        (1, "5/1", "c", 3, 0),
    )


def test_return_price_check(audit):
    def make_priced_movement(qty_milli, day, time_s, price_cents):
        return make_movement(
            qty_milli, date_key=20260100 + day, time_s=time_s, price_cents=price_cents
        )

    purchases = [
        make_priced_movement(1, 2, 50, 70),
        make_priced_movement(1, 3, 10, 90),
        make_priced_movement(1, 3, 10, 80),
    ]
    purchases.append(make_priced_movement(1, 3, 11, 5))
    returns = [
        make_priced_movement(-1, 3, 10, 100),
        make_priced_movement(-1, 2, 49, 60),
        make_priced_movement(-1, 0, 10, 60),
    ]
    assert_rows(
        audit(queries.return_price_check, movement=purchases + returns),
        (9, 1, "a", 20260103, 100, 20260103, 80, 20),
        (9, 1, "a", 20260102, 60, None, None, None),
    )


def test_price_outliers(audit):
    twenty_prices = [0, 9, 10, *[30] * 7, *[40] * 8, 90, 91]
    prices = [(1, 1, "a", price) for price in (*twenty_prices, None)]
    prices += [(1, 1, "too few", price) for price in twenty_prices[1:]]
    assert_rows(
        audit(queries.price_outliers, sale_price=prices),
        (1, 1, "a", 0, 30, "low"),
        (1, 1, "a", 9, 30, "low"),
        (1, 1, "a", 91, 30, "high"),
    )


def test_price_history(audit):
    daily_prices = [
        (1, 10),
        (1, 10),
        (1, 12),
        (4, 10),
        (5, 10),
        (5, 12),
        (6, 0),
        (9, 10),
    ]
    movements = [
        make_movement(1, date_key=20260100 + day, price_cents=price)
        for day, price in daily_prices
    ]
    assert_rows(
        audit(queries.price_history, movement=movements),
        (1, "a", date(2026, 1, 1), date(2026, 1, 5), 10, 2),
        (1, "a", date(2026, 1, 5), date(2026, 1, 9), 12, 1),
        (1, "a", date(2026, 1, 9), None, 10, 1),
    )
