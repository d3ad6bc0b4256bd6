"""Synthetic source data for tests. All names, tax IDs, phones and addresses are fictitious."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersync.functions.dates import date_to_key
from ledgersync.plans.scope import Scope
from ledgersync.sources.schemas import REVISED_TABLES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
POSTED_AT = datetime(2026, 3, 1)

SHOP_SCOPE = Scope(store=1, products=[101, 102, 103])
# Minimal dataset in which each row exercises one feed rule.
SHOP = {
    "category": [(5, "Boards"), (6, "Hardware")],
    "product": [
        ("  101", "Board 15mm", 5),
        ("  102", "Hinge", 6),
        ("  103", "Orphan", 9),
        ("  104", "Board 6mm", 5),
        ("  AB1", "Sample", 5),
    ],
    "listed_product": [(101,), (102,), (103,)],
    "client": [
        (1, "00000000001", "Client A", "119", "9876543210", "a@example.com"),
        (2, "00000000002", "Client B", None, "33334444", None),
    ],
    "sale_header": [
        (1, 1, 1, 20260105, 36000, 500, "1", POSTED_AT),
        (
            2,
            1,
            2,
            20260105,
            36000,
            501,
            "1",
            POSTED_AT,
        ),  # same time, higher invoice number
        (
            3,
            1,
            1,
            20260105,
            36001,
            499,
            "1",
            POSTED_AT,
        ),  # later time, lower invoice number
        (4, 1, 1, 20260131, 100, 502, "2", POSTED_AT),
        (5, 1, 1, 20260201, 100, 503, None, POSTED_AT),
        (6, 2, 1, 20260110, 100, 504, "1", POSTED_AT),  # another store
        (7, 1, 99, 20260110, 200, 505, "1", POSTED_AT),  # unknown client
        (
            8,
            1,
            1,
            20260110,
            300,
            506,
            "1",
            POSTED_AT,
        ),  # all of its lines are filtered out
    ],
    "sale_line": [
        (1, 1, "  101", 2500),
        (2, 1, "  102", 1000),
        (3, 2, "  101", 1000),  # store 2's line on store 1's header
        (4, 1, "  101", 1000),  # join fan-out: two lines x two prices
        (4, 1, "  101", 2000),
        (5, 1, "  101", 1000),
        (6, 2, "  101", 1000),
        (7, 1, "  101", 1000),
        (8, 1, "  102", 1000),  # no price
        (8, 1, "  103", 1000),  # no category
        (8, 1, "  104", 1000),  # not listed
    ],
    "sale_price": [
        (1, 1, "  101", 19990),
        (2, 1, "  102", 550),
        (3, 2, "  101", 18000),
        (4, 1, "  101", 10000),
        (4, 1, "  101", 11000),
        (5, 1, "  101", 19990),
        (6, 2, "  101", 19990),
        (7, 1, "  101", 19990),
        (8, 1, "  103", 700),
        (8, 1, "  104", 800),
    ],
    "movement": [
        (21, 1, 1, "  101", 20260101, 100, "500/123", -2000, 19990, -500, POSTED_AT),
        (22, 1, 2, "  102", 20260106, 200, "12345", -500, 25, 0, POSTED_AT),
        (23, 1, 1, "  101", 20260107, 300, "7/1/9", -500, 203, 0, POSTED_AT),
        (24, 1, 1, "  101", 20260108, 400, None, -1000, 1000, None, POSTED_AT),
        (
            25,
            1,
            1,
            "  101",
            20260109,
            500,
            "9/1",
            0,
            1000,
            0,
            POSTED_AT,
        ),  # zero qty: not a return
        (
            26,
            1,
            1,
            "  101",
            20260109,
            600,
            "9/1",
            -1000,
            1000,
            0,
            POSTED_AT,
        ),  # invoiced at store 2
        (
            27,
            1,
            1,
            "  101",
            20260230,
            700,
            "8/1",
            -1000,
            1000,
            100,
            POSTED_AT,
        ),  # invalid date
    ],
    "return_invoice": [
        (txn, 2 if txn == 26 else 1, 879 + txn, POSTED_AT) for txn in range(21, 28)
    ],
}


def shop_with_sale(date_key: int | None, store: int = 1) -> dict:
    """Return SHOP with one extra sale (transaction 50, invoice 550)."""
    extra_rows = {
        "sale_header": (50, store, 1, date_key, 100, 550, "1", POSTED_AT),
        "sale_line": (50, store, "  101", 1000),
        "sale_price": (50, store, "  101", 100),
    }
    return SHOP | {table: [*SHOP[table], row] for table, row in extra_rows.items()}


def shop_with_edit(table: str, txn_id: int, tables: dict = SHOP, **updates) -> dict:
    """Return a copy of `tables` with columns updated in one transaction's rows of `table`."""

    def update_row(row: tuple) -> tuple:
        return make_row(table, **dict(zip(SCHEMAS[table], row)) | updates)

    return tables | {
        table: [update_row(row) if row[0] == txn_id else row for row in tables[table]]
    }


def make_row(table: str, **values) -> tuple:
    """Build a row in schema order. `posted_at` defaults to POSTED_AT, other columns to null."""
    assert values.keys() <= SCHEMAS[table].keys()
    return tuple(
        {"posted_at": POSTED_AT, **values}.get(column) for column in SCHEMAS[table]
    )


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
    )
    records = [dict(zip(schema.names, values, strict=True)) for values in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: dict) -> str:
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


# Synthetic strings designed to expose parsing and comparison bugs.
EDGE_CASE_TEXTS = [
    "plain",
    "",
    " ",
    " padded ",
    "007",
    'say "hi", twice',
    '""',
    "back\\slash\\",
    "two\nlines",
    "lone\rreturn",
    "carriage\r\nreturn\r",
    "\ttab",
    "=1+1",
    "#hash",
    "null",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001fa9a\uffee",
]
_PRODUCT_CODES = [
    "  101",
    "  102",
    "  103",
    "101",
    " 0102",
    "101 ",
    "  104",
    " AB1",
    "104\n",
    "",
    "+101",
]
_UNKNOWN_PRODUCT_CODES = ["0104", " 00101", "ab1", "000", "\U0001fa9a", "\uffee"]
_BAD_DATES = [
    0,
    -1,
    20260230,
    20260100,
    20261301,
    2026015,
    202601150,
    20250229,
    20620407,
    19691231,
]
_DAYS = [date(2025, month, day) for month, day in ((1, 31), (2, 1), (12, 31))]
_DAYS += [date(2026, 1, day) for day in (1, 7, 28, 31)]
_DAYS += [date(2026, 2, 1), date(2026, 3, 8), date(2026, 6, 2)]
_TIMES = [0, 1, 1800, 3601, 8100, 9900, 84600, 86399]
_DELAYS = [-0.5, 0, 10, 3600, 3600.5, 86400, 604800, 604800.5, 3_000_000]


def generate_edge_case_tables(seed: int, num_sales: int = 240) -> dict:
    """Generate low-cardinality tables with key collisions, position ties and boundary values.

    About 1 in 25 non-timestamp values is null and 1 in 12 rows is duplicated.
    """
    rng = Random(seed)
    choice = rng.choice

    def random_product_code() -> str:
        return choice(
            choice(
                [
                    _PRODUCT_CODES[:3],
                    _PRODUCT_CODES[:3],
                    _PRODUCT_CODES,
                    _PRODUCT_CODES + _UNKNOWN_PRODUCT_CODES,
                ]
            )
        )

    def random_event_times() -> tuple:
        day, time_s = choice(_DAYS), choice(_TIMES)
        posted_at = datetime(day.year, day.month, day.day) + timedelta(
            seconds=time_s + choice(_DELAYS)
        )
        # Post future-dated rows last; otherwise they would block every cursor from the start.
        bad_dates = (
            _BAD_DATES if day == _DAYS[-1] else [d for d in _BAD_DATES if d < 20260101]
        )
        date_key = choice(bad_dates) if rng.random() < 0.15 else date_to_key(day)
        return date_key, choice([time_s] * 10 + [-1, 86400]), posted_at

    tables = {
        name: [] for name in ("sale_header", "sale_line", "sale_price", "movement")
    }
    tables["return_invoice"] = []
    for _ in range(num_sales):
        txn_id = rng.randrange(2 * num_sales)
        store = choice([1, 1, 2, 3])
        client_id = choice([1, 1, 2, *range(12)])
        date_key, time_s, posted_at = random_event_times()
        invoice_no = rng.randrange(-3, 90)
        series = choice(["1", "1", "1", "10", "101", "", "1 ", "U"])
        header = (
            txn_id,
            store,
            client_id,
            date_key,
            time_s,
            invoice_no,
            series,
            posted_at,
        )
        tables["sale_header"].append(header)
        for _ in range(rng.randint(1, 5)):
            code, doc = random_product_code(), f"{invoice_no}/{series}"
            qty = choice([1000, 1000, 500, 2500, 125, 0, -500])
            price = choice([25, 203, 203, 203, 609, 610, 1669, 67, 68, 0, -5])
            tables["sale_line"].append((txn_id, store, code, qty))
            tables["sale_price"].append((txn_id, store, code, price))
            sale_movement = (
                txn_id,
                store,
                client_id,
                code,
                date_key,
                time_s,
                doc,
                qty,
                price,
                0,
                posted_at,
            )
            tables["movement"].append(sale_movement)
            if rng.random() < 0.4:
                return_txn_id, (return_date, return_time, return_posted_at) = (
                    1000 + rng.randrange(num_sales),
                    random_event_times(),
                )
                doc = choice([doc] * 8 + [f" {doc}", f"{doc}/9", "12345", "/", ""])
                tables["movement"].append(
                    (
                        return_txn_id,
                        store,
                        client_id,
                        code,
                        return_date,
                        return_time,
                        doc,
                    )
                    + (
                        -choice([500, 1000, 4000]),
                        price,
                        choice([0, 0, 100, -100]),
                        return_posted_at,
                    )
                )
                invoiced_at = return_posted_at + choice([1, -1]) * timedelta(
                    seconds=choice(_DELAYS)
                )
                invoice_fields = (
                    choice([return_txn_id] * 9 + [0]),
                    choice([store] * 9 + [3]),
                    rng.randrange(5),
                )
                tables["return_invoice"].append((*invoice_fields, invoiced_at))
    tax_ids = [
        "00000000001",
        "000.000.000-01",
        "11111111111",
        "12345678000199",
        "123",
        " ",
    ]
    tax_ids.append("\u0661" * 11)
    emails = ["a@example.com", " A@EXAMPLE.COM ", "\u00c9@x.test", "\u00e9@x.test"]
    emails += ["b@c", "@x.test", "a b@x.test", "a@b@x.test", "c@x.test\n", "none", ""]
    tables["client"] = [
        (
            client_id,
            choice([f"{client_id:011d}"] * 7 + tax_ids),
            EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
            choice(["11", "11", "011", "1", "", "1\n", "\U0001fa9a12"]),
            choice(
                ["33334444", "987654321", "9876543210", "3333-4444", " ", "33334444\n"]
            ),
            choice(emails),
        )
        for index, client_id in enumerate([*range(1, 11), *range(2, 9), *range(20, 50)])
    ]
    tables["product"] = [
        (code, choice(EDGE_CASE_TEXTS), choice([5, 5, 6, 7, 9]))
        for code in _PRODUCT_CODES + _PRODUCT_CODES[:3]
    ]

    def inject_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(
                v if isinstance(v, datetime) or rng.randrange(25) else None
                for v in values
            )
            for values in rows
        ]
        return rows + rng.sample(rows, len(rows) // 12)

    def generate_revisions(rows: list[tuple]) -> list[tuple]:
        """Generate no-op updates, cancellations and updates that copy another row's values."""
        sampled_rows = rng.sample(rows, len(rows) // 8)
        return [
            (row[0], *choice([row, choice(rows)])[1:], rng.random() < 0.2)
            for row in sampled_rows
        ]

    cursors = [
        (20250131, 1800, 2),
        (20260101, 0, 0),
        (20251231, 8100, 3),
        (20260131, 9900, 2),
    ]
    cursors.append((20260107, 3601, 2))
    dirty_tables = {
        name: inject_nulls_and_duplicates(rows) for name, rows in tables.items()
    }
    dirty_tables |= {
        f"{name}_revision": generate_revisions(tables[name]) for name in REVISED_TABLES
    }
    return dirty_tables | {
        "category": [(5, "Boards"), (6, None), (7, "Boards"), (7, ""), (None, "Lost")],
        "listed_product": [(101,), (102,), (104,), (999,)],
        "sync_cursor": [
            (feed, batch, *cursor)
            for feed in ("sales", "returns")
            for batch, cursor in enumerate(cursors, 1)
        ],
    }
