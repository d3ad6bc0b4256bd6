"""Declared schemas of the input tables.

The source has no constraints: all columns but ``posted_at`` are nullable, and any key may repeat.
"""

from ledgersync.functions.columns import Schema

SOURCE_SCHEMAS: dict[str, Schema] = {
    "sale_header": {
        "txn_id": "bigint",
        "store_id": "bigint",
        "client_id": "bigint",
        "date_key": "int",
        "time_s": "int",
        "invoice_no": "bigint",
        "invoice_series": "string",
        "posted_at": "timestamp_ntz",
    },
    "sale_line": {
        "txn_id": "bigint",
        "store_id": "bigint",
        "product_code": "string",
        "qty_milli": "bigint",
    },
    "sale_price": {
        "txn_id": "bigint",
        "store_id": "bigint",
        "product_code": "string",
        "unit_price_cents": "bigint",
    },
    "movement": {
        "txn_id": "bigint",
        "store_id": "bigint",
        "client_id": "bigint",
        "product_code": "string",
        "date_key": "int",
        "time_s": "int",
        "doc": "string",
        "qty_milli": "bigint",
        "price_cents": "bigint",
        "discount_cents": "bigint",
        "posted_at": "timestamp_ntz",
    },
    "return_invoice": {
        "txn_id": "bigint",
        "store_id": "bigint",
        "invoice_no": "bigint",
        "posted_at": "timestamp_ntz",
    },
    "client": {
        "client_id": "bigint",
        "tax_id": "string",
        "client_name": "string",
        "area_code": "string",
        "phone": "string",
        "email": "string",
    },
    "product": {
        "product_code": "string",
        "product_name": "string",
        "category_id": "bigint",
    },
    "category": {"category_id": "bigint", "category_name": "string"},
}

# Control tables for the sync, which may be stored alongside the source tables.
CONTROL_SCHEMAS: dict[str, Schema] = {
    "listed_product": {"product_no": "bigint"},
    "sync_cursor": {
        "feed": "string",
        "batch": "bigint",
        "date_key": "int",
        "time_s": "int",
        "invoice_no": "bigint",
    },
}

# Back-office revisions of whole transactions, with one revision table per editable source table.
REVISED_TABLES = ("sale_header", "sale_line", "sale_price", "movement")
REVISION_SCHEMAS: dict[str, Schema] = {
    f"{name}_revision": {**SOURCE_SCHEMAS[name], "deleted": "boolean"}
    for name in REVISED_TABLES
}

SCHEMAS = SOURCE_SCHEMAS | CONTROL_SCHEMAS | REVISION_SCHEMAS

# For each declared type, the narrower types that can be upcast to it without loss.
_UPCASTABLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}


class SchemaMismatch(ValueError):
    """An input is missing a declared column or stores it with an incompatible type."""


def check_schema(table_name: str, actual: Schema) -> None:
    """Raise `SchemaMismatch` listing any columns that are missing or incompatible in ``actual``."""
    errors = []
    for column, expected_type in SCHEMAS[table_name].items():
        if column not in actual:
            errors.append(f"{table_name}.{column} is missing")
        elif actual[column] not in (
            expected_type,
            *_UPCASTABLE_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"{table_name}.{column} is {actual[column]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
