import json
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit
from ledgersync.functions.dates import to_date
from ledgersync.sources.quarantine import (
    VALIDATED_TABLES,
    QUARANTINE_TABLES,
    quarantine,
)
from ledgersync.sources.revisions import revised
from ledgersync.sources.schemas import SOURCE_SCHEMAS, SchemaMismatch
from ledgersync.sources.snapshot import read_snapshot, take_snapshot
from ledgersync.sources.tables import from_parquet
from ledgersync.storage.tables import TableSet
from tests.compare import to_multiset
from tests.made_up import SHOP


@pytest.fixture
def url(spark) -> str:
    """Return a JDBC URL for a new in-memory database on Spark's bundled Derby (no server needed)."""
    null_log_stream = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_log_stream)
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


def insert(sources, url: str, table_mapping: dict) -> None:
    for name, remote_table in table_mapping.items():
        writer = (
            sources[name]
            .drop("posted_at")
            .withColumnsRenamed(remote_table.columns)
            .write
        )
        if "product_code" in remote_table.columns:
            column_ddl = f"{remote_table.column('product_code')} VARCHAR(16)"
            writer = writer.option("createTableColumnTypes", column_ddl)
        writer.jdbc(url, remote_table.name, "append")


def test_revision_replaces_entire_transaction_in_target_table_only(sources_of):
    lines = [
        (1, 1, "a", 1),
        (1, 2, "b", 2),
        (2, 1, "c", 3),
        (3, 1, "d", 4),
        (None, 1, "e", 5),
    ]
    revisions = [(1, 1, "f", 6, False)] * 2 + [
        (2, 1, "c", 3, True),
        (4, 1, "g", 7, False),
    ]
    sources = sources_of(
        sale_line=lines, sale_price=lines, sale_line_revision=revisions
    )
    codes = to_multiset(revised(sources)["sale_line"], "product_code")
    assert codes == {("d",): 1, ("e",): 1, ("f",): 2, ("g",): 1}
    assert to_multiset(revised(sources)["sale_price"]) == to_multiset(
        sources["sale_price"]
    )


def test_schema_check_reports_missing_and_mistyped_columns_and_widens_integers(
    spark, shop, tmp_path
):
    invalid_df = (
        shop["product"].drop("product_name").withColumn("category_id", lit(1.5))
    )
    invalid_df.write.parquet(str(tmp_path / "product.parquet"))
    int_id_df = shop["category"].withColumn(
        "category_id", col("category_id").cast("int")
    )
    int_id_df.write.parquet(str(tmp_path / "category.parquet"))
    sources = from_parquet(spark, str(tmp_path), verify=True)
    expected_error = "product.product_name is missing; product.category_id is double"
    with pytest.raises(SchemaMismatch, match=expected_error):
        sources["product"]
    assert to_multiset(sources["category"]) == to_multiset(shop["category"])


def test_snapshot_is_atomic_and_stays_readable_after_next_snapshot(
    spark, shop, odd_folder, root
):
    sources = from_parquet(spark, odd_folder)
    target = TableSet(spark, root)
    first_snapshot = take_snapshot(sources, target)
    with pytest.raises(SchemaMismatch, match="client.email"):
        take_snapshot(shop.replace(client=shop["client"].drop("email")), target)
    take_snapshot(shop, target)
    for name in SOURCE_SCHEMAS:
        assert to_multiset(first_snapshot[name]) == to_multiset(sources[name])
    assert to_multiset(read_snapshot(TableSet(spark, root))["movement"]) == to_multiset(
        shop["movement"]
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_folder, root):
    sources = from_parquet(spark, odd_folder)
    target = TableSet(spark, root)
    clean_sources = quarantine(sources, target)
    for name in VALIDATED_TABLES:
        valid = to_multiset(clean_sources[name])
        quarantined = to_multiset(target.read(QUARANTINE_TABLES[name]).drop("faults"))
        assert (
            valid and quarantined and valid + quarantined == to_multiset(sources[name])
        )
