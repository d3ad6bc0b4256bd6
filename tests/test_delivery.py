from pathlib import Path

import pytest

from ledgersync.jobs import sheets
from ledgersync.jobs.backfill import merge_backfill, repair
from ledgersync.jobs.compaction import compact
from ledgersync.jobs.delivery import WITHDRAWN, Sheet, export_corrections, sync_to_sheet
from ledgersync.jobs.sync import sync
from ledgersync.plans.feeds import SHEET_SCHEMA
from ledgersync.plans.scope import between_days
from ledgersync.storage.ledger import Ledger
from tests.compare import to_multiset
from tests.made_up import SHOP, SHOP_SCOPE, shop_with_edit, shop_with_sale

OUTPUT_COLUMNS = ("client_name", "sku", "quantity", "total_value")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "sheet")


def visible_files(path: str) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(path).glob("[!_]*/**/*.csv")}


@pytest.mark.parametrize(
    ("owner", "step", "runs_first", "records_visible"),
    [
        (Sheet, "deliver", False, 0),
        (sheets, "export_sheet", True, 0),
        (Sheet, "save_progress", False, 3),
        (Sheet, "save_progress", True, 3),
    ],
)
def test_delivery_resumes_after_failure_at_any_step(
    spark, shop, root, path, monkeypatch, owner, step, runs_first, records_visible
):
    def run_sync(until=None):
        sync_to_sheet(shop, SHOP_SCOPE, Ledger(spark, root), Sheet(spark, path), until)

    def inject_failure(*args, original_step=getattr(owner, step)):
        if runs_first:
            original_step(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(owner, step, inject_failure)
        run_sync(until=20260106)
    assert Sheet(spark, path).records().count() == records_visible
    published_files = visible_files(path)
    run_sync()
    assert to_multiset(Sheet(spark, path).records(), *OUTPUT_COLUMNS) == to_multiset(
        Ledger(spark, root).rows(), *OUTPUT_COLUMNS
    )
    assert published_files.items() <= visible_files(path).items()


def test_delivers_backlog_without_new_rows_and_writes_no_file_when_up_to_date(
    spark, shop, root, path
):
    ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, ledger)
    sync_to_sheet(shop, SHOP_SCOPE, ledger, Sheet(spark, path))
    assert Sheet(spark, path).records().count() == 13
    published_files = visible_files(path)
    compact(ledger)
    sync_to_sheet(shop, SHOP_SCOPE, ledger, Sheet(spark, path))
    assert set(Path(path).rglob("*.csv")) == published_files.keys()
    with pytest.raises(ValueError, match="ahead of this ledger"):
        Sheet(spark, path).deliver(ledger.as_of(1))


def test_repair_propagates_to_sheet(spark, shop, sources_of, root, path):
    ledger = Ledger(spark, root)
    sheet = Sheet(spark, path)
    sync_to_sheet(shop, SHOP_SCOPE, ledger, sheet)
    tables = shop_with_edit("sale_header", 1, shop_with_sale(20260115), client_id=2)
    repair(sources_of(**tables), SHOP_SCOPE, ledger)
    sheet.deliver(ledger)
    added = to_multiset(sheet.records(), *OUTPUT_COLUMNS)
    withdrawn = to_multiset(sheet.records(WITHDRAWN), *OUTPUT_COLUMNS)
    assert withdrawn == {("Client A", "101", 2.5, 199.9): 1}
    assert added == to_multiset(ledger.rows(), *OUTPUT_COLUMNS) + withdrawn


def test_corrections_preserve_duplicates_and_skip_identically_rendered_rows(
    spark, shop, sources_of, root, path
):
    ledger = Ledger(spark, root)
    sync(shop, SHOP_SCOPE, ledger)
    base_version = ledger.tables.version
    # Null and empty emails render identically in the sheet.
    blank_email_tables = shop_with_edit("client", 2, email="")
    merge_backfill(
        sources_of(**blank_email_tables),
        SHOP_SCOPE,
        ledger,
        between_days(20260101, 20260131),
    )
    assert export_corrections(ledger, base_version, base_version + 1, path).isEmpty()
    assert not Path(path).exists()

    with_duplicate_lines = {"sale_line": SHOP["sale_line"] + SHOP["sale_line"][:1] * 2}
    without_first_return = {"movement": SHOP["movement"][1:]}
    repair(
        sources_of(**blank_email_tables | with_duplicate_lines | without_first_return),
        SHOP_SCOPE,
        ledger,
    )
    expected = {
        ("sales", "added", "500", 199.9): 2,
        ("returns", "withdrawn", "900", -404.8): 1,
    }
    for _ in range(2):
        corrections_df = export_corrections(
            ledger, base_version, base_version + 2, path
        )
        assert (
            to_multiset(corrections_df, "feed", "change", "col_nfno", "total_value")
            == expected
        )
    (content,) = visible_files(path).values()
    assert content.decode().splitlines()[0] == ",".join(
        ["feed", "change", *SHEET_SCHEMA]
    )
    assert Ledger(spark, root).tables.version == base_version + 2
    with pytest.raises(ValueError, match="no version 99"):
        export_corrections(ledger, base_version, 99, path)
