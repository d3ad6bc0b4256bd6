import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, nullif

from ledgersync.jobs import sheets
from ledgersync.plans.feeds import SHEET_SCHEMA, build_combined_feed
from ledgersync.session import session_settings
from ledgersync.storage.tables import TableSet
from tests.compare import to_multiset
from tests.made_up import EDGE_CASE_TEXTS, SHOP_SCOPE

HEADER = list(SHEET_SCHEMA)
RECORD = (
    "1,2,2026-01-05,007,3,A,(1)2,a@example.com,2/1,2026-01-05,101,Board,Boards,1.5,2.5"
)


@pytest.fixture
def rows(shop):
    return build_combined_feed(shop, SHOP_SCOPE)


def read_csv_files(folder) -> list[list[list[str]]]:
    contents = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            contents.append(list(csv.reader(csv_file)))
    return contents


def import_lines(spark, tmp_path, *lines):
    (tmp_path / "sheet.csv").write_text("\n".join(lines) + "\n")
    target = TableSet(spark, str(tmp_path / "imported"))
    cells = sheets.read_cells(spark, str(tmp_path / "sheet.csv"))
    return sheets.import_sheet(cells, target), target


def test_export_writes_sorted_files_within_row_limit_with_one_header_each(rows, root):
    assert sheets.export_sheet(rows, root, rows_per_file=5)
    files = read_csv_files(root)
    assert all(file[0] == HEADER and 1 <= len(file[1:]) <= 5 for file in files)
    records = [record for file in files for record in file[1:]]
    invoices = [int(record[1]) for record in records]
    assert invoices == [500, 501, 499, 502, 502, 502, 502, 503, 900, 901, 902, 903, 906]
    assert records[0][:4] == ["36000", "500", "2026-01-05", "00000000001"]
    assert records[-1][2] == records[-2][-1] == ""


def test_export_writes_nothing_for_empty_input(rows, root):
    assert not sheets.export_sheet(rows.filter("col_nfno = 0"), root)
    assert not Path(root).exists()


def test_edge_case_text_round_trips_through_python_csv_and_import(
    spark, rows, tmp_path
):
    input_df = rows.filter("col_nfno = 500").withColumn(
        "client_name", explode(lit(EDGE_CASE_TEXTS))
    )
    sheet_path = str(tmp_path / "sheet")
    sheets.export_sheet(input_df, sheet_path)
    name_index = HEADER.index("client_name")
    names = [
        record[name_index] for file in read_csv_files(sheet_path) for record in file[1:]
    ]
    assert Counter(names) == Counter(EDGE_CASE_TEXTS)
    target = TableSet(spark, str(tmp_path / "imported"))
    imported = sheets.import_sheet(sheets.read_cells(spark, sheet_path), target)
    expected = input_df.withColumn("client_name", nullif("client_name", lit("")))
    assert to_multiset(imported, *HEADER) == to_multiset(expected, *HEADER)


def test_records_with_invalid_keys_are_quarantined_unchanged(spark, tmp_path):
    missing_time = RECORD[1:]
    bad_date = RECORD.replace("2026-01-05", "5 Jan", 1)
    imported, target = import_lines(
        spark, tmp_path, ",".join(HEADER), RECORD, missing_time, bad_date
    )
    assert to_multiset(imported, "accepted") == {(True,): 1, (False,): 2}
    rejected_dates = target.read(sheets.REJECTED).select(
        col("cells")[HEADER.index("col_date")]
    )
    assert set(to_multiset(rejected_dates)) == {("2026-01-05",), ("5 Jan",)}


@pytest.mark.parametrize(
    ("header", "record", "complaint"),
    [
        (HEADER[::-1], RECORD, "header"),
        (HEADER[:-1], RECORD, "header"),
        ([name.upper() for name in HEADER], RECORD, "header"),
        (HEADER, RECORD + ",extra", "MALFORMED"),
        (HEADER, RECORD.replace("1.5", "lots"), "quantity is not a number: lots"),
    ],
)
def test_malformed_sheet_raises_and_commits_nothing(
    spark, tmp_path, header, record, complaint
):
    with pytest.raises(Exception, match=complaint):
        import_lines(spark, tmp_path, ",".join(header), record)
    assert TableSet(spark, str(tmp_path / "imported")).version == 0


def test_chunk_numbers_restart_per_feed_and_files_are_sorted(spark, rows, root):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sheets.export_chunks(rows, root, rows_per_chunk=3)
    files = sorted(Path(root).glob("*.parquet"))
    records = [record for file in files for record in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [record["position"] for record in records] == list(range(1, 14))
    assert [record["chunk"] for record in records] == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        1,
        1,
        1,
        2,
        2,
    ]
    assert list(records[0])[:15] == HEADER
