from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgersync.jobs.client_totals import (
    FOLDED,
    applied_batches,
    merge_client_totals,
    read_client_totals,
)
from ledgersync.plans.facts import build_facts
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.scratch import materialize, get_checkpoint_dir
from ledgersync.storage.tables import Table, TableSet
from tests.compare import to_multiset

NUMBERS = Table("numbers", {"part": "string", "n": "bigint"}, partition_by=("part",))


def test_rows_are_visible_only_after_commit_and_replaced_files_are_retained(
    spark, root
):
    tables = TableSet(spark, root)
    staged_folders = tables.write(
        NUMBERS, create_literal_df(spark, [("a", 1)], NUMBERS.schema)
    )
    assert TableSet(spark, root).read(NUMBERS).isEmpty()
    tables.commit(staged_folders, notes={"step": 1})
    previous_snapshot = TableSet(spark, root)
    tables.replace(NUMBERS, create_literal_df(spark, [("b", 2)], NUMBERS.schema))
    assert to_multiset(TableSet(spark, root).read(NUMBERS)) == {("b", 2): 1}
    assert to_multiset(previous_snapshot.read(NUMBERS)) == {("a", 1): 1}
    assert TableSet(spark, root).notes == {"step": 1}
    assert tables.unused_folders(NUMBERS) == [
        f"{root}/{folder}" for folder in staged_folders
    ]


def test_partially_written_commit_is_ignored(spark, root):
    TableSet(spark, root).replace(
        NUMBERS, create_literal_df(spark, [("a", 1)], NUMBERS.schema)
    )
    # Simulate the truncated file left by a job that stopped mid-commit.
    Path(root, "commits", "_draft-0").write_text('{"version": 2, "fol')
    assert to_multiset(TableSet(spark, root).read(NUMBERS)) == {("a", 1): 1}


def test_versions_are_readable_when_commit_log_spans_multiple_folders(
    spark, root, monkeypatch
):
    monkeypatch.setattr("ledgersync.storage.tables._COMMITS_PER_FOLDER", 2)
    for step in range(1, 6):
        TableSet(spark, root).commit(notes={"step": step})
    assert len(list(Path(root).glob("commits*"))) == 3
    steps = [
        TableSet(spark, root, version).notes.get("step")
        for version in (0, 1, 2, 5, None)
    ]
    assert steps == [None, 1, 2, 5, 5]


def test_merge_rewrites_only_affected_partitions(spark, root):
    tables = TableSet(spark, root)
    tables.replace(
        NUMBERS, create_literal_df(spark, [("a", 1), ("aa", 2)], NUMBERS.schema)
    )
    _, unaffected_folder = tables.folders(NUMBERS)
    changes = create_literal_df(spark, [("a", 3), ("b", 4)], NUMBERS.schema)
    tables.merge(
        NUMBERS, changes, lambda existing_df, new_df: existing_df.unionByName(new_df)
    )
    assert set(to_multiset(tables.read(NUMBERS))) == {
        ("a", 1),
        ("aa", 2),
        ("a", 3),
        ("b", 4),
    }
    assert unaffected_folder in tables.folders(NUMBERS)


def test_compaction_reduces_folder_count_and_preserves_duplicates(spark, root):
    tables = TableSet(spark, root)
    for _ in range(3):
        tables.commit(
            tables.write(NUMBERS, create_literal_df(spark, [("a", 1)], NUMBERS.schema))
        )
    tables.gather(NUMBERS)
    assert len(tables.folders(NUMBERS)) == 1
    assert to_multiset(tables.read(NUMBERS)) == {("a", 1): 3}


def test_materialize_writes_to_checkpoint_dir(spark):
    for file in materialize(spark.range(3)).inputFiles():
        assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_incremental_client_totals_are_idempotent_and_match_full_load(
    spark, shop, tmp_path
):
    facts = build_facts(shop)
    incremental_path = str(tmp_path / "steps")
    full_path = str(tmp_path / "once")
    first_batch = facts.filter("col_date <= '2026-01-01'")
    second_batch = facts.filter("col_date > '2026-01-01'")
    applied = [
        merge_client_totals(batch_df, batch_id, TableSet(spark, incremental_path))
        for batch_df, batch_id in (
            (first_batch, 1),
            (second_batch, 2),
            (first_batch, 1),
            (second_batch, 2),
        )
    ]
    assert applied == [True, True, False, False]
    assert applied_batches(TableSet(spark, incremental_path)) == [1, 2]
    merge_client_totals(facts, 2, TableSet(spark, full_path))
    incremental_totals, full_totals = (
        to_multiset(read_client_totals(TableSet(spark, p)))
        for p in (incremental_path, full_path)
    )
    assert incremental_totals == full_totals
    assert {totals[:4] for totals in full_totals} == {
        (1, 11, 171755, -40581),
        (2, 2, 550, -12),
    }


def test_small_batches_do_not_rewrite_compacted_totals(spark, root):
    target = TableSet(spark, root)

    def merge_batch(batch_id, *client_id_range):
        sale_exprs = (
            "'sales' AS feed",
            "DATE '2026-01-01' AS col_date",
            "10L AS amount_cents",
        )
        merge_client_totals(
            spark.range(*client_id_range).selectExpr("id client_id", *sale_exprs),
            batch_id,
            target,
        )
        return to_multiset(read_client_totals(target), "sales_cents")

    merge_batch(1, 100)
    compacted_folders = target.folders(FOLDED)
    assert merge_batch(2, 98, 102) == {(10,): 100, (20,): 2}
    assert merge_batch(3, 99, 101) == {(10,): 99, (20,): 2, (30,): 1}
    assert target.folders(FOLDED) == compacted_folders
    assert merge_batch(4, 50, 100) == {(10,): 51, (20,): 49, (30,): 1, (40,): 1}
    assert target.folders(FOLDED) != compacted_folders
