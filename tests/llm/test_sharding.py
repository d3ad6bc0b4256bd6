import zlib
from collections import Counter

import numpy as np
import pytest

from ledgersync.llm.queries import document_shards
from ledgersync.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text, read_texts


def reference_jump_hash(key: int, shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_reference_implementation(shards):
    keys = np.append(
        np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500), [0, -1, 256]
    )
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(k, shards) for k in keys.tolist()
    ]


def test_shards_are_balanced_and_adding_one_moves_minimal_keys():
    keys = np.random.default_rng(2).integers(0, 2**63 - 1, 400_000)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert np.bincount(before) == pytest.approx([10_000] * 40, rel=0.04)
    assert set(after[before != after]) == {40}
    assert (before != after).mean() == pytest.approx(1 / 41, rel=0.04)


def test_edge_case_rows_get_contiguous_slots_in_key_order(spark, many_partitions):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 9),
        *[(7, "hot")] * 60,
        (None, "a"),
        (None, generate_text(1, 90_000)),
    ]
    sharded_df = assign_shards(
        corpora.with_conflicting_columns(create_docs_df(spark, rows)), 3
    )
    actual = sorted(sharded_df.select("shard", "slot", "doc_id", "text").collect())
    assert Counter(row[2:] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(rows))
    for shard in range(3):
        slots, ids = zip(*(row[1:3] for row in actual if row.shard == shard))
        assert slots == tuple(range(len(slots)))
        assert list(ids) == sorted(
            ids, key=lambda doc_id: -1 if doc_id is None else doc_id
        )
    corpora.assert_columns_preserved(sharded_df, "shard", "slot")


def test_applying_row_moves_matches_full_reshard(spark, root):
    docs = create_docs_df(spark, [(n, "text") for n in range(300)])
    write_shards(docs, root, 4)
    shard_by_doc_id = dict(spark.read.parquet(root).select("doc_id", "shard").collect())
    for row in rows_to_move(docs, 4, 6).collect():
        assert shard_by_doc_id[row.doc_id] == row.shard
        shard_by_doc_id[row.doc_id] = row.grown_shard
    assert shard_by_doc_id == dict(
        assign_shards(docs, 6).select("doc_id", "shard").collect()
    )


def test_document_shards_reports_size_checksum_and_shard(spark, odd_corpus):
    texts = {
        doc_id: (text or "").encode() for doc_id, text in read_texts(odd_corpus).items()
    }
    actual = document_shards(spark, odd_corpus).collect()
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row[1:4] for row in actual} == expected
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in actual
    )
