from ledgersync.llm.tasks import map_blocks
from tests.llm.corpora import create_docs_df


def test_map_blocks_bounds_block_size_and_preserves_row_order(spark):
    rows = [(n, "x" * (5000 if n == 7 else n % 3 * 100)) for n in range(200)]

    def get_doc_ids(block):
        return {"ids": [block["doc_id"].to_pylist()]}

    docs = create_docs_df(spark, rows).coalesce(1)
    blocks = map_blocks(
        docs, get_doc_ids, "ids array<bigint>", block_bytes=1000
    ).collect()
    assert [n for (ids,) in blocks for n in ids] == list(range(200))
    assert all(sum(len(rows[n][1]) for n in ids[1:]) <= 1000 for (ids,) in blocks)
