from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import spark_partition_id

from ledgersync.llm.corpus import read_documents, spread
from ledgersync.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table, write_corpus

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, "twin")] * 40,
    *((n, generate_text(n, 50)) for n in range(27)),
]


@pytest.fixture(autouse=True)
def eight_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)


def rows_per_partition(docs) -> list[int]:
    return [count for _, count in docs.groupBy(spark_partition_id()).count().collect()]


def test_single_row_group_is_repartitioned_evenly_preserving_order(spark, tmp_path):
    rows = ROWS + [(n, Random(n).randbytes(1000).hex()) for n in range(100, 5100)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        docs = read_documents(spark, write_corpus(tmp_path, rows, {}))
        repartitioned_df = spread(docs)
        assert repartitioned_df.collect() == docs.collect()
        assert rows_per_partition(docs) == [len(rows)]
        assert max(rows_per_partition(repartitioned_df)) < len(rows) / 6


def test_splittable_file_is_not_rewritten(spark, tmp_path):
    pq.write_table(table(ROWS), tmp_path / "documents.parquet", row_group_size=5)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        docs = read_documents(spark, str(tmp_path))
        assert spread(docs) is docs


def test_empty_table_is_not_rewritten(spark, tmp_path):
    docs = read_documents(spark, write_corpus(tmp_path, [], {}))
    assert spread(docs) is docs
