"""Small test corpora. All texts are synthetic, including the low-quality and edge-case ones."""

import re
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgersync.llm.tokenizer import default_tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO three",
    "  one two\tthree \n",
    "É é İ ß café café",
    "no break next\u0085line　 wide\x1c\x1f end",
    "日本語の文章 \U0001fa9a\U0001fa9a \x00 nul",
    "12 345 !!! ### <|endoftext|> it's",
    "same " * 40,
]
# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc row key hash shard slot place count copy draw first last rate size weight root node "
    "position variant dropped lines n_lines n_dropped score kept n_words part ids length start "
    "bucket label categories own_text _slice _group _origin"
).split() + ["a.b c"]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta re on in th er an st ou le"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def table(rows: list[tuple]) -> pa.Table:
    """Build a documents table from (doc_id, text) tuples with optional language and source."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that each conflicting column appears once and exactly the ``replaced`` ones changed."""
    assert len(set(result.columns)) == len(result.columns)
    first_row = result.first()
    assert {name for name in CONFLICTING_COLUMNS if first_row[name] != "mine"} == set(
        replaced
    )


def write_corpus(folder: Path, rows: list[tuple], labels: dict[int, int | None]) -> str:
    pq.write_table(table(rows), folder / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), "int32"),
    }
    pq.write_table(pa.table(label_columns), folder / "labels.parquet")
    return str(folder)


def read_texts(folder: str) -> dict[int, str | None]:
    columns = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    return connection


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer_path()))


def reference_token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]
