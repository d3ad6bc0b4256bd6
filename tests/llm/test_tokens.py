"""Test the encoder, token store and sequence packing against per-text reference tokenization."""

import json
import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id
from tokenizers import Tokenizer

from ledgersync.llm import tokenizer
from ledgersync.llm.packing import decompose, pack, write_buckets
from ledgersync.llm.queries import packed_sequences, stored_tokens
from ledgersync.llm.token_store import TokenStore
from ledgersync.llm.tokenizer import Encoder, default_tokenizer_path
from ledgersync.session import session_settings
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    reference_token_ids,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

FRAGMENTS = [*"   \n\n", *"\t\r\x1c \u0085　aé日7!.'", "'s", "the", "<|endoftext|>"]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "nameless"),
    (5, "one"),
    (-3, generate_text(1, 60_000)),
]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    offsets, ids = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(default_tokenizer_path().read_text(encoding="utf-8"))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, 7) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_CHUNKS", 100)
    for seed in range(3):
        texts = [generate_text(seed, 700), "x" * 5000]
        assert encode_texts(encoder, texts) == [
            reference_token_ids(text, 7) for text in texts
        ]


def test_only_distinct_punctuation_uses_regex_splitting():
    # Synthetic texts: every permutation of the same few words.
    words = ["plain", "été,", "über", "слово.", "λόγος"]
    texts = [" ".join(permutation) for permutation in permutations(words)]
    fresh_encoder = Encoder(default_tokenizer_path().read_text(encoding="utf-8"))
    fresh_encoder._encode = encode_spy = Mock(wraps=fresh_encoder._encode)
    assert encode_texts(fresh_encoder, texts) == [
        reference_token_ids(text, 7) for text in texts
    ]
    assert sorted(
        chunk for call in encode_spy.mock_calls for chunk in call.args[0][0]
    ) == [",", "."]


def test_frequently_used_chunk_is_not_evicted_from_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_CHUNKS", 100)
    fresh_encoder = Encoder(default_tokenizer_path().read_text(encoding="utf-8"))
    fresh_encoder._encode = encode_spy = Mock(wraps=fresh_encoder._encode)
    for block in range(8):
        texts = [f"{block}-{n}" for n in range(60)] + ["late-comer"] * (block > 0)
        assert encode_texts(fresh_encoder, texts) == [
            reference_token_ids(text, 7) for text in texts
        ]
    assert (
        sum(call.args[0][0].count("late-comer") for call in encode_spy.mock_calls) == 1
    )
    assert len(fresh_encoder._known_chunks) == 100


def test_non_ascii_letters_marks_and_whitespace_match_whole_text_encoding(encoder):
    extra_characters = [
        *filter(str.isspace, map(chr, range(0x800, 0x10000))),
        *"\u180e\u200b\ufeff日😀",
    ]
    characters = [*map(chr, range(0x800)), *extra_characters]
    texts = [f"{c}. a{c}b  {c}!\n\n{c} {c}  \n{c}'s {c}" for c in characters]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, 7) for text in texts
    ]


@pytest.mark.parametrize(
    "merged_controls, ignore_merges", [(1, False), (32, False), (0, True)]
)
def test_word_boundaries_are_preserved_with_custom_vocabulary(
    merged_controls, ignore_merges
):
    config = json.loads(default_tokenizer_path().read_text(encoding="utf-8"))
    model = config["model"] | {"ignore_merges": ignore_merges}
    merges = [["q", chr(256 + byte)] for byte in range(merged_controls)]
    model["merges"] = merges + model["merges"]
    for token in [*map("".join, merges), "Ġqzqzq"]:
        model["vocab"][token] = len(model["vocab"])
    reference_tokenizer = Tokenizer.from_str(json.dumps(config | {"model": model}))
    reference_tokenizer.add_tokens(["MASK", "été"])
    # Synthetic texts built from the tokens added above.
    texts = ["q qq qzqzq q\0 aMASKb MASK.", "q\n\nété  été, qété q"]
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(Encoder(reference_tokenizer.to_str()), texts) == expected


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_json = (
        default_tokenizer_path()
        .with_name("word_bpe_49k.json")
        .read_text(encoding="utf-8")
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(Encoder(tokenizer_json), texts) == expected


def test_token_store_round_trips_all_rows_with_contiguous_offsets(
    spark, root, many_partitions
):
    TokenStore(spark, root).write(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS)), end_id=0
    )
    start, expected = 0, []
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda row: -99 if row[0] is None else row[0]
    ):
        ids = reference_token_ids(text, 0)
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        list(map(tuple, TokenStore(spark, root).read().orderBy("start").collect()))
        == expected
    )
    files = sorted(Path(root, "tokens").glob("*.orc"))
    assert len(files) > 2
    stored_ids = [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ]
    assert stored_ids == [ids for *_, ids in expected]
    range_df = TokenStore(spark, root).read_between(5, 5)
    assert sorted(map(tuple, range_df.collect())) == [
        row for row in expected if row[0] == 5
    ]
    assert sum("/tokens/" in file for file in range_df.inputFiles()) <= 2
    assert TokenStore(spark, root).read_between(900, 999).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        TokenStore(spark, root).write(create_docs_df(spark, EDGE_CASE_ROWS), end_id=0)


def test_orc_stripes_split_across_partitions_and_indexes_skip_rows(spark, root):
    docs = create_docs_df(spark, [(2 * n, generate_text(n, 200)) for n in range(4000)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        TokenStore(spark, root).write(
            docs, 0, stripe_bytes=1 << 19, rows_per_index_entry=1000
        )
    (file,) = Path(root, "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 1
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        assert (
            len(
                to_multiset(TokenStore(spark, root).read().select(spark_partition_id()))
            )
            > 1
        )
    stored_df = spark.read.orc(str(file))
    assert 0 < rows_scanned(stored_df.filter("doc_id = 3000")) <= 1000
    # This ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert rows_scanned(stored_df.filter("doc_id = 3001")) == 0
    (last_row,) = TokenStore(spark, root).read().filter("doc_id = 7998").collect()
    assert (
        last_row.start + last_row.n_tokens
        == stored_df.agg(F.sum(size("ids"))).first()[0]
    )


def test_decompose_splits_lengths_into_powers_of_two():
    row_indices, lengths = decompose(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert row_indices.tolist() == [0, 0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


def test_pack_emits_each_token_once_and_preserves_input_order_within_buckets(
    spark, root
):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids, start = reference_token_ids(text, 1), 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            token_bytes = np.array(ids[start : start + length], "<u4").tobytes()
            expected.append((doc_id, start, length, len(ids), token_bytes))
            start += length
    expected = [
        (n, *sequence)
        for n, sequence in enumerate(sorted(expected, key=lambda row: -row[2]))
    ]
    sequences = pack(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS)),
        end_id=1,
        max_length=64,
    )
    assert to_multiset(sequences) == Counter(expected)
    write_buckets(sequences, root)
    assert len(list(Path(root).glob("length=*"))) == 7
    assert to_multiset(spark.read.parquet(root), *sequences.columns) == Counter(
        expected
    )
    with pytest.raises(ValueError, match="power of two"):
        pack(create_docs_df(spark, EDGE_CASE_ROWS), 1, max_length=100)


def test_queries_report_token_id_checksums(spark, odd_corpus):
    texts = read_texts(odd_corpus)
    stored_checksums = {
        row.doc_id: row.ids_crc32 for row in stored_tokens(spark, odd_corpus).collect()
    }
    assert stored_checksums == {
        doc_id: checksum(reference_token_ids(text, 0)) for doc_id, text in texts.items()
    }
    sequences = packed_sequences(spark, odd_corpus).collect()
    assert max(sequence.length for sequence in sequences) == 2048
    for sequence in sequences:
        ids = reference_token_ids(texts[sequence.doc_id], 1)
        assert sequence.ids_crc32 == checksum(
            ids[sequence.start : sequence.start + sequence.length]
        )
        assert (sequence.doc_tokens, sequence.offset) == (len(ids), 0)
