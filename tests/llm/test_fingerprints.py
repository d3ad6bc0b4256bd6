import pytest
from xxhash import xxh64_intdigest

from ledgersync.llm.fingerprints import (
    SyncmerConfig,
    align,
    jaccard_similarity,
    fingerprint_to_hex,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

SPARK_SEED = 42


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hash_sequence(symbols: list[str]) -> int:
    sequence_hash = SPARK_SEED
    for symbol in symbols:
        symbol_hash = xxh64_intdigest(symbol.encode(), SPARK_SEED)
        sequence_hash = xxh64_intdigest(
            symbol_hash.to_bytes(8, "little"), sequence_hash
        )
    return to_signed_int64(sequence_hash)


def brute_force_anchors(symbols: list[str], k: int, s: int) -> list[tuple[int, int]]:
    anchors = []
    for start in range(len(symbols) - k + 1):
        kmer = symbols[start : start + k]
        smer_hashes = [hash_sequence(kmer[i : i + s]) for i in range(k - s + 1)]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, hash_sequence(kmer)))
    return anchors or ([(0, hash_sequence(symbols))] if symbols else [])


def collect_anchors(
    spark, texts, syncmers=SyncmerConfig()
) -> list[list[tuple[int, int]]]:
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in texts])
    )
    return [
        list(map(tuple, anchors))
        for (anchors,) in docs.select(syncmers.anchors()).collect()
    ]


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(3, 1), SyncmerConfig(12, 4, True)]
)
def test_anchors_match_brute_force(spark, syncmers):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(6, 16)),
        generate_text(1, 300),
        generate_text(1, 300),
    ]
    tokenize = (lambda text: list(text or "")) if syncmers.by_character else words_of
    expected = [
        brute_force_anchors(tokenize(text), syncmers.k, syncmers.s) for text in texts
    ]
    assert collect_anchors(spark, texts, syncmers) == expected


def test_long_text_anchors_have_bounded_gaps_and_expected_density(spark):
    (anchors,) = collect_anchors(spark, [generate_text(1, 200_000)])
    starts = [start for start, _ in anchors]
    assert max(b - a for a, b in zip([0, *starts], [*starts, 200_000 - 8])) <= 6
    assert len(starts) / 200_000 == pytest.approx(2 / 7, rel=0.03)


def test_passage_anchors_are_context_independent(spark):
    passage = generate_text(1, 13)
    passage_anchors, *context_anchors = collect_anchors(
        spark, [passage, *(f"{generate_text(n, n)} {passage} x" for n in (5, 40))]
    )
    for offset, anchors in zip((5, 40), context_anchors):
        assert {
            (start + offset, anchor_hash) for start, anchor_hash in passage_anchors
        } <= set(anchors)


def test_jaccard_similarity_reflects_overlap_and_runs_in_jvm(spark):
    shared = generate_text(1, 2000)
    syncmers = SyncmerConfig()
    pairs = [
        (shared, shared),
        (f"{shared} {generate_text(2, 1000)}", f"{generate_text(3, 1000)} {shared}"),
    ]
    pairs += [(shared, generate_text(4, 2000)), (None, ""), (None, "one")]
    left = syncmers.fingerprint("a")
    right = syncmers.fingerprint("b")
    result = spark.createDataFrame(pairs, "a string, b string").select(
        jaccard_similarity(left, right),
        fingerprint_to_hex(left) == fingerprint_to_hex(right),
    )
    similarities, hex_matches = zip(*result.collect())
    assert similarities == pytest.approx([1, 0.5, 0, 1, 0], abs=0.03)
    assert hex_matches == (True, False, False, True, False)
    assert "EvalPython" not in get_physical_plan(result)


def test_align_finds_offsets_of_moved_passages(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 80)
    reordered = f"{generate_text(3, 7)} {second} {first}"
    rows = [
        (1, f"{first} {second}"),
        (2, reordered),
        (2, reordered),
        (3, generate_text(4, 99)),
        (4, None),
    ]
    pairs = [(1, 2), (1, 2), (1, 3), (1, 4), (1, 9), (None, 2)]
    pairs = spark.createDataFrame(pairs, "left_id bigint, right_id bigint")
    docs = with_conflicting_columns(create_docs_df(spark, [*rows, (None, first)]))
    backward, forward = sorted(align(docs, pairs).collect())
    assert (backward[:3], forward[:3]) == ((1, 2, -53), (1, 2, 87))
    assert 60 <= backward.left_start <= 66 and 134 <= backward.left_end <= 140
    assert 0 <= forward.left_start <= 6 and 54 <= forward.left_end <= 60
    assert align(docs.limit(0), pairs).isEmpty()
