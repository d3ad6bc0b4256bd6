from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from ledgersync.llm import arrays, jaccard, prefixes, shingles
from ledgersync.llm.jaccard import JaccardJoin
from tests.compare import to_multiset
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_docs_df,
    generate_text,
    words_of,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = words_of(ascii_lower(text or ""))
    starts = range(max(1, len(words) - width + 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(sets: list, threshold: Fraction) -> dict[tuple[int, int], Fraction]:
    similarities = {
        (i, j): Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j]) or 1)
        for i, j in combinations(range(len(sets)), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def components(rows: list[tuple], width: int, threshold: Fraction) -> Counter:
    sets = [shingle_set(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for i, j in similar_pairs(sets, threshold):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    min_doc_ids = (
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    )
    return Counter(
        (row[0], len(doc_shingles), root)
        for row, doc_shingles, root in zip(rows, sets, min_doc_ids)
    )


def apply_random_edits(
    text: str, rng: Random, n_edits: int, vocabulary: int = 10**9
) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [f"w{rng.randrange(vocabulary)}"]
    return " ".join(words)


def generate_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate texts by making small edits to earlier ones, so many pairs are near the threshold."""
    rng = Random(seed)
    texts = [
        generate_text(seed + n, n, "a b c")
        for n in (1, 3, 6, 9, 17, 31, 35, 62, 70, 130)
    ]
    while len(texts) < n_texts:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.randint(0, 3), vocabulary=4)
        )
    return texts


def index_entries(sets: list, threshold: Fraction, bounds: tuple) -> list[dict]:
    doc_freq = Counter(token for tokens in sets for token in tokens)
    ranks = dict(
        zip(doc_freq, shingles.frequency_rank(np.array([*doc_freq.values()])).tolist())
    )
    shared = [
        sorted((ranks[t], t) for t in tokens if doc_freq[t] > 1) for tokens in sets
    ]
    columns = {
        "row": range(len(sets)),
        "size": [len(tokens) for tokens in sets],
        "tokens": [[token for _, token in pairs] for pairs in shared],
        "ranks": [[rank for rank, _ in pairs] for pairs in shared],
    }
    input_batch = pa.record_batch(columns).filter([bool(pairs) for pairs in shared])
    signature_batches = prefixes.signatures(threshold, bounds, iter([input_batch]))
    return [
        entry for batch in signature_batches for entry in pa.table(batch).to_pylist()
    ]


@pytest.mark.parametrize("bounds", [(), (2,), (3, 8), (2, 2), (2, 4, 6)])
@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (30, 60, 85, 100)]
)
def test_similar_sets_share_a_signature_that_passes_the_position_filter(
    threshold, bounds
):
    offsets, tokens = shingles.shingle_sets(
        pa.array(generate_near_duplicates(len(bounds), 150)), 2
    )
    sets = [set(part.tolist()) for part in np.split(tokens, offsets[1:-1])]
    max_partner_sizes = defaultdict(dict)
    for entry in index_entries(sets, threshold, bounds):
        max_partner_sizes[entry["row"]][entry["signature"]] = entry["max_partner"]
    pairs = similar_pairs(sets, threshold)
    assert len(pairs) > 20
    for i, j in pairs:
        shared = max_partner_sizes[i].keys() & max_partner_sizes[j].keys()
        assert any(
            max_partner_sizes[i][s] >= len(sets[j])
            and max_partner_sizes[j][s] >= len(sets[i])
            for s in shared
        )


def test_token_combinations_reduce_candidate_pairs_with_linear_index_size():
    rng = Random(1)
    common_tokens = [rng.getrandbits(63) for _ in range(2000)]
    sets = [set(rng.sample(common_tokens, 200)) for _ in range(300)]

    def count_candidate_pairs(bounds):
        entries = index_entries(sets, Fraction("0.85"), bounds)
        assert len(entries) < 200 * len(sets)
        return sum(
            n * (n - 1)
            for n in Counter(entry["signature"] for entry in entries).values()
        )

    assert count_candidate_pairs((2, 2)) * 20 < count_candidate_pairs(())


def test_task_count_is_capped_without_losing_tokens(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_TOKENS_PER_BUCKET", 20)
    monkeypatch.setattr(shingles, "_MAX_TASKS", 11)
    rows = list(enumerate(generate_near_duplicates(3, 80)))
    texts = create_docs_df(spark, rows).selectExpr("doc_id AS row", "doc_id", "text")
    set_stats = shingles.describe_sets(texts, 3)
    result = shingles.shared_token_sets(texts, set_stats, set_stats, 3, Fraction(1, 2))
    sets = [shingle_set(text, 3) for _, text in rows]
    doc_freq = Counter(shingle for doc_shingles in sets for shingle in doc_shingles)
    shared_counts = [
        sum(doc_freq[shingle] > 1 for shingle in doc_shingles) for doc_shingles in sets
    ]
    expected = {
        n: count for n, count in enumerate(shared_counts) if 2 * count >= len(sets[n])
    }
    actual_rows = result.selectExpr(
        "row", "size(tokens)", "spark_partition_id()"
    ).collect()
    assert doc_freq.total() > 20 * 50
    assert {row: count for row, count, _ in actual_rows} == expected
    assert max(partition_id for *_, partition_id in actual_rows) < 11


def test_multi_pass_token_counting_deletes_intermediate_files(spark, monkeypatch):
    original_store, writes = shingles.store, []

    def spy_store(df, *args):
        table = original_store(df, *args)
        files = [Path(urlparse(file).path) for file in table.inputFiles()]
        assert files and all(file.exists() for file in files)
        writes.append((to_multiset(table.selectExpr("explode(tokens)")), files))
        return table

    monkeypatch.setattr(shingles, "store", spy_store)
    monkeypatch.setattr(shingles, "_TOKENS_PER_BUCKET", 100)
    rows = [
        (n, generate_text(n // 2, 102))
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    texts = create_docs_df(spark, rows).selectExpr("doc_id AS row", "doc_id", "text")
    set_stats = shingles.describe_sets(texts, 3)
    result = shingles.shared_token_sets(texts, set_stats, set_stats, 3, Fraction(1))
    all_tokens = to_multiset(result.selectExpr("explode(tokens)"))
    passes = writes[:-1]
    assert all_tokens.total() == sum(len(shingle_set(text, 3)) for _, text in rows)
    assert sum((tokens for tokens, _ in passes), Counter()) == all_tokens
    assert all(tokens.total() < 0.6 * all_tokens.total() for tokens, _ in passes)
    assert not any(file.exists() for _, files in passes for file in files)


@pytest.mark.parametrize(
    "lists", [[], [[]], [[5, 5, 69, 4], [], [-(2**63), 2**63 - 1, 0, -1], [2**62], []]]
)
def test_delta_encoding_round_trips(lists):
    encoded = arrays.delta_encode(pa.array(lists, pa.list_(pa.int64())))
    reversed_chunks = pa.chunked_array(
        [[part] for part in encoded.to_pylist()[::-1]], pa.binary()
    )
    assert arrays.delta_decode(encoded).tolist() == sum(lists, [])
    assert arrays.delta_decode(reversed_chunks).tolist() == sum(lists[::-1], [])


def test_small_deltas_encode_to_one_byte_each():
    encoded = arrays.delta_encode(pa.array([[10**12 + 30 * n for n in range(1000)]]))
    assert len(encoded[0].as_py()) < 1010


def test_singleton_signature_has_no_pivot(spark):
    rows = [(10, 1, False), (20, 2, False), (20, 3, False), (30, 4, True)]
    entries = spark.createDataFrame(
        rows, "signature bigint, row bigint, is_outside boolean"
    )
    entries = entries.withColumns(
        dict.fromkeys(jaccard._COMPARISON_COLUMNS, entries["row"])
    )
    pivots = jaccard._pivots(entries, entries["row"])
    assert to_multiset(pivots, "signature", "row") == {(20, 3): 1, (30, 4): 1}


def test_links_members_and_components_match_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(shingles, "_HOT_HOLDERS", 8)
    monkeypatch.setattr(jaccard, "_OPEN_PER_ENTRY", 0)
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_TILE", 3)
    rows = list(
        zip(
            sorted(Random(1).sample(range(-(2**61), 2**61), 200)),
            generate_near_duplicates(7, 200),
        )
    )
    join = JaccardJoin(
        create_docs_df(spark, rows).coalesce(2), 3, 0.8, class_bounds=(4, 10)
    )
    sets = [shingle_set(text, 3) for _, text in rows]
    class_ids = [rows[sets.index(doc_shingles)][0] for doc_shingles in sets]
    assert to_multiset(join.members(), "doc_id", "class_id") == Counter(
        zip((i for i, _ in rows), class_ids)
    )
    assert to_multiset(join.links()) == Counter(
        (class_ids[i], class_ids[j], float(similarity))
        for (i, j), similarity in similar_pairs(sets, Fraction("0.8")).items()
        if (class_ids[i], class_ids[j]) == (rows[i][0], rows[j][0])
    )
    assert to_multiset(join.components()) == components(rows, 3, Fraction("0.8"))


def test_final_comparison_finds_links_missed_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_pivots", lambda entries, priority: entries.limit(0))
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_TILE", 3)
    rows = list(enumerate(generate_near_duplicates(3, 120)))
    result = JaccardJoin(create_docs_df(spark, rows), 2, 0.8).components()
    assert to_multiset(result) == components(rows, 2, Fraction("0.8"))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = JaccardJoin._verify
    pair_counts = []

    def spy_verify(self, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    rng, text = Random(1), generate_text(1, 200)
    rows = [(n, apply_random_edits(text, rng, 1 + n % 2)) for n in range(1500)]
    result = JaccardJoin(create_docs_df(spark, rows), 4, 0.85).components()
    assert to_multiset(result, "component_id") == {(0,): 1500}
    assert sum(pair_counts) < 5 * len(rows)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"n{n}" for n in range(23)]
    long_text = generate_text(1, 150_000)
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (40, long_text), (41, f"{long_text} end")]
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 20 falls below it.
    rows += [
        (50, " ".join(words)),
        (51, " ".join(words[3:])),
        (52, " ".join(words[:-4])),
    ]
    rows += [
        (60, "twice"),
        (60, "twice"),
        (60, "other"),
        (None, "OTHER"),
        (None, "nameless"),
    ]
    join = JaccardJoin(
        corpora.with_conflicting_columns(create_docs_df(spark, rows)), 4, 0.85
    )
    expected = components(rows, 4, Fraction("0.85"))
    assert {
        (51, 17, 50),
        (52, 16, 52),
        (13, 0, 13),
        (None, 1, 60),
        (None, 1, None),
    } <= {*expected}
    assert to_multiset(join.components()) == expected
    deduplicated_df = join.deduplicated()
    expected_ids = [*range(7), *range(8, 18), 40, 50, 52, 60, 60, None]
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    corpora.assert_columns_preserved(deduplicated_df)
