from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from ledgersync.llm import line_dedup
from ledgersync.llm.cuckoo import CuckooFilter, FilterFull
from ledgersync.llm.line_dedup import (
    COUNTS,
    FILTERS,
    LineIndex,
    deduplicate_lines,
    restore_lines,
)
from tests.compare import to_multiset
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_docs_df,
    generate_text,
)

SETTINGS = {"min_chars": 10, "min_documents": 3, "shards": 2}
OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_dedup(
    rows, indexed_rows=None, min_chars=10, min_documents=3
) -> Counter:
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows if indexed_rows is None else indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_key[normalize(line)].add(doc_id)
    max_doc_id_by_key = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= min_documents
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_key.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def generate_documents(ids, n_shared_lines) -> list[tuple]:
    def generate_lines(doc_id):
        shared_seeds = Random(doc_id).choices(range(n_shared_lines), k=4)
        return [
            generate_text(1000 + doc_id, 8),
            *(generate_text(seed, 8) for seed in shared_seeds),
        ]

    return [(doc_id, "\n".join(generate_lines(doc_id))) for doc_id in ids]


def test_cuckoo_filter_membership_false_positive_rate_and_deletion():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 200_000)
    members = hashes[:7500]
    non_members = hashes[7500:]
    cuckoo = CuckooFilter.of(members[:4000])
    cuckoo.insert(members[4000:])
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert len(cuckoo.to_bytes()) < 2.2 * len(members)
    assert cuckoo.contains(members).all()
    assert 0 < cuckoo.contains(non_members).mean() < 0.0003
    cuckoo.delete(members[::2])
    assert cuckoo.contains(members[1::2]).all()
    assert cuckoo.contains(members[::2]).sum() < 5
    cuckoo.delete(members[1::2])
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(members[:1])
    with pytest.raises(FilterFull):
        cuckoo.insert(non_members[:8200])


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, root, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_GROUP", 50)
    first_batch = generate_documents(range(12), 3)
    second_batch = generate_documents(range(12, 90), 60)
    all_rows = first_batch + second_batch

    def assert_matches_brute_force(indexed_rows):
        deduped_df = LineIndex(spark, root, **SETTINGS).deduplicate(
            create_docs_df(spark, all_rows)
        )
        assert to_multiset(deduped_df, *OUTPUT_COLUMNS) == brute_force_dedup(
            all_rows, indexed_rows
        )

    def read_filter_bytes():
        return b"".join(slots for _, slots in index.tables.read(FILTERS).collect())

    index = LineIndex(spark, root, **SETTINGS)
    index.insert(create_docs_df(spark, first_batch))
    initial_size = len(read_filter_bytes())
    index.insert(create_docs_df(spark, second_batch + first_batch[:4]))
    assert len(read_filter_bytes()) > initial_size
    assert_matches_brute_force(all_rows)
    index.delete(create_docs_df(spark, [*all_rows[3::2], (999, None), (None, None)]))
    index.compact()
    remaining_rows = all_rows[:3] + all_rows[4::2]
    assert_matches_brute_force(remaining_rows)
    index.delete(create_docs_df(spark, remaining_rows))
    index.compact()
    assert not any(read_filter_bytes())
    assert index.tables.read(COUNTS).isEmpty()
    with pytest.raises(ValueError, match="built with"):
        LineIndex(spark, root)


def test_index_reshards_on_growth_and_still_supports_deletes(spark, root, monkeypatch):
    monkeypatch.setattr(line_dedup, "_KEYS_PER_SHARD", 4)
    first_batch = generate_documents(range(12), 3)
    second_batch = generate_documents(range(12, 90), 60)
    all_docs = create_docs_df(spark, first_batch + second_batch)
    index = LineIndex(spark, root, **SETTINGS)
    index.insert(create_docs_df(spark, first_batch))
    assert index.shards == 2
    assert to_multiset(index.ingest(all_docs), *OUTPUT_COLUMNS) == brute_force_dedup(
        first_batch + second_batch
    )
    doc_frequencies = Counter(
        line for _, text in first_batch + second_batch for line in set(text.split("\n"))
    )
    n_repeated_lines = sum(count >= 3 for count in doc_frequencies.values())
    reopened = LineIndex(spark, root, **SETTINGS)
    assert (
        reopened.shards
        >= reopened.tables.read(FILTERS).count()
        > n_repeated_lines / 4
        > 2
    )
    reopened.delete(create_docs_df(spark, second_batch))
    assert to_multiset(
        reopened.deduplicate(all_docs), *OUTPUT_COLUMNS
    ) == brute_force_dedup(first_batch + second_batch, first_batch)
    assert reopened.tables.notes["repeated_keys"] == 3


def test_exact_counts_eliminate_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(LineIndex, "_suspects", lambda self, lines: lines.select("key"))
    rows = generate_documents(range(12), 20)
    assert to_multiset(
        deduplicate_lines(create_docs_df(spark, rows), **SETTINGS), *OUTPUT_COLUMNS
    ) == brute_force_dedup(rows)


def test_edge_case_rows_are_deduplicated_and_restored(spark):
    line = "A shared É line"
    nine_chars = "\U0001fa9a" * 9
    ten_chars = "\U0001fa9a" * 10
    rows = [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 3)]
    rows += [(n, f"{line}\n{nine_chars}\n\n{ten_chars}") for n in (1, 1, 2)]
    rows += [
        (2, f"own\n \t{ascii_lower(line)}\r"),
        (3, f"{line}\n{nine_chars}\n{ten_chars}\n{line}"),
    ]
    rows += [(4, line.lower()), (None, line), (-5, f"{line}\nshort\n" * 30_000)]
    docs = corpora.with_conflicting_columns(create_docs_df(spark, rows))
    deduped_df = deduplicate_lines(docs, **SETTINGS)
    expected = brute_force_dedup(rows)
    assert expected[1, f"{nine_chars}\n", 4, 2] == 2 and expected[None, "", 1, 1] == 1
    assert to_multiset(deduped_df, *OUTPUT_COLUMNS) == expected
    assert to_multiset(restore_lines(deduped_df), "doc_id", "text") == Counter(rows)
    corpora.assert_columns_preserved(deduped_df, "n_lines", "n_dropped")
