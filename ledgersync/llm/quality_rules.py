"""Quality rules and a hashed n-gram likelihood ratio, using only built-in Spark functions.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). Unigrams and bigrams are hashed into buckets, and separate multinomials are fitted for the
trusted documents and the full corpus. A document's score is the mean log ratio of the two over its
n-grams: near or above 0 for text resembling the trusted set, and well below 0 otherwise. A fixed
threshold replaces the paper's resampling step, so filtering is deterministic.
"""

import json
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgersync.llm.corpus import restore_columns, add_working_columns
from ledgersync.llm.text import (
    SPACE,
    bind,
    lines,
    or_empty,
    positions,
    split_at_spaces,
    window_hashes,
    words,
)

# Base rules: minimum word count and maximum percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# A run of ASCII punctuation or control characters, such as a line break, is a separate token.
_PUNCT_CONTROL_PATTERN = r"[\p{Punct}\p{Cntrl}]+"
# Broadcast up to this many trusted ids to avoid shuffling the document text.
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of the probability in trusted text to the probability in the corpus."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 14,
        smoothing: float = 5.0,
    ) -> "LikelihoodRatio":
        """Fit on the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted``.

        Both multinomials are smoothed towards the uniform distribution in the same proportion,
        equivalent to ``smoothing`` trusted n-grams per bucket. Log ratios therefore stay near 0 for
        low counts, and are all 0 without any trusted text. Duplicate documents are each counted.
        """
        trusted_ids = (
            trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
        )
        if trusted.count() <= _MAX_BROADCAST_IDS:
            trusted_ids = broadcast(trusted_ids)
        # Project the array first so the explode shares a codegen stage with the aggregation. Use
        # explode_outer because a plain explode makes Spark add a filter that recomputes the array.
        bucket_counts = (
            docs.select("doc_id", "text")
            .join(trusted_ids, "doc_id", "left")
            .select("is_trusted", ngram_buckets(or_empty(), buckets).alias("buckets"))
            .select("is_trusted", explode_outer("buckets").alias("bucket"))
            .groupBy("bucket")
            .agg(F.count("is_trusted").alias("target"), F.count("*").alias("raw"))
        )
        counts = [row for row in bucket_counts.collect() if row.bucket is not None]
        scale = sum(row.target for row in counts) / max(
            1, sum(row.raw for row in counts)
        )
        ratios = [0.0] * buckets
        for bucket, target, raw in counts:
            ratios[bucket] = round(
                log((target + smoothing) / (raw * scale + smoothing)), 4
            )
        return cls(tuple(ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per n-gram, or 0 if the text has no n-grams."""
        ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def mean_log_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + ratios[bucket]
            )
            return total / greatest(size(buckets), lit(1))

        return bind(ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def evaluate_quality(
    docs: DataFrame, ratio: LikelihoodRatio, threshold: float = -0.2
) -> DataFrame:
    """Add the `base_statistics` columns, ``base_failed``, ``log_ratio`` and the ``kept`` flag.

    A document is kept if it passes the base rules and its score is at least ``threshold``
    (inclusive). Null or empty text has all counts 0 and fails. Identical texts get the same result.
    """
    df = add_working_columns(docs)
    text = or_empty("own_text")
    with_stats = df.select("*", inline(array(base_statistics(text))))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    evaluated = (
        with_stats.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        )
        .withColumn("log_ratio", ratio.score(text))
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= threshold))
    )
    return restore_columns(evaluated, evaluated.columns[len(df.columns) :])


def filter_by_quality(
    docs: DataFrame, ratio: LikelihoodRatio, **settings: float
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    return restore_columns(
        evaluate_quality(
            add_working_columns(docs, text="text"), ratio, **settings
        ).filter("kept")
    )


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram.

    A bigram's bucket is the difference between its tokens' buckets. Consecutive duplicate tokens
    therefore all map to bucket 0, which captures repetition even for unseen words.
    """

    def append_bigrams(unigrams: Column) -> Column:
        def hash_bigram(i: Column) -> Column:
            return pmod(unigrams[i + 1] - unigrams[i], buckets)

        return concat(unigrams, transform(positions(size(unigrams) - 1), hash_bigram))

    tokens = split_at_spaces(regexp_replace(text, _PUNCT_CONTROL_PATTERN, " $0 "))
    return bind(
        transform(tokens, lambda token: pmod(F.hash(token), buckets)), append_bigrams
    )


def base_statistics(text: Column) -> Column:
    """Return a struct counting words, word code points, symbols, repeated lines and repeated words.

    A line is repeated if it is non-blank and equals an earlier line. A word is repeated if it is
    in a window of `REPEAT_WINDOW` words that occurs more than once, including the first occurrence.
    """

    def compute_statistics(tokens: Column) -> Column:
        non_blank_lines = F.filter(lines(text), lambda line: line.rlike(f"[^{SPACE}]"))
        hashes = transform(tokens, lambda word: xxhash64(word))
        windows = bind(
            hashes, lambda word_hashes: window_hashes(word_hashes, REPEAT_WINDOW)
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": bind(non_blank_lines, _duplicate_count),
            "n_repeat_words": bind(windows, _words_in_repeated_windows),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind(words(text), compute_statistics)


def _duplicate_count(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _words_in_repeated_windows(windows: Column) -> Column:
    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(ordered, i + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def words_before_next(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, words_before_next), lit(0), lambda acc, x: acc + x
        )

    indexed = transform(windows, lambda w, i: struct(w.alias("hash"), i.alias("start")))
    n_covered = bind(
        bind(sort_array(indexed), find_repeated_starts), count_covered_words
    )
    return when(_duplicate_count(windows) > 0, n_covered).otherwise(0)
