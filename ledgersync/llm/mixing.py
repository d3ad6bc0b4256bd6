"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its current size. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse CDF sampling on a hash of the
document. The mixture therefore matches the weights in expectation, needs no coordination between
documents, and is deterministic across runs and partitionings. At rate r, a fraction exp(-r) of the
documents is never sampled; a different seed selects a different subset.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgersync.llm.corpus import (
    shuffle_partitions,
    restore_columns,
    add_working_columns,
)
from ledgersync.llm.text import or_empty
from ledgersync.storage.frames import create_literal_df
from ledgersync.storage.scratch import materialize

# Above this rate, a source has too few partitions to generate its copies with enough parallelism.
_REPARTITION_RATE_THRESHOLD = 16


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``weight`` and repetition ``rate`` of each ``source``.

    ``weights`` are normalised to sum to 1 over the sources in the data. Unlisted sources get
    weight 0, and null is treated as a regular source. Without ``weights``, each source is weighted
    by its size to the power of 1 / ``temperature``, which upsamples small sources. The mixture is
    ``epochs`` times the size of the corpus. A document's ``size`` defaults to its UTF-8 byte length
    plus 1 for the end-of-document marker. A source of size 0 has rate 0.
    """
    if epochs < 0 or temperature <= 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "weights and epochs must not be negative, nor temperature 0 or less"
        )
    size = octet_length(or_empty()) + 1 if size is None else size
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        schema = {"name": "string", "weight": "double"}
        weights_df = create_literal_df(docs.sparkSession, weights.items(), schema)
        weighted = sizes.join(weights_df, col("source").eqNullSafe(col("name")), "left")
    raw_weight = when(col("size") > 0, zeroifnull("weight")).otherwise(0.0)
    weighted = materialize(
        weighted.select("source", "size", raw_weight.alias("weight")), "sources"
    )
    corpus_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    weight = col("weight") / (total_weight or 1)
    rate = zeroifnull(try_divide(weight * (epochs * (corpus_size or 0)), "size"))
    return weighted.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row at the ``rate`` of its ``source`` and shuffle the result globally.

    Adds ``copy``, the zero-based copy index, and ``shuffle_key``, which orders the result across
    partitions. Rows whose source has no rate are dropped. Rows with the same id and text hash to
    the same values, so they get the same copy count and are adjacent in the output.
    """
    hashed = add_working_columns(docs, draw=xxhash64(lit(seed), "doc_id", "text"))
    same_source = col("own_source").eqNullSafe(col("source"))
    cdf_index = F.size(
        F.filter("cumulative", lambda prob: prob <= _hash_to_uniform(col("draw")))
    )
    copy_ranges = hashed.join(_poisson_tables(rates), same_source)
    copy_ranges = copy_ranges.withColumn("last", col("fewest") + cdf_index - 1)
    copy_ranges = copy_ranges.withColumn("first", lit(0).cast("bigint"))
    n_partitions = shuffle_partitions(docs)
    is_high_rate = col("rate") > _REPARTITION_RATE_THRESHOLD
    if not rates.filter(is_high_rate).isEmpty():
        repartitioned = _split_copy_ranges(
            copy_ranges.filter(is_high_rate)
        ).repartition(n_partitions, "draw", "first")
        copy_ranges = copy_ranges.filter(~is_high_rate).unionByName(repartitioned)
    copies = copy_ranges.withColumn("copy", _explode_range(lit(1)))
    copies = copies.withColumn("shuffle_key", xxhash64("draw", "copy"))
    # Keys are uniform, so equal-width range partitions avoid the sampling pass of a global sort.
    partition_id = (_hash_to_uniform(col("shuffle_key")) * n_partitions).cast("int")
    shuffled = copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return restore_columns(shuffled, ["copy", "shuffle_key"])


def _split_copy_ranges(copy_ranges: DataFrame) -> DataFrame:
    """Split each row's n copies into about sqrt(n) ranges that separate tasks can process."""
    batch_size = ceil(sqrt(col("last") + 1))
    batches = copy_ranges.withColumn("first", _explode_range(batch_size))
    return batches.withColumn("last", least("last", col("first") + batch_size - 1))


def _explode_range(step: Column) -> Column:
    return explode(when(col("first") <= col("last"), sequence("first", "last", step)))


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 16) / 2.0**48 + 0.5


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array starting at count ``fewest``.

    The tails are truncated where their mass is below the resolution of `_hash_to_uniform`. Terms
    are computed from log ratios because exp(-rate) underflows to 0 for rates above 745.
    """
    rate = col("rate")
    count = col("count")
    min_count = col("fewest")
    half_width = 9 * sqrt(rate) + 12
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_ratio = when(count > min_count, log(rate / count)).otherwise(0.0)
    tables = (
        rates.filter(rate > 0)
        .select(
            "source", "rate", greatest(floor(rate - half_width), lit(0)).alias("fewest")
        )
        .withColumn("count", explode(sequence(min_count, ceil(rate + half_width))))
        .withColumn("odds", exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "chance",
            F.sum("odds").over(running_window) / F.sum("odds").over(source_window),
        )
        .groupBy("source", "rate", "fewest")
        .agg(sort_array(collect_list("chance")).alias("cumulative"))
    )
    return materialize(tables, "poisson")
