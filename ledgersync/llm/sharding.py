"""Sharding by jump consistent hashing.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). The shard
depends only on the key and the shard count, so no hash ring or lookup table is needed. Scaling from
n to m shards moves a fraction (m - n) / m of the rows, all of them to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from ledgersync.functions.columns import ColumnOrName
from ledgersync.llm.corpus import restore_columns, add_working_columns
from ledgersync.llm.tasks import ship_package
from ledgersync.operators.running import add_running_totals, running_count

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, using about ln(n_shards) jumps per key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shard = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_id(key: ColumnOrName, n_shards: int) -> Column:
    """Return the zero-based shard id for the key's ``xxhash64``. Null is a valid key."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(SparkSession.active())

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position in the shard ordered by key.

    Null keys sort first. Rows with the same key share a shard and get consecutive slots in
    arbitrary order. Slots are computed over evenly sized slices, so no task has to hold a whole shard.
    """
    sharded = add_working_columns(df, key=key, shard=shard_id(key, n_shards))
    numbered = add_running_totals(sharded, ["shard"], ["key"], place=running_count())
    return restore_columns(
        numbered.withColumn("slot", col("place") - 1), ["shard", "slot"]
    )


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are appended."""
    if new_n_shards < n_shards:
        raise ValueError("shards can only be appended")
    sharded = add_working_columns(
        df, shard=shard_id(key, n_shards), grown_shard=shard_id(key, new_n_shards)
    )
    return restore_columns(
        sharded.filter(col("grown_shard") >= n_shards), ["shard", "grown_shard"]
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by ``shard``, with evenly sized files."""
    sharded = df.withColumn("shard", shard_id(key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
