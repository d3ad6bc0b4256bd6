"""Shared streaming utilities: the file source, query startup and exactly-once commits."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from ledgersync.functions.columns import to_ddl
from ledgersync.session import session_settings
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.storage.scratch import cached
from ledgersync.storage.tables import Table, TableSet

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming job.

    Without a trigger ``interval`` such as "5 minutes", the job processes the available data and
    stops. ``state_partitions`` only takes effect on the first start and defaults to the session's
    shuffle partition count.
    """

    interval: str | None = None
    state_partitions: int | None = None


RUN_ONCE = StreamOptions()


def read_parquet_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark would otherwise ignore a file that is moved in with a timestamp over a week old.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def start_stream(
    df: DataFrame,
    name: str,
    target: TableSet,
    process_batch: Callable[[DataFrame, int, Mapping], None],
    options: StreamOptions = RUN_ONCE,
    output_mode: str = "append",
    growing_state: bool = False,
) -> StreamingQuery:
    """Run ``process_batch(batch_df, batch_id, metadata)`` once for each micro-batch of ``df``.

    ``process_batch`` must commit the metadata to ``target`` along with its rows. It records the
    batch ID, so a batch replayed after a restart is detected. The checkpoint is stored under the
    target's root because neither is valid without the other. Set ``growing_state`` to keep state
    that grows with the data in RocksDB instead of on the heap.
    """
    batch_id_key = f"stream:{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = target.notes.get(batch_id_key, -1)
        if batch_id > last_committed_id:
            process_batch(batch_df, batch_id, {batch_id_key: batch_id})
        elif batch_id == last_committed_id:
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of {name} is older than its stored rows"
            )

    settings = dict(_ROCKSDB_SETTINGS) if growing_state else {}
    if options.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with session_settings(df.sparkSession, settings):
        return writer.start(checkpointLocation=f"{target.root}/progress/{name}")


def start_upserts(
    aggregate_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    target: TableSet,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, rewriting only the affected partitions."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            updates_df.withColumn("is_new", lit(True))
        )
        value_columns = (name for name in table.schema if name not in key_columns)
        return combined_df.groupBy(*key_columns).agg(
            *(max_by(name, "is_new").alias(name) for name in value_columns)
        )

    def process_batch(updates_df: DataFrame, batch_id: int, metadata: Mapping) -> None:
        # Finding the affected partitions is a second action; cache to run the stateful step once.
        with cached(updates_df) if table.partition_by else nullcontext():
            target.merge(table, updates_df, upsert, metadata)

    return start_stream(
        aggregate_df, table.name, target, process_batch, options, output_mode="update"
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
