"""Streaming deduplication of sale headers resent by stores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ledgersync.sources.schemas import SCHEMAS
from ledgersync.storage.tables import Table, TableSet
from ledgersync.streaming.runner import RUN_ONCE, StreamOptions, start_stream

DISTINCT_HEADERS = Table(
    "distinct_headers",
    {
        name: dtype
        for name, dtype in SCHEMAS["sale_header"].items()
        if name != "posted_at"
    },
)


def stream_distinct_headers(
    headers: DataFrame, target: TableSet, options: StreamOptions = RUN_ONCE
) -> StreamingQuery:
    """Append the first occurrence of each header and drop duplicates, however late they arrive.

    ``dropDuplicates`` would shuffle all duplicates of a header to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch
    timestamp, even on a retry, so a header is new when its min and max batch times are equal.
    """
    seen = headers.withColumn("batch_time", current_timestamp()).groupBy(
        *DISTINCT_HEADERS.schema
    )
    seen = seen.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))

    def process_batch(batch_df: DataFrame, batch_id: int, metadata: Mapping) -> None:
        target.commit(
            target.write(DISTINCT_HEADERS, batch_df.filter("is_new")), notes=metadata
        )

    name = DISTINCT_HEADERS.name
    return start_stream(
        seen, name, target, process_batch, options, "update", growing_state=True
    )
