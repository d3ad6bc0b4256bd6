"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size.

Functions passed to these helpers return a mapping from column names to arrays.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersync.functions.columns import ColumnOrName
from ledgersync.llm.arrays import run_offsets, to_lists
from ledgersync.llm.text import or_empty
from ledgersync.session import session_settings
from ledgersync.storage.files import Folder
from ledgersync.storage.scratch import materialize, scratch_path

Columns = Mapping[str, object]

# Target bytes of text or list elements per block. Intermediate arrays use tens of times as much.
BLOCK_BYTES = 3 << 20
_ROW_BYTES = 64
_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 5 // 2),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return a non-null, valid UTF-8 ``text`` column, as the Arrow tasks require."""
    return make_valid_utf8(or_empty(text)).alias("text")


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows, split by the byte size of the column ``by``."""
    return map_partitions(rows, partial(map, func), schema, by, block_bytes)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `map_blocks`, but ``func`` iterates over all blocks of a partition in order."""
    spark_schema, arrow_schema = _prepare(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in _blocks(batch, by, block_bytes)
        )
        for columns in func(blocks):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose a key that bounds the group size."""
    spark_schema, arrow_schema = _prepare(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    return rows.groupBy(*group_cols).applyInArrow(process_group, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, for two cogrouped DataFrames. Either side of a group may be empty."""
    spark_schema, arrow_schema = _prepare(left, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(func(left_group, right_group), arrow_schema)

    return (
        left.groupBy(*group_cols)
        .cogroup(right.groupBy(*group_cols))
        .applyInArrow(process_cogroup, spark_schema)
    )


def store(rows: DataFrame, label: str, parent_dir: str | None = None) -> DataFrame:
    """`materialize` the rows using small Arrow batches, then clean up the upstream shuffle files.

    Arrow batches are allocated off-heap and hold 10,000 documents each by default.
    """
    with session_settings(rows.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(rows, label, parent_dir)


def pack_by_bucket(buckets: np.ndarray, **values: np.ndarray) -> Columns:
    """Pack values into one row of lists per ``bucket``, which is much cheaper to shuffle."""
    downcast_ids = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    offsets = run_offsets(downcast_ids[order])
    list_columns = {
        name: to_lists(offsets, array[order]) for name, array in values.items()
    }
    return {"bucket": buckets[order[offsets[:-1]]], **list_columns}


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    if not package_dir.is_dir():
        # The package was imported from a --py-files archive, which Spark already distributes.
        return
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_path(spark, "code"))
    name = f"ledgersync-{uuid4().hex}.zip"
    folder.create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def _prepare(rows: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _blocks(
    batch: pa.RecordBatch, by: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    column = batch[by]
    if pa.types.is_list(column.type):
        sizes = (
            pc.list_value_length(column).to_numpy() * column.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(column).to_numpy()
    cumulative_bytes = np.cumsum(sizes + _ROW_BYTES, dtype=np.int64)
    total_bytes = cumulative_bytes.max(initial=0) + 1
    for start, end in pairwise(
        run_offsets(cumulative_bytes * (total_bytes // block_bytes + 1) // total_bytes)
    ):
        yield batch.slice(start, end - start)
