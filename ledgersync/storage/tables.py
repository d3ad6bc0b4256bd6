"""Parquet tables with staged writes and atomic commits.

Plain Parquet cannot update two tables atomically, and an overwrite loses rows if the job fails
midway. Here each write goes to a new folder, and a small versioned commit file lists the folders
visible to readers::

    root/<table>/write=<id>/<partition>=<value>/part-*.parquet
    root/commits/0000000007.json

Nothing is overwritten or deleted. `TableSet.unused_folders` lists folders eligible for cleanup.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string

from ledgersync.functions.columns import Schema, to_ddl, cast_exprs
from ledgersync.session import run_in_parallel
from ledgersync.storage.files import Folder
from ledgersync.storage.frames import create_empty_df

# Roll over to a new folder after this many commits, so opening never lists the whole commit log.
_COMMITS_PER_FOLDER = 1000

# A row filter: either a predicate, or a function for filters that need a join.
Selection = Column | Callable[[DataFrame], DataFrame]


class ConcurrentCommit(RuntimeError):
    """Another job committed since these tables were opened; reopen them and retry."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning. Partition values must be non-null and path-safe."""

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()

    def folder_pattern(self, write_id: str = "*") -> str:
        return "/".join(
            [self.name, f"write={write_id}", *(f"{c}=*" for c in self.partition_by)]
        )


class TableSet:
    """The tables under one root as of ``version``, which defaults to the latest when opened.

    Version 0 is the empty state before the first commit.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._root = Folder(spark, root)
        self._lock = Lock()
        self._state = {"version": 0, "folders": [], "notes": {}}
        if commit_path := self._find_commit(version):
            self._state = json.loads(self._root.read_text(commit_path))
        elif version:
            raise ValueError(f"{root} has no version {version}")

    @property
    def root(self) -> str:
        return self._root.path

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def notes(self) -> Mapping:
        """Small metadata values committed together with the data, such as a job's progress."""
        return self._state["notes"]

    def folders(self, table: Table) -> list[str]:
        return [f for f in self._state["folders"] if f.startswith(f"{table.name}/")]

    def unused_folders(self, table: Table) -> list[str]:
        """Return paths of replaced and uncommitted writes; safe to delete if no job is running."""
        unused = set(self._root.glob(table.folder_pattern())) - set(self.folders(table))
        return [f"{self.root}/{folder}" for folder in sorted(unused)]

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table's committed rows, or the rows in the given folders."""
        folders = self.folders(table) if folders is None else folders
        return self._scan(table, folders).selectExpr(*cast_exprs(table.schema))

    def folders_with(self, table: Table, row_filter: Selection) -> list[str]:
        """Return the committed folders that contain a row matching ``row_filter``."""
        if not (folders := self.folders(table)):
            return []
        df = self._scan(table, folders)
        df = df.filter(row_filter) if isinstance(row_filter, Column) else row_filter(df)
        paths_df = df.select(_partition_path(("write", *table.partition_by))).distinct()
        return [table.name + folder for (folder,) in paths_df.collect()]

    def write(self, table: Table, rows: DataFrame) -> list[str]:
        """Stage rows without making them visible to readers, and return the folders to `commit`.

        For a partitioned table, empty input writes no files and returns no folders.
        """
        write_id = uuid4().hex
        writer = rows.selectExpr(*cast_exprs(table.schema)).write.partitionBy(
            *table.partition_by
        )
        # The commit file marks a write as complete, so no _SUCCESS file is needed.
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{self.root}/{table.name}/write={write_id}")
        return self._root.glob(table.folder_pattern(write_id))

    def write_all(self, writes: Iterable[tuple[Table, DataFrame]]) -> list[str]:
        """`write` several tables in parallel."""
        results = run_in_parallel(
            self.spark, (partial(self.write, *args) for args in writes)
        )
        return [folder for folders in results for folder in folders]

    def commit(
        self,
        add: Iterable[str] = (),
        drop: Iterable[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Atomically publish the folders in ``add``, hide those in ``drop`` and save ``notes``."""
        dropped = set(drop)
        with self._lock:
            state = {
                "version": self.version + 1,
                "folders": [f for f in self._state["folders"] if f not in dropped]
                + list(add),
                "notes": {**self.notes, **(notes or {})},
            }
            try:
                self._root.create_text(
                    _commit_file_path(state["version"]), json.dumps(state)
                )
            except FileExistsError as exc:
                raise ConcurrentCommit(f"another job has written {exc}") from None
            self._state = state

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the table's entire contents with ``rows``."""
        self.commit(self.write(table, rows), self.folders(table))

    def replace_all(self, writes: Sequence[tuple[Table, DataFrame]]) -> None:
        """`replace` several tables atomically."""
        previous_folders = [
            folder for table, _ in writes for folder in self.folders(table)
        ]
        self.commit(self.write_all(writes), previous_folders)

    def gather(self, table: Table) -> None:
        """Compact the small files left by repeated appends, without changing the table's rows."""
        self.replace(table, repartition_for_write(table, self.read(table)))

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> None:
        """Replace the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        Other partitions are neither read nor rewritten. Finding the affected partitions takes
        an extra pass over ``changes``.
        """
        affected_folders = self.folders_sharing_partitions(table, changes)
        merged_df = merge_fn(self.read(table, affected_folders), changes)
        if table.partition_by:
            merged_df = repartition_for_write(table, merged_df)
        self.commit(self.write(table, merged_df), affected_folders, notes)

    def folders_sharing_partitions(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the committed folders for the partitions present in ``rows``."""
        folders = self.folders(table)
        if not folders or not table.partition_by:
            return folders
        partition_rows = (
            rows.select(_partition_path(table.partition_by)).distinct().collect()
        )
        partitions = tuple(partition for (partition,) in partition_rows)
        return [folder for folder in folders if folder.endswith(partitions)]

    def _find_commit(self, version: int | None) -> str | None:
        pattern = "*.json" if version is None else f"{version:010d}.json"
        matches = (
            self._root.last(folder, pattern)
            for folder in self._root.glob("commits*")[::-1]
        )
        return next(filter(None, matches), None)

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = {**table.schema, "write": "string"}
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = (f"{self.root}/{folder}" for folder in folders)
        reader = self.spark.read.schema(to_ddl(schema))
        return reader.option("basePath", f"{self.root}/{table.name}").parquet(*paths)


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows into a few evenly sized files per partition, splitting large partitions."""
    return rows.hint("rebalance", *table.partition_by)


def _commit_file_path(version: int) -> str:
    first_version = version - version % _COMMITS_PER_FOLDER
    folder = f"commits-{first_version:010d}" if first_version else "commits"
    return f"{folder}/{version:010d}.json"


def _partition_path(partition_cols: Sequence[str]) -> Column:
    return format_string(
        "".join(f"/{name}=%s" for name in partition_cols), *partition_cols
    )
