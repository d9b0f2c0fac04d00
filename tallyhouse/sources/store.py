"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves a mix of old and new rows if the job fails partway. Instead, each write
goes to its own folder, and a single empty marker file makes all the writes in a commit visible atomically::

    <store>/<table>/commit=00000002-5f1c09aa-append/part-....parquet
    <store>/_commits/00000002-5f1c09aa.<label>

Folders without a marker are ignored, so a failed job is safe to rerun and can use the label to detect work that is
already committed. After a commit, the folders it supersedes are archived under ``<store>/_superseded``, so a table's
folder does not grow with its history. Nothing is ever deleted. A store supports only one writer at a time.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder
from tallyhouse.sources.published import SUPERSEDED
from tallyhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_REPLACE = "replace"
_APPEND = "append"
_PARTITIONS = "partitions"


@dataclass(frozen=True)
class Table:
    """A table definition: folder name, DDL schema and partition columns.

    Each partition is written by up to ``writers`` tasks, or more if adaptive query execution splits a large one.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    writers: int = 1

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        ]


class Store:
    """A folder of tables maintained together by one job. Defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "store"))
        self._markers = self.folder / "_commits"
        self._while_writing = None

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return label in self._commits().values()

    def skips(self, label: str) -> bool:
        """Like :meth:`has`, but log a warning that the work is being skipped if it is already committed."""
        is_committed = self.has(label)
        if is_committed:
            log.warning("skipped %s: it is in %s already", label, self.folder.path)
        return is_committed

    @contextmanager
    def commit(self, label: str) -> Iterator["Commit"]:
        """Open a commit whose writes become visible atomically when the context exits without an error."""
        prior_commits = self._while_writing = self._commits()
        commit = Commit(self, f"{len(prior_commits) + 1:08d}-{uuid.uuid4().hex[:8]}")
        try:
            yield commit
        finally:
            self._while_writing = None
        if self._commits() != prior_commits:
            raise RuntimeError(
                f"another job has written to {self.folder.path} in the meantime"
            )
        self._markers.create_marker(f"{commit.id}.{quote(label, safe='')}")
        for table in commit.replaced:
            self._set_aside_superseded(table, {*prior_commits, commit.id})

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the stored rows."""
        with self.commit(table.name) as commit:
            return commit.replace(table, df)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. The result is empty if the table was never written."""
        return self.scan(
            table, self._live_folders(table, self.live_writes(table))
        ).drop("commit")

    def compact(self, table: Table) -> None:
        """Compact a table spread across many commits by rewriting it in a single commit."""
        self.publish(table, self.read(table))

    def live_writes(self, table: Table) -> list[str]:
        """List the table's active write folders, oldest first, excluding superseded and uncommitted ones."""
        return _get_live_writes((self.folder / table.name).names(), self._commits())

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table, including the ``commit`` that wrote each row."""
        root = self.folder / table.name
        reader = self.spark.read.schema(f"{table.schema}, commit string")
        if folders:
            reader = reader.option("basePath", root.path)
        df = reader.parquet(*((root / folder).path for folder in folders)).select(
            *table.types, "commit"
        )
        return df if folders else df.limit(0)

    def _commits(self) -> dict[str, str]:
        if self._while_writing is not None:
            return self._while_writing
        markers = (name.partition(".") for name in self._markers.names())
        return {commit_id: unquote(label) for commit_id, _, label in markers}

    def _set_aside_superseded(self, table: Table, commit_ids: Container[str]) -> None:
        root = self.folder / table.name
        writes = root.names()
        live_writes = {
            folder.partition("/")[0]
            for folder in self._live_folders(
                table, _get_live_writes(writes, commit_ids)
            )
        }
        for write in writes:
            if write not in live_writes:
                (root / write).move_to(self.folder / SUPERSEDED / table.name / write)

    def _live_folders(self, table: Table, writes: Sequence[str]) -> Sequence[str]:
        if _PARTITIONS not in map(_parse_write_mode, writes[1:]):
            return writes
        root = self.folder / table.name
        folders_by_partition = defaultdict(list)
        for write in writes:
            partitions = [""]
            for _ in table.partition_by:
                partitions = [
                    f"{parent}/{name}"
                    for parent in partitions
                    for name in (root / (write + parent)).names()
                ]
            for partition in partitions:
                if _parse_write_mode(write) == _PARTITIONS:
                    folders_by_partition[partition].clear()
                folders_by_partition[partition].append(write + partition)
        return [
            folder for folders in folders_by_partition.values() for folder in folders
        ]


class Commit:
    """An atomic set of writes, at most one per table. Each write returns its rows, read back from storage."""

    def __init__(self, store: Store, commit_id: str):
        self.store = store
        self.id = commit_id
        self.replaced = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        return self._write(table, df, _REPLACE)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(table, df, _APPEND)

    def replace_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df``, leaving other partitions' files untouched."""
        return self._write(table, df, _PARTITIONS)

    def _write(self, table: Table, df: DataFrame, mode: str) -> DataFrame:
        folder = f"commit={self.id}-{mode}"
        typed_df = df.selectExpr(*table.casts)
        if mode != _APPEND:
            self.replaced.append(table)
        if table.partition_by:
            # Salt by Spark partition ID to spread a skewed partition even when its rows are identical.
            salted_df = typed_df.withColumn(
                "_writer", F.spark_partition_id() % table.writers
            )
            typed_df = salted_df.hint("rebalance", *table.partition_by, "_writer").drop(
                "_writer"
            )
        typed_df.write.partitionBy(*table.partition_by).parquet(
            (self.store.folder / table.name / folder).path
        )
        return self.store.scan(table, [folder]).drop("commit")


def _parse_commit_id(write: str) -> str:
    return write.removeprefix("commit=").rpartition("-")[0]


def _parse_write_mode(write: str) -> str:
    return write.rpartition("-")[2]


def _get_live_writes(writes: Sequence[str], commit_ids: Container[str]) -> list[str]:
    committed = [write for write in writes if _parse_commit_id(write) in commit_ids]
    start = max(
        (
            index
            for index, write in enumerate(committed)
            if _parse_write_mode(write) == _REPLACE
        ),
        default=0,
    )
    return committed[start:]
