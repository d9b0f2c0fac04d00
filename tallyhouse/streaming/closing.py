"""Windowed results that accept late rows until the watermark passes them and are then published once.

Open windows are stored in a table rather than in streaming state. Spark's built-in watermark would silently drop
late rows, which must instead be quarantined in the same commit as their batch.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import Commit, Store, Table

UNTIMELY_SALES = Table(
    "untimely_sales",
    "line_id bigint, received_at timestamp, cust_id string, epoch bigint, amount int, reason string",
)

_BEFORE_ALL_TIME = -(2**62)
_AFTER_ALL_TIME = 2**62


@dataclass(frozen=True)
class Watermark:
    """A persisted, non-decreasing timestamp."""

    name: str

    @property
    def table(self) -> Table:
        """The single-row table that stores the watermark."""
        return Table(self.name, "time bigint")

    def read(self, store: Store) -> int:
        """Return the watermark as of the latest commit."""
        return (
            store.read(self.table).first().time
            if store.live_writes(self.table)
            else _BEFORE_ALL_TIME
        )

    def set(self, commit: Commit, timestamp: int) -> None:
        """Set the watermark to ``timestamp`` as part of a commit."""
        commit.replace(
            self.table,
            commit.store.spark.range(1, numPartitions=1).select(
                F.lit(timestamp).alias("time")
            ),
        )


@dataclass(frozen=True)
class WindowedTable:
    """A pair of tables for ``closed`` and open windows. A window closes when the watermark reaches its ``due`` time."""

    closed: Table
    due: str

    @property
    def open(self) -> Table:
        """The table of open windows, which may still be updated."""
        return replace(self.closed, name=f"{self.closed.name}_open")

    @property
    def clock(self) -> Watermark:
        """The table's watermark. All windows due at or before it are closed."""
        return Watermark(f"{self.closed.name}_clock")

    def close(self, commit: Commit, df: DataFrame, watermark: int) -> None:
        """Publish the rows due at or before ``watermark`` and overwrite the open table with the rest."""
        is_due = F.expr(self.due) <= watermark
        with cached(df):
            commit.append(self.closed, df.filter(is_due))
            commit.replace(self.open, df.filter(~is_due))
        self.clock.set(commit, watermark)

    def end(self, store: Store) -> None:
        """Close all open windows after the stream has ended. Any rows that arrive later are quarantined."""
        label = f"end-{self.closed.name}"
        if not store.has(label):
            with store.commit(label) as commit:
                self.close(commit, store.read(self.open), _AFTER_ALL_TIME)
