"""Exactly-once sink that writes micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.store import Commit, Store


def start_batch_sink(
    df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Commit, DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch in its own commit.

    Each commit is labelled with the batch ID, so a committed batch that Spark replays after a restart is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        if not store.skips(label):
            with store.commit(label) as commit:
                write_batch(commit, batch_df)

    writer = df.writeStream.foreachBatch(commit_batch)
    writer = writer.option(
        "checkpointLocation", (store.folder / "_checkpoints" / name).path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
