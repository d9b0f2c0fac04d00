"""Streaming upserts into the customer-to-state lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog import job
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.maintenance.customer_lookup import (
    LOOKUP,
    initialize_lookup,
    upsert_updates,
)
from tallyhouse.sources.store import Store
from tallyhouse.streaming.feeds import replay
from tallyhouse.streaming.sink import start_batch_sink, await_termination


def start_lookup_updates(
    store: Store, feed: DataFrame, states: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Initialize the lookup from the master ``states`` and upsert each batch. Updates may arrive in any order."""
    initialize_lookup(store, states)
    return start_batch_sink(feed, store, "updates", upsert_updates, interval)


@job
def stream_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Maintain the customer-to-state lookup from a stream of out-of-order updates."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    states = inputs.states()
    for feeds in replay(store, inputs, "customer_update_text", count=deliveries):
        await_termination(start_lookup_updates(store, *feeds, states))
    return store.read(LOOKUP).select("cust_id", "state", "changed_at", "update_count")
