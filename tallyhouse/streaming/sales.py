"""Stream sales into a typed table and into the five-grain totals. Both accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.parsing import parse_sales, parse_sales_or_null
from tallyhouse.operators.parts import in_partitions_of
from tallyhouse.operators.redelivery import (
    ARRIVAL_PARTITION,
    ARRIVAL_SCHEMA,
    get_new_records,
    with_arrival_date,
)
from tallyhouse.operators.rollup import PERIOD_SCHEMA, five_grain_totals, post
from tallyhouse.operators.sizes import limit_task_size
from tallyhouse.operators.states import MEASURES, with_state
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.loads.ingest import MALFORMED_SALES, malformed_sales
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import Commit, Store, Table
from tallyhouse.streaming.feeds import replay
from tallyhouse.streaming.sink import start_batch_sink, await_termination

INGESTED_SALES = Table(
    "ingested_sales",
    f"line_id bigint, cust_id string, epoch bigint, amount int, state string, {ARRIVAL_SCHEMA}",
    partition_by=ARRIVAL_PARTITION,
)
# Partitioned by month, e.g. 202401. Partition 0 holds the year-level and state-level totals.
LIVE_TOTALS = Table(
    "live_totals",
    f"{PERIOD_SCHEMA}, sale_count bigint, sales bigint, part int",
    partition_by=("part",),
)


def start_ingest(
    store: Store, feed: DataFrame, states: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid sales, deduplicated by ``line_id``, with the customer's state or null. Quarantine malformed rows.

    Deduplication runs against the target table, because streaming state that tracked every ID would be unbounded.
    """
    columns = ["line_id", "received_at", "cust_id", "epoch", "amount"]
    is_malformed = F.col("amount").isNull()

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df):
            commit.append(
                MALFORMED_SALES, malformed_sales(batch_df.filter(is_malformed))
            )
            sales = with_arrival_date(
                batch_df.filter(~is_malformed).select(*columns)
            ).drop("received_at")
            with cached(
                get_new_records(sales, store.read(INGESTED_SALES))
            ) as new_sales:
                commit.append(INGESTED_SALES, with_state(new_sales, states, "left"))

    # Only quarantined rows need the raw text, so null it out elsewhere to keep the cached batch small.
    raw_cols = [
        F.when(is_malformed, F.col(name)).alias(name) for name in ("file_name", "line")
    ]
    return start_batch_sink(
        parse_sales_or_null(feed).select(*columns, *raw_cols),
        store,
        "ingest",
        process_batch,
        interval,
    )


def start_totals(
    store: Store, feed: DataFrame, states: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of lines into the stored totals, reading and writing only the affected partitions."""
    partition_expr = coalesce_zero(F.col("year") * 100 + F.col("month"))

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(
            five_grain_totals(parse_sales(batch_df), states, MEASURES)
        ) as batch_totals:
            existing_totals = store.read(LIVE_TOTALS).filter(
                in_partitions_of(batch_totals.withColumn("part", partition_expr))
            )
            commit.replace_partitions(
                LIVE_TOTALS,
                post(existing_totals, batch_totals).withColumn("part", partition_expr),
            )

    return start_batch_sink(feed, store, "totals", process_batch, interval)


@job
def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Stream sales lines into a typed table, validated, deduplicated and enriched with the customer's state."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    with limit_task_size(inputs.table("sales_text")), inputs.cached_states() as states:
        for feeds in replay(store, inputs, "sales_text", count=deliveries):
            await_termination(start_ingest(store, *feeds, states))
    return store.read(INGESTED_SALES).select(
        "line_id", "cust_id", "epoch", "amount", "state"
    )


@job
def stream_sales_rollup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Incrementally update the five-grain totals as sales text files arrive."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    with inputs.cached_states() as states:
        for feeds in replay(
            store, inputs, "sales_text", as_text=True, count=deliveries
        ):
            await_termination(start_totals(store, *feeds, states))
    return store.read(LIVE_TOTALS).drop("sale_count", "part")
