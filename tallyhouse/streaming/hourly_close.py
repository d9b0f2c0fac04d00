"""Hourly totals by state, finalized and published once after a grace period for late sales.

The open table holds one row per state and hour in the grace period, regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import HOUR, hour_number
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.parsing import parse_sales
from tallyhouse.operators.sizes import limit_task_size
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import Commit, Store, Table
from tallyhouse.streaming.closing import UNTIMELY_SALES, WindowedTable
from tallyhouse.streaming.feeds import replay
from tallyhouse.streaming.sink import start_batch_sink, await_termination

CLOSED_HOURS = Table(
    "closed_hours", "state string, hour_epoch bigint, sale_count bigint, sales bigint"
)

_HOURLY_WINDOWS = WindowedTable(CLOSED_HOURS, due="hour_epoch")


def start_hourly_close(
    store: Store,
    feed: DataFrame,
    states: DataFrame,
    interval: str | None = None,
    wait_seconds: int = 72 * HOUR,
) -> StreamingQuery:
    """Append each hour's totals once a sale is received at least ``wait_seconds`` after that hour ends.

    Lateness depends on a sale's own ``received_at``, not on batch boundaries. Sales that are not on time are
    quarantined as ``future_dated`` or ``late``. On-time sales delivered after their hour has closed are quarantined
    as ``out_of_order``.
    """
    received_epoch = F.unix_seconds("received_at")
    hour_epoch = hour_number(F.col("epoch")) * HOUR
    arrival_watermark = received_epoch - HOUR - wait_seconds

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        watermark = _HOURLY_WINDOWS.clock.read(store)
        reason = (
            F.when(received_epoch < F.col("epoch"), "future_dated")
            .when(hour_epoch <= arrival_watermark, "late")
            .when(hour_epoch <= watermark, "out_of_order")
        )
        with cached(batch_df):
            (watermark,) = batch_df.agg(
                F.greatest(F.max(arrival_watermark), F.lit(watermark))
            ).first()
            commit.append(
                UNTIMELY_SALES,
                batch_df.withColumn("reason", reason).filter(
                    F.col("reason").isNotNull()
                ),
            )
            batch_totals = state_totals(
                batch_df.filter(reason.isNull()), states, hour_epoch.alias("hour_epoch")
            )
            hourly_groups = (
                store.read(_HOURLY_WINDOWS.open)
                .unionByName(batch_totals)
                .groupBy("state", "hour_epoch")
            )
            _HOURLY_WINDOWS.close(
                commit,
                hourly_groups.agg(*sum_columns("sale_count", "sales")),
                watermark,
            )

    sales = parse_sales(feed).select(
        "line_id", "received_at", "cust_id", "epoch", "amount"
    )
    return start_batch_sink(sales, store, "hours", process_batch, interval)


def end_hourly_close(store: Store) -> None:
    """Close all remaining hourly windows after the stream has ended."""
    _HOURLY_WINDOWS.end(store)


@job
def stream_hourly_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Publish each state's final hourly totals once, after a three-day grace period for late sales."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    with limit_task_size(inputs.table("sales_text")), inputs.cached_states() as states:
        for feeds in replay(store, inputs, "sales_text", count=deliveries):
            await_termination(start_hourly_close(store, *feeds, states))
    end_hourly_close(store)
    return store.read(CLOSED_HOURS)
