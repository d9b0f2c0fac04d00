"""Sessionize streaming sales into customer visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import HOUR, first_second_from
from tallyhouse.functions.numbers import sales_aggregates, sum_columns
from tallyhouse.operators.parsing import parse_sales
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import Commit, Store, Table
from tallyhouse.streaming.closing import UNTIMELY_SALES, WindowedTable
from tallyhouse.streaming.feeds import replay
from tallyhouse.streaming.sink import start_batch_sink, await_termination

GAP_SECONDS = 1800
VISITS = Table(
    "visits",
    "cust_id string, first_epoch bigint, last_epoch bigint, sale_count bigint, sales bigint",
)


def start_visits(
    store: Store,
    feed: DataFrame,
    interval: str | None = None,
    gap_seconds: int = GAP_SECONDS,
    wait_seconds: int = 72 * HOUR,
) -> StreamingQuery:
    """Start a streaming query that appends each visit once late-arriving sales can no longer extend it.

    Consecutive sales at most ``gap_seconds`` apart belong to the same visit. A sale is accepted if it is received
    0 to ``wait_seconds`` after its event time, and a delayed sale may merge two visits. Other sales are quarantined
    as ``future_dated`` or ``late``. A sale that the feed delays or redelivers until it is behind the watermark is
    quarantined as ``out_of_order``, because its visit may already be closed.
    """
    received_at = F.col("received_at")
    epoch = F.col("epoch")
    visit_windows = _build_visit_windows(gap_seconds)
    arrival_watermark = first_second_from(received_at) - wait_seconds - 1

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        watermark = visit_windows.clock.read(store)
        reason = (
            F.when(F.unix_seconds(received_at) < epoch, "future_dated")
            .when(epoch <= arrival_watermark, "late")
            .when(epoch <= watermark, "out_of_order")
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
            partial_visits = store.read(visit_windows.open).unionByName(
                _build_partial_visits(batch_df.filter(reason.isNull()), gap_seconds)
            )
            visit_windows.close(
                commit, _merge_partial_visits(partial_visits, gap_seconds), watermark
            )

    sales = parse_sales(feed).select(
        "line_id", "received_at", "cust_id", "epoch", "amount"
    )
    return start_batch_sink(sales, store, "visits", process_batch, interval)


def end_visits(store: Store) -> None:
    """Close all visits that are still open after the stream has ended."""
    _build_visit_windows(GAP_SECONDS).end(store)


def _build_visit_windows(gap_seconds: int) -> WindowedTable:
    return WindowedTable(VISITS, due=f"last_epoch + {gap_seconds}")


def _build_partial_visits(sales: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each customer's sales into time buckets one session gap wide.

    Sales in a bucket always belong to the same visit, so the time range bounds the row count even for a hot key.
    """
    buckets = sales.groupBy(
        "cust_id", F.floor(F.col("epoch") / (gap_seconds + 1)).alias("slot")
    )
    bounds = (F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"))
    return buckets.agg(*bounds, *sales_aggregates()).drop("slot")


def _merge_partial_visits(partial_visits: DataFrame, gap_seconds: int) -> DataFrame:
    customer_window = Window.partitionBy("cust_id").orderBy("first_epoch")
    previous_expiry = (
        F.max("last_epoch").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + gap_seconds
    )
    flagged_df = partial_visits.withColumn(
        "opens", F.col("first_epoch") > previous_expiry
    )
    visits = flagged_df.withColumn(
        "visit", F.count_if("opens").over(customer_window)
    ).groupBy("cust_id", "visit")
    bounds = (
        F.min("first_epoch").alias("first_epoch"),
        F.max("last_epoch").alias("last_epoch"),
    )
    return visits.agg(*bounds, *sum_columns("sale_count", "sales")).drop("visit")


@job
def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Sessionize each customer's streaming sales into visits separated by more than 30 minutes of inactivity."""
    store = Store(spark, target)
    for feeds in replay(store, Inputs(spark, data_dir), "sales_text", count=deliveries):
        await_termination(start_visits(store, *feeds))
    end_visits(store)
    return store.read(VISITS)
