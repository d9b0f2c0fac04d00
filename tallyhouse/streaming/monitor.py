"""Daily data quality metrics for the streaming sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import DAY, HOUR, utc_date
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.parsing import parse_sales_or_null
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import Commit, Store, Table
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.closing import WindowedTable
from tallyhouse.streaming.feeds import replay
from tallyhouse.streaming.sink import start_batch_sink, await_termination

_COUNTS = ("row_count", "malformed", "future_dated", "late")

FEED_DAYS = Table(
    "feed_days",
    ", ".join(["received_date date", *(f"{name} bigint" for name in _COUNTS)]),
)
# Rows, such as redeliveries, that arrived after the daily window for their received_at had closed.
UNCOUNTED_LINES = Table("uncounted_lines", SCHEMAS["sales_text"])

_DAILY_WINDOWS = WindowedTable(
    FEED_DAYS, due=f"(unix_date(received_date) + 1L) * {DAY}"
)


def start_monitor(
    store: Store,
    feed: DataFrame,
    interval: str | None = None,
    late_seconds: int = 72 * HOUR,
    wait_seconds: int = HOUR,
) -> StreamingQuery:
    """Append each UTC day's counts once a row is received at least ``wait_seconds`` after that day ends.

    A sale is ``late`` if it is received more than ``late_seconds`` after its event time, measured in whole seconds.
    Every row is either counted or, if its day has already closed, written to :data:`UNCOUNTED_LINES`.
    """
    received_epoch = F.unix_seconds("received_at")
    delay = received_epoch - F.col("epoch")
    counts = (
        F.count("*"),
        F.count_if(delay.isNull()),
        F.count_if(delay < 0),
        F.count_if(delay > late_seconds),
    )
    agg_exprs = [
        F.max(received_epoch).alias("newest"),
        *(count.alias(name) for name, count in zip(_COUNTS, counts)),
    ]

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        watermark = _DAILY_WINDOWS.clock.read(store)
        is_closed = F.expr(_DAILY_WINDOWS.due) <= watermark
        with cached(
            parse_sales_or_null(batch_df).groupBy("received_date").agg(*agg_exprs)
        ) as batch_counts:
            next_watermark = F.greatest(
                F.max("newest") - wait_seconds, F.lit(watermark)
            )
            watermark, closed_day_count = batch_counts.agg(
                next_watermark, F.count_if(is_closed)
            ).first()
            if closed_day_count:
                commit.append(UNCOUNTED_LINES, batch_df.filter(is_closed))
            daily_counts = store.read(_DAILY_WINDOWS.open).unionByName(
                batch_counts.filter(~is_closed).drop("newest")
            )
            _DAILY_WINDOWS.close(
                commit,
                daily_counts.groupBy("received_date").agg(*sum_columns(*_COUNTS)),
                watermark,
            )

    dated_feed = feed.withColumn("received_date", utc_date(F.col("received_at")))
    return start_batch_sink(dated_feed, store, "monitor", process_batch, interval)


def end_monitor(store: Store) -> None:
    """Close all remaining daily windows after the stream has ended."""
    _DAILY_WINDOWS.end(store)


@job
def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Count the sales lines received each day, and how many are malformed, future-dated or over three days late."""
    store = Store(spark, target)
    for feeds in replay(store, Inputs(spark, data_dir), "sales_text", count=deliveries):
        await_termination(start_monitor(store, *feeds))
    end_monitor(store)
    return store.read(FEED_DAYS)
