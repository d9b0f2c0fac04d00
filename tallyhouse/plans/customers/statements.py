"""Per-customer reports: yearly statements, running balances and refund matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import DAY
from tallyhouse.functions.numbers import sales_aggregates
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import slice_hot_groups, with_window_columns
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder

# To limit skew, a hot key's timeline (at most one row per second) is split into slices of this length.
_SLICE_SECONDS = 7 * DAY


def build_yearly_statements(sales: DataFrame) -> DataFrame:
    """Aggregate ``sale_count``, ``sales`` and ``active_days`` per customer and year."""
    sales_with_day = sales.withColumn("day_of_year", F.dayofyear("sale_date"))
    return sales_with_day.groupBy("cust_id", "year").agg(
        *sales_aggregates(), _count_distinct_days_of_year().alias("active_days")
    )


def _count_distinct_days_of_year() -> Column:
    """Count distinct days using six 64-bit masks, which combine before the shuffle, unlike ``count_distinct``."""
    word_index = F.expr("day_of_year div 64")
    bit_mask = F.expr("shiftleft(1L, day_of_year % 64)")
    return sum(
        F.bit_count(F.bit_or(F.when(word_index == index, bit_mask).otherwise(0)))
        for index in range(6)
    ).cast("bigint")


def compute_running_balances(sales: DataFrame) -> DataFrame:
    """Aggregate sales per customer and second, adding a running total and the seconds since the previous row."""
    sales_per_second = materialize(
        sales.groupBy("cust_id", "epoch").agg(*sales_aggregates())
    )
    balances = with_window_columns(
        sales_per_second,
        ["cust_id"],
        slices=slice_hot_groups(
            sales_per_second, ["cust_id"], F.floor(F.col("epoch") / _SLICE_SECONDS)
        ),
        order=["epoch"],
        totals={"running_sales": F.col("sales")},
        previous={"epoch_before": F.col("epoch")},
    )
    return balances.withColumn(
        "seconds_since", F.col("epoch") - F.col("epoch_before")
    ).drop("epoch_before")


def match_refunds(
    sales: DataFrame, max_age: int = 30 * DAY, work: Folder | None = None
) -> DataFrame:
    """Match each refund to the customer's latest sale of the opposite amount at most ``max_age`` seconds earlier.

    Ties are broken by the highest ``line_id``. This as-of join unions sales and refunds into one timeline per
    customer and price, so each refund checks only its nearest sale instead of joining to every candidate.
    """
    amount = F.col("amount")
    transactions = sales.select(
        "line_id",
        "cust_id",
        "epoch",
        "amount",
        F.abs(amount.cast("bigint")).alias("price"),
    )
    refunds = materialize(transactions.filter(amount < 0).distinct(), work)
    refund_keys = refunds.select("cust_id", "price").distinct()
    candidates = lookup(
        transactions.filter(amount > 0), refund_keys, ["cust_id", "price"], "left_semi"
    )
    by_second = candidates.unionByName(refunds).groupBy("cust_id", "price", "epoch")
    timeline = materialize(
        by_second.agg(
            F.max(F.when(amount > 0, F.col("line_id"))).alias("sale_line_id")
        ),
        work,
    )

    sale = F.when(
        F.col("sale_line_id").isNotNull(),
        F.struct("sale_line_id", F.col("epoch").alias("sale_epoch")),
    )
    slices = slice_hot_groups(
        timeline, ["cust_id", "price"], F.floor(F.col("epoch") / _SLICE_SECONDS)
    )
    matches = (
        with_window_columns(
            timeline,
            ["cust_id", "price"],
            slices=slices,
            order=["epoch"],
            previous={"sale_before": sale},
        )
        .withColumn("nearest", F.coalesce(sale, "sale_before"))
        .select("cust_id", "price", "epoch", "nearest.*")
        .filter(F.col("epoch") - F.col("sale_epoch") <= max_age)
    )
    joined = lookup(refunds, matches, ["cust_id", "price", "epoch"], "left")
    return joined.select(
        "line_id", "cust_id", "epoch", "amount", "sale_line_id", "sale_epoch"
    )


@job
def customer_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per customer and year for yearly statements."""
    return build_yearly_statements(Inputs(spark, data_dir).sales())


@job
def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sales history, with a running total and the time since the previous sale."""
    return compute_running_balances(Inputs(spark, data_dir).sales())


@job
def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the sale it most likely reverses. Unmatched refunds have null sale columns."""
    with scratch_folder(spark) as work:
        return materialize(match_refunds(Inputs(spark, data_dir).sales(), work=work))
