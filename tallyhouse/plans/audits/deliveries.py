"""Audits of duplicate and late-arriving sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import utc_date
from tallyhouse.functions.numbers import coalesce_zero, sales_aggregates, sum_where
from tallyhouse.operators.joins import join_and_sum
from tallyhouse.operators.rollup import roll_up_hours
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find sales with the same customer, epoch second and amount. A ``line_count`` of 1 indicates a redelivered file."""
    counts = sales.groupBy("cust_id", "epoch", "amount").agg(
        F.count("*").alias("row_count"), F.count_distinct("line_id").alias("line_count")
    )
    return counts.filter(F.col("row_count") > 1).withColumn(
        "excess_sales", F.col("amount") * (F.col("row_count") - 1)
    )


def find_overstated_totals(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Return ``extra_rows`` and ``excess_sales`` for each five-grain total that includes redelivered rows."""
    line_counts = sales.groupBy("line_id", "cust_id", "hour_number", "amount").agg(
        (F.count("*") - 1).alias("extra_rows")
    )
    extra_rows = F.col("extra_rows")
    duplicates = line_counts.filter(extra_rows > 0).select(
        "cust_id",
        "hour_number",
        extra_rows,
        (F.col("amount") * extra_rows).alias("excess_sales"),
    )
    measures = ["extra_rows", "excess_sales"]
    return roll_up_hours(
        join_and_sum(duplicates, states, "cust_id", measures), measures
    )


def profile_arrival_delays(sales: DataFrame) -> DataFrame:
    """Aggregate each month's sales by arrival delay in days, with the cumulative share of the month's sale count."""
    days_late = F.datediff(utc_date(F.col("received_at")), "sale_date").alias(
        "days_late"
    )
    # The window runs over aggregated rows: one per day of delay, not one per sale.
    month_window = Window.partitionBy("year", "month")
    arrived_share = F.sum("sale_count").over(month_window.orderBy("days_late")) / F.sum(
        "sale_count"
    ).over(month_window)
    return (
        sales.groupBy("year", "month", days_late)
        .agg(*sales_aggregates())
        .withColumn("arrived_share", arrived_share)
    )


def measure_revisions(
    sales: DataFrame, states: DataFrame, grace_days: int = 3
) -> DataFrame:
    """Compare each state's monthly total as of ``grace_days`` after month end with its current total.

    ``revision`` is the change relative to the absolute value of the initial total, or null if that total was 0.
    """
    is_on_time = utc_date(F.col("received_at")) <= F.date_add(
        F.last_day("sale_date"), grace_days
    )
    subtotals = state_totals(
        sales, states, "year", "month", is_on_time.alias("in_time")
    )
    first_sales = coalesce_zero(sum_where(F.col("in_time"), "sales"))
    final_sales = F.sum("sales")
    return subtotals.groupBy("state", "year", "month").agg(
        first_sales.alias("first_sales"),
        final_sales.alias("final_sales"),
        coalesce_zero(sum_where(~F.col("in_time"), "sale_count")).alias("late_count"),
        F.try_divide(final_sales - first_sales, F.abs(first_sales)).alias("revision"),
    )


@job
def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that the report counts more than once, distinguishing redelivered files from resent lines."""
    return find_duplicate_sales(Inputs(spark, data_dir).sales())


@job
def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delays of each month's sales to help decide how long to wait before publishing."""
    return profile_arrival_delays(Inputs(spark, data_dir).sales())


@job
def redelivery_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report totals inflated by redelivered files, and the amount of each overstatement."""
    inputs = Inputs(spark, data_dir)
    return find_overstated_totals(inputs.sales(), inputs.states())


@job
def month_end_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving sales revised each state's monthly total, first published three days after month end."""
    inputs = Inputs(spark, data_dir)
    return measure_revisions(inputs.sales(), inputs.states())
