"""Customer activation, cohort retention and rolling active customer counts.

Sales are first aggregated to one row per customer and period, so the number of periods bounds the size of every
per-customer window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import month_number
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.states import buyers
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store, Table

DORMANT_CUSTOMERS = Table("dormant_customers", "cust_id string, state string")


def measure_activation(store: Store, sales: DataFrame, states: DataFrame) -> DataFrame:
    """Publish the customers with no sales, and return customer counts and the activation rate per state."""
    customers = materialize(
        states.join(buyers(sales).withColumn("bought", F.lit(True)), "cust_id", "left")
    )
    store.publish(DORMANT_CUSTOMERS, customers.filter(F.col("bought").isNull()))
    customer_count = F.count("*")
    transacting_count = F.count("bought")
    return customers.groupBy("state").agg(
        customer_count.alias("customers"),
        transacting_count.alias("transacting"),
        (customer_count - transacting_count).alias("dormant"),
        (transacting_count / customer_count).alias("activation_rate"),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers, sales and retention per cohort, defined by the month of first sale."""
    sale_month = F.trunc("sale_date", "month").alias("sale_month")
    months_since = month_number(F.col("sale_month")) - month_number(
        F.col("cohort_month")
    )
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        sales.groupBy("cust_id", sale_month)
        .agg(F.sum("amount").alias("sales"))
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("cust_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("customers"), *sum_columns("sales"))
        .withColumn("retention", F.col("customers") / cohort_size)
    )


def count_rolling_active_customers(
    sales: DataFrame, states: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count exact distinct customers per state for each date with sales and each trailing window ending on it.

    Each purchase date starts an active interval that ends when the window expires or the customer next buys.
    A customer's intervals never overlap, so a running sum of +1 at starts and -1 at ends gives the distinct count.
    """
    column_names = {days: f"active_{days}d" for days in window_days}
    date = F.col("sale_date")
    next_date = F.lead(date).over(Window.partitionBy("cust_id").orderBy(date))
    customer_days = (
        sales.select("cust_id", date)
        .distinct()
        .withColumn("next_date", next_date)
        .join(states, "cust_id")
    )

    def build_delta_event(event_date, daily_count, window_deltas):
        deltas = (
            F.lit(window_deltas.get(days, 0)).alias(name)
            for days, name in column_names.items()
        )
        return F.struct(
            event_date.alias("sale_date"),
            F.lit(daily_count).alias("active_1d"),
            *deltas,
        )

    start_event = build_delta_event(date, 1, dict.fromkeys(window_days, 1))
    end_events = [
        build_delta_event(F.least(F.date_add(date, days), "next_date"), 0, {days: -1})
        for days in window_days
    ]
    running_window = Window.partitionBy("state").orderBy(date)
    return (
        customer_days.select("state", F.inline(F.array(start_event, *end_events)))
        .groupBy("state", date)
        .agg(*sum_columns("active_1d", *column_names.values()))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in column_names.values()}
        )
        .filter(F.col("active_1d") > 0)
    )


@job
def customer_activation_by_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare registered and transacting customer counts per state, and publish the dormant customers."""
    inputs = Inputs(spark, data_dir)
    return measure_activation(Store(spark, target), inputs.sales(), inputs.states())


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales for each monthly first-purchase cohort."""
    return compute_cohort_retention(Inputs(spark, data_dir).sales())


@job
def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active customers per state over trailing 1-, 7- and 30-day windows."""
    inputs = Inputs(spark, data_dir)
    return count_rolling_active_customers(inputs.sales(), inputs.states())
