"""Summary statistics for each total: sale counts, distinct customers and the distribution of amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import HOUR, epoch_to_date, month_number
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.rollup import GRAINS, PERIOD_COLUMNS, roll_up, with_calendar
from tallyhouse.operators.states import with_state
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize, scratch_folder

PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}


def compute_period_statistics(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Compute counts, exact distinct ``customers``, gross sales, refunds and amount statistics at all five grains.

    Distinct counts are not additive, but flags marking a customer's first hour in each period are. One window pass
    flags each customer's first hour of every day, month and year, which avoids duplicating the sales for each grain.
    Window partitions stay bounded because even the busiest customer has at most one row per hour.
    """
    amount = F.col("amount")
    customer_hours = sales.groupBy("cust_id", "hour_number").agg(
        F.count("*").alias("sale_count"),
        F.sum(F.greatest(amount, F.lit(0))).alias("gross"),
        F.sum(F.least(amount, F.lit(0))).alias("refunds"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )
    agg_exprs = [
        *sum_columns(
            "sale_count", "gross", "refunds", *(f"opens_{grain}" for grain in GRAINS)
        ),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    ]
    hourly_stats = (
        _mark_first_hours(customer_hours)
        .join(states, "cust_id")
        .groupBy("state", "hour_number")
        .agg(*agg_exprs)
    )
    customer_count = F.coalesce(
        *(F.when(F.col("grain") == grain, F.col(f"opens_{grain}")) for grain in GRAINS)
    )
    return roll_up(with_calendar(hourly_stats), agg_exprs).select(
        *PERIOD_COLUMNS,
        "sale_count",
        customer_count.alias("customers"),
        "gross",
        "refunds",
        "min_amount",
        "max_amount",
        ((F.col("gross") + F.col("refunds")) / F.col("sale_count")).alias(
            "mean_amount"
        ),
    )


def _mark_first_hours(customer_hours: DataFrame) -> DataFrame:
    prev_hour = F.lag("hour_number").over(
        Window.partitionBy("cust_id").orderBy("hour_number")
    )
    date = epoch_to_date(F.col("hour_number") * HOUR)
    prev_date = epoch_to_date(F.col("hour_before") * HOUR)
    same_period_by_grain = {
        "state": prev_date.isNotNull(),
        "year": F.year(date) == F.year(prev_date),
        "month": month_number(date) == month_number(prev_date),
        "day": date == prev_date,
        "hour": F.lit(False),
    }
    flags = {
        f"opens_{grain}": F.when(same_period, 0).otherwise(1)
        for grain, same_period in same_period_by_grain.items()
    }
    return customer_hours.withColumn("hour_before", prev_hour).withColumns(flags)


def compute_yearly_percentiles(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Compute exact quartiles and the 99th percentile of sale amounts per state and year, without interpolation."""
    sales_with_state = with_state(sales.select("cust_id", "year", "amount"), states)
    with scratch_folder(sales.sparkSession) as scratch:
        percentiles = exact_percentiles(
            sales_with_state, ["state", "year"], "amount", PERCENTILES, scratch
        )
        return materialize(percentiles.withColumnRenamed("n", "sale_count"))


@job
def rollup_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-grain rollup with counts, distinct customers, gross sales, refunds and amount statistics."""
    inputs = Inputs(spark, data_dir)
    return compute_period_statistics(inputs.sales(), inputs.states())


@job
def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and the 99th percentile of sale amounts per state and year."""
    inputs = Inputs(spark, data_dir)
    return compute_yearly_percentiles(inputs.sales(), inputs.states())
