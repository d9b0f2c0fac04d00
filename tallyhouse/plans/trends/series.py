"""Monthly and daily time series per state.

Window functions run over aggregated totals, so partition size is bounded by the number of periods, not sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.rollup import fill_missing_days
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs


def compute_monthly_growth(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth per state; null if the prior period had no sales."""
    month_window = Window.partitionBy("state").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    monthly_sales = state_totals(sales, states, "year", "month").drop("sale_count")
    prior_sales = {
        "prior_month_sales": F.sum("sales").over(month_window.rangeBetween(-1, -1)),
        "prior_year_sales": F.sum("sales").over(month_window.rangeBetween(-12, -12)),
    }
    growth = {
        "month_growth": _compute_growth_rate("prior_month_sales"),
        "year_growth": _compute_growth_rate("prior_year_sales"),
    }
    return monthly_sales.withColumns(prior_sales).withColumns(growth)


def _compute_growth_rate(prior_column: str) -> Column:
    return F.try_divide(F.col("sales") - F.col(prior_column), F.abs(prior_column))


def compute_daily_running_totals(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Compute month-to-date and year-to-date totals and a 7-day moving average per state.

    Returns a row for every day of each month in which the state has sales.
    """
    daily_sales = fill_missing_days(state_totals(sales, states, "sale_date"), "sales")
    rolling_window = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    # Apply the window partitioned only by state first, so the finer-grained windows reuse its shuffle.
    return daily_sales.withColumn(
        "mean_7d", F.sum("sales").over(rolling_window) / 7
    ).select(
        *daily_sales.columns,
        _sum_period_to_date("month"),
        _sum_period_to_date("year"),
        "mean_7d",
    )


def _sum_period_to_date(period: str) -> Column:
    cumulative_window = Window.partitionBy(
        "state", F.trunc("sale_date", period)
    ).orderBy("sale_date")
    return F.sum("sales").over(cumulative_window).alias(f"{period}_to_date")


def find_outlier_days(
    sales: DataFrame, states: DataFrame, mad_threshold: float = 5.0
) -> DataFrame:
    """Find days more than ``mad_threshold`` median absolute deviations from the median for their state and year."""
    year_window = Window.partitionBy("state", "year")
    abs_deviation = F.abs(F.col("sales") - F.col("median_sales"))
    return (
        state_totals(sales, states, "sale_date")
        .withColumn("year", F.year("sale_date"))
        .withColumn("median_sales", F.median("sales").over(year_window))
        .withColumn("spread", F.median(abs_deviation).over(year_window))
        .filter(
            (F.col("spread") > 0) & (abs_deviation > mad_threshold * F.col("spread"))
        )
        .drop("year", "sale_count")
    )


@job
def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each state's monthly sales."""
    inputs = Inputs(spark, data_dir)
    return compute_monthly_growth(inputs.sales(), inputs.states())


@job
def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per state with month- and year-to-date totals and a 7-day moving average."""
    inputs = Inputs(spark, data_dir)
    return compute_daily_running_totals(inputs.sales(), inputs.states())


@job
def daily_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sales totals that are outliers for their state and year."""
    inputs = Inputs(spark, data_dir)
    return find_outlier_days(inputs.sales(), inputs.states())
