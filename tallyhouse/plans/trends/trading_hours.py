"""Hourly sales patterns, peaks and gaps per state.

Window functions run over hourly totals, so each state has at most 8784 rows per year regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import HOUR, iso_weekday
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.rollup import hourly_totals
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs


def compute_weekday_hour_cube(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Compute a sales cube over ``state``, ``weekday`` (1 is Monday) and ``hour``; rolled-up dimensions are null."""
    totals = state_totals(
        sales, states, iso_weekday(F.col("sale_date")).alias("weekday"), "hour"
    )
    return totals.cube("state", "weekday", "hour").agg(
        *sum_columns("sale_count", "sales")
    )


def get_top_hours(sales: DataFrame, states: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` hours by sales for each state and month, breaking ties by earliest hour."""
    rank_window = Window.partitionBy("state", "year", "month").orderBy(
        F.desc("sales"), "hour_number"
    )
    ranked = hourly_totals(sales, states).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= top_n).select(
        "state", "year", "month", "place", "day", "hour", "sales", "sale_count"
    )


def find_sales_gaps(
    sales: DataFrame, states: DataFrame, min_hours: int = 6
) -> DataFrame:
    """Find gaps of at least ``min_hours`` empty clock hours between consecutive sales in each state."""
    hour_window = Window.partitionBy("state").orderBy("hour_number")
    hourly_sales = hourly_totals(sales, states).withColumn(
        "first_empty", F.lag("hour_number").over(hour_window) + 1
    )
    return hourly_sales.select(
        "state",
        (F.col("first_empty") * HOUR).alias("start_epoch"),
        (F.col("hour_number") * HOUR).alias("end_epoch"),
        (F.col("hour_number") - F.col("first_empty")).alias("hours"),
    ).filter(F.col("hours") >= min_hours)


@job
def weekday_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of state, weekday and hour of the day."""
    inputs = Inputs(spark, data_dir)
    return compute_weekday_hour_cube(inputs.sales(), inputs.states())


@job
def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours by sales for each state and month."""
    inputs = Inputs(spark, data_dir)
    return get_top_hours(inputs.sales(), inputs.states())


@job
def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of six or more hours in a state's sales, which may indicate feed outages."""
    inputs = Inputs(spark, data_dir)
    return find_sales_gaps(inputs.sales(), inputs.states())
