"""Totals on the ISO week calendar, where every year and week has the same mix of working days and weekends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import iso_weekday
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.rollup import roll_up
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs


def compute_weekly_totals(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up ``sale_count`` and ``sales`` by state, ``week_year``, ``week`` and ``weekday``, omitting empty periods.

    A week runs from Monday (1) to Sunday and belongs to the year that contains its Thursday.
    """
    date = F.col("sale_date")
    levels = {
        "week_year": F.extract(F.lit("YEAROFWEEK"), date),
        "week": F.weekofyear(date),
        "weekday": iso_weekday(date),
    }
    daily_sales = state_totals(sales, states, "sale_date").withColumns(levels)
    return roll_up(daily_sales, sum_columns("sale_count", "sales"), levels=list(levels))


@job
def sales_rollup_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by state, ISO year, week and weekday."""
    inputs = Inputs(spark, data_dir)
    return compute_weekly_totals(inputs.sales(), inputs.states())
