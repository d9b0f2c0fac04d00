"""Monthly sales pivoted to wide format for spreadsheet users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sum_where, sum_columns
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import new_scratch_path

# Use standard CSV quoting and disable trimming: a state may have leading or trailing whitespace.
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def month_sheet(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Pivot to one row per state and year, with ``m01`` to ``m12`` (null if no sales) and the yearly ``sales``."""
    month_columns = [
        sum_where(F.col("month") == month, "sales").alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return (
        state_totals(sales, states, "year", "month")
        .groupBy("state", "year")
        .agg(*month_columns, *sum_columns("sales"))
    )


def write_month_sheet(
    sales: DataFrame, states: DataFrame, output_folder: str
) -> DataFrame:
    """Write the pivot table to a new folder as CSV with a header, then read it back and return it."""
    pivoted = month_sheet(sales, states)
    pivoted.orderBy("state", "year").write.options(**_CSV).csv(output_folder)
    return (
        sales.sparkSession.read.schema(pivoted.schema)
        .options(**_CSV)
        .csv(output_folder)
    )


@job
def state_month_pivot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a CSV pivot table with one row per state and year and one column per month."""
    inputs = Inputs(spark, data_dir)
    return write_month_sheet(
        inputs.sales(),
        inputs.states(),
        target or new_scratch_path(spark, "month-sheet"),
    )
