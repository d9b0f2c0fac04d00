"""Customer rankings by sales. Ties are broken by ascending customer id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.running import with_window_columns, with_range_slices
from tallyhouse.plans.inputs import Inputs


def get_top_customers(
    sales: DataFrame, states: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by sales per state and year, with their ``share`` of the total.

    Filtering on the rank before any other use lets Spark keep only each group's ``top_n`` rows per task before
    the shuffle, so a large state is never shuffled in full to a single partition.
    """
    customer_sales = (
        sales.groupBy("cust_id", "year")
        .agg(F.sum("amount").alias("sales"))
        .join(states, "cust_id")
    )
    rank_window = Window.partitionBy("state", "year").orderBy(
        F.desc("sales"), "cust_id"
    )
    top_customers = customer_sales.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    state_totals = customer_sales.groupBy("state", "year").agg(
        F.sum("sales").alias("total")
    )
    return top_customers.join(state_totals, ["state", "year"]).select(
        "state",
        "year",
        "place",
        "cust_id",
        "sales",
        F.try_divide("sales", "total").alias("share"),
    )


def rank_by_lifetime_sales(sales: DataFrame) -> DataFrame:
    """Rank customers with positive lifetime sales, highest first, adding ``place`` and cumulative sales and share."""
    customer_sales = (
        sales.groupBy("cust_id")
        .agg(F.sum("amount").alias("sales"))
        .filter(F.col("sales") > 0)
    )
    sort_keys = ["descending", "cust_id"]
    sliced = with_range_slices(
        customer_sales.withColumn("descending", -F.col("sales")), sort_keys, "slice"
    )
    grand_total = sliced.agg(F.sum("sales")).first()[0]
    running_totals = {"place": F.lit(1), "cumulative_sales": F.col("sales")}
    return with_window_columns(
        sliced, [], slices=F.col("slice"), order=sort_keys, totals=running_totals
    ).select(
        "cust_id",
        "sales",
        *running_totals,
        (F.col("cumulative_sales") / F.lit(grand_total)).alias("cumulative_share")
    )


@job
def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales for each state and year."""
    inputs = Inputs(spark, data_dir)
    return get_top_customers(inputs.sales(), inputs.states())


@job
def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime sales, with cumulative shares to show sales concentration."""
    return rank_by_lifetime_sales(Inputs(spark, data_dir).sales())
