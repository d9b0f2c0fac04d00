"""The five-grain rollup over typed warehouse tables, by nation instead of state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.joins import join_and_sum
from tallyhouse.operators.rollup import roll_up
from tallyhouse.plans.inputs import Inputs


def roll_up_by_nation(
    facts: DataFrame, parties: DataFrame, nations: DataFrame, count_column: str
) -> DataFrame:
    """Count ``facts(party, price, at)`` and sum their finite prices per nation and period.

    ``parties(party, n_nationkey)`` maps each party to a nation; unmatched facts are grouped under a null nation.
    Facts with a null timestamp are dropped. Timestamps are used as stored, with no time zone conversion.
    """
    is_finite = F.abs("price") < float("inf")
    dated_facts = facts.filter(F.col("at").isNotNull()).select(
        "party",
        F.year("at").alias("year"),
        F.month("at").alias("month"),
        F.dayofmonth("at").alias("day"),
        F.hour("at").alias("hour"),
        F.lit(1).alias(count_column),
        F.when(is_finite, F.col("price")).otherwise(0.0).alias("sales"),
    )
    hourly_sales = join_and_sum(
        dated_facts, parties, "party", [count_column, "sales"], how="left"
    )
    sales_with_nation = hourly_sales.join(
        nations.withColumnRenamed("n_name", "nation"), "n_nationkey", "left"
    )
    return roll_up(sales_with_nation, sum_columns(count_column, "sales"), key="nation")


@job
def orders_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order counts and totals by customer nation and order period."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.table("orders").selectExpr(
        "o_custkey AS party", "o_totalprice AS price", "o_orderdate AS at"
    )
    return roll_up_by_nation(
        orders, _read_customers(inputs), inputs.table("nation"), "order_count"
    )


@job
def shipments_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the count and value of shipped line items by supplier nation and shipping period."""
    inputs = Inputs(spark, data_dir)
    items = inputs.table("lineitem").selectExpr(
        "l_suppkey AS party", "l_extendedprice AS price", "l_shipdate AS at"
    )
    suppliers = inputs.table("supplier").selectExpr(
        "s_suppkey AS party", "s_nationkey AS n_nationkey"
    )
    return roll_up_by_nation(items, suppliers, inputs.table("nation"), "item_count")


@job
def events_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the count and value of customer events by customer nation and event period."""
    inputs = Inputs(spark, data_dir)
    events = inputs.table("events").selectExpr(
        "user_id AS party", "value AS price", "ts AS at"
    )
    return roll_up_by_nation(
        events, _read_customers(inputs), inputs.table("nation"), "event_count"
    )


def _read_customers(inputs: Inputs) -> DataFrame:
    return inputs.table("customer").selectExpr(
        "c_custkey AS party", "c_nationkey AS n_nationkey"
    )
