"""Data quality issues in the customer master and the sales they affect.

Sales are pre-aggregated per customer before joining to the master, so high-volume customers cannot skew the joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.lines import (
    DELIMITER,
    field,
    fold_case,
    is_valid_customer_line,
)
from tallyhouse.functions.numbers import sales_aggregates, sum_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize


def find_orphans(sales: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Return ids with sales but no valid customer line, flagging whether a malformed line starts with the id."""
    line = F.col("line")
    master_ids = (
        customer_lines.filter(line != "")
        .groupBy(field(line, 1).alias("cust_id"))
        .agg(F.bool_or(is_valid_customer_line(line)).alias("usable"))
    )
    customer_totals = sales.groupBy("cust_id").agg(
        *sales_aggregates(),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch")
    )
    orphans = customer_totals.join(master_ids, "cust_id", "left").filter(
        ~F.col("usable").eqNullSafe(True)
    )
    return orphans.select(
        *customer_totals.columns,
        F.col("usable").isNotNull().alias("has_malformed_line")
    )


def suggest_ids(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Return orphan ids that match known ids when ignoring surrounding spaces, leading zeros and ASCII case.

    ``candidates`` is the number of matching ids. A unique match is returned as ``suggested_id``, with its ``state``.
    """
    normalized_id = F.regexp_replace(fold_case(F.trim("cust_id")), r"\A0+", "").alias(
        "stem"
    )
    orphans = (
        sales.groupBy("cust_id")
        .agg(*sales_aggregates())
        .join(states, "cust_id", "left_anti")
        .select("*", normalized_id)
    )
    candidate_count = F.count("*")
    candidates = states.groupBy(normalized_id).agg(
        candidate_count.alias("candidates"),
        F.when(candidate_count == 1, F.min("cust_id")).alias("suggested_id"),
        F.when(candidate_count == 1, F.min("state")).alias("state"),
    )
    return lookup(
        materialize(orphans.filter(F.col("stem") != "")), candidates, ["stem"]
    ).drop("stem")


def find_duplicates(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ids with multiple valid lines, with their distinct states, the state the report uses and their sales."""
    # State codes have two characters, so the collected set stays small however many lines an id has.
    states = F.array_sort(F.collect_set("state"))
    customer_stats = customers.groupBy("cust_id").agg(
        F.count("*").alias("line_count"),
        F.size(states).cast("bigint").alias("state_count"),
        F.array_join(states, DELIMITER).alias("states"),
        F.array_max(states).alias("chosen_state"),
    )
    return _with_sales_totals(customer_stats.filter(F.col("line_count") > 1), sales)


def find_unlisted_states(
    states: DataFrame, sales: DataFrame, state_zones: DataFrame
) -> DataFrame:
    """Return customer counts and sales for address suffixes that are parsed as states but not in ``state_zones``."""
    # Safe to broadcast: the reference table has at most one row per two-letter code.
    valid_states = F.broadcast(state_zones.select(F.col("state_code").alias("state")))
    customers = _with_sales_totals(
        states.join(valid_states, "state", "left_anti"), sales
    )
    return customers.groupBy("state").agg(
        F.count("*").alias("customers"), *sum_columns("sale_count", "sales")
    )


def _with_sales_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    customer_totals = sales.groupBy("cust_id").agg(*sales_aggregates())
    return customers.join(customer_totals, "cust_id", "left").fillna(
        0, ["sale_count", "sales"]
    )


@job
def orphan_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids with sales but no valid customer line, and the revenue the report omits as a result."""
    inputs = Inputs(spark, data_dir)
    return find_orphans(inputs.sales(), inputs.table("customer_text"))


@job
def orphan_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely customer matches for orphan ids, with the sales that each correction would recover."""
    inputs = Inputs(spark, data_dir)
    return suggest_ids(inputs.sales(), inputs.states())


@job
def duplicate_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids, any conflicting states and the sales affected by the choice of state."""
    inputs = Inputs(spark, data_dir)
    return find_duplicates(inputs.customers(), inputs.sales())


@job
def unlisted_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid state codes parsed from address suffixes, and the sales the report attributes to them."""
    inputs = Inputs(spark, data_dir)
    return find_unlisted_states(
        inputs.states(), inputs.sales(), inputs.table("state_zones")
    )
