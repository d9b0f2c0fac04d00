"""Entity resolution for customer ids that belong to the same buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.lines import DELIMITER, fold_case
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder


def build_account_edges(customers: DataFrame, work: Folder | None = None) -> DataFrame:
    """Return edges ``(a, b)`` between ids with the same name and address, ignoring surrounding spaces and ASCII case.

    Each id is linked only to the smallest matching id, so n ids that share a placeholder value produce n edges
    rather than one per pair. The result reads from intermediate tables materialized in ``work``.
    """
    name, address = F.trim("name"), F.trim("address")
    with_match_key = customers.filter((name != "") & (address != "")).withColumn(
        "holder", F.concat_ws(DELIMITER, name, address)
    )
    accounts = materialize(
        with_match_key.select("cust_id", fold_case(F.col("holder")).alias("holder")),
        work,
    )
    holders = accounts.groupBy("holder").agg(
        F.min("cust_id").alias("b"), F.max("cust_id").alias("last")
    )
    multi_account_holders = materialize(
        holders.filter(F.col("b") != F.col("last")).drop("last"), work
    )
    return lookup(accounts, multi_account_holders, ["holder"]).select(
        F.col("cust_id").alias("a"), "b"
    )


def group_linked_accounts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer id with the smallest id, size and total sales of its connected component."""
    customer_sales = sales.groupBy("cust_id").agg(F.sum("amount").alias("sales"))
    customer_ids = customers.select("cust_id").distinct()
    with scratch_folder(customers.sparkSession) as work:
        components = connected_components(
            build_account_edges(customers, work), work
        ).withColumnRenamed("node", "cust_id")
        accounts = materialize(
            customer_ids.join(customer_sales, "cust_id", "left").join(
                components, "cust_id", "left"
            )
        )

    linked = accounts.filter(F.col("component").isNotNull())
    group_stats = linked.groupBy("component").agg(
        F.min("cust_id").alias("group_id"),
        F.count("*").alias("group_size"),
        coalesce_zero(F.sum("sales")).alias("group_sales"),
    )
    unlinked = accounts.filter(F.col("component").isNull()).select(
        "cust_id",
        F.col("cust_id").alias("group_id"),
        F.lit(1).alias("group_size"),
        coalesce_zero("sales").alias("group_sales"),
    )
    return (
        lookup(linked.drop("sales"), group_stats, ["component"])
        .drop("component")
        .unionByName(unlinked)
    )


@job
def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are transitively linked by name and address, and total each group's sales."""
    inputs = Inputs(spark, data_dir)
    return group_linked_accounts(inputs.customers(), inputs.sales())
