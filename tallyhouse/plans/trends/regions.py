"""Yearly sales rolled up from states to sales regions and a grand total."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs


def compute_region_shares(
    sales: DataFrame, states: DataFrame, state_zones: DataFrame
) -> DataFrame:
    """Compute yearly sales at the ``state``, ``region`` and ``all`` levels, with share and rank within the parent.

    States that are missing from ``state_zones`` or have no region are grouped under a null region.
    """
    # Safe to broadcast: the lookup table has at most one row per two-letter state code.
    regions = F.broadcast(
        state_zones.select(F.col("state_code").alias("state"), "sales_region")
    )
    hierarchy = ["year", "sales_region", "state"]
    level = (
        F.when(F.grouping("state") == 0, "state")
        .when(F.grouping("sales_region") == 0, "region")
        .otherwise("all")
    )
    totals = (
        state_totals(sales, states, "year")
        .join(regions, "state", "left")
        .groupingSets([hierarchy[:1], hierarchy[:2], hierarchy], *hierarchy)
        .agg(level.alias("level"), *sum_columns("sales"))
    )
    parent_window = Window.partitionBy(
        "year", "level", F.when(F.col("level") == "state", F.col("sales_region"))
    )
    has_parent = F.col("level") != "all"
    return totals.select(
        "year",
        "level",
        "sales_region",
        "state",
        "sales",
        F.when(
            has_parent, F.try_divide("sales", F.sum("sales").over(parent_window))
        ).alias("share"),
        F.when(has_parent, F.rank().over(parent_window.orderBy(F.desc("sales")))).alias(
            "sales_rank"
        ),
    )


@job
def region_rollup_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales from states to regions and a grand total, with shares and ranks."""
    inputs = Inputs(spark, data_dir)
    return compute_region_shares(
        inputs.sales(), inputs.states(), inputs.table("state_zones")
    )
