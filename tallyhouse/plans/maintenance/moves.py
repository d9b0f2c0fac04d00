"""Point-in-time totals that attribute each sale to the customer's state at the time of sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import DAY, HOUR, first_second_from, hour_number
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rollup import roll_up_hours
from tallyhouse.operators.running import with_window_columns
from tallyhouse.operators.states import latest_update
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder


def compute_point_in_time_totals(
    sales: DataFrame,
    states: DataFrame,
    updates: DataFrame,
    scratch_dir: Folder | None = None,
) -> DataFrame:
    """Return five-grain ``sales`` by the state in the latest update as of each sale, defaulting to the master state.

    Only customers with updates are aggregated per customer and second. Their sales and updates are unioned into one
    timeline and the state is forward-filled, which avoids joining each sale to all of its customer's updates.
    """
    updated_ids = updates.select("cust_id", F.col("cust_id").alias("mover")).distinct()
    facts = lookup(
        sales.select("cust_id", "epoch", "amount"),
        states.join(updated_ids, "cust_id", "full"),
        ["cust_id"],
    )
    has_updates = F.col("mover").isNotNull()
    time_bucket = (
        F.when(has_updates, F.col("epoch"))
        .otherwise(hour_number(F.col("epoch")) * HOUR)
        .alias("epoch")
    )
    bucket_totals = materialize(
        facts.groupBy("mover", "state", time_bucket).agg(
            F.sum("amount").alias("sales")
        ),
        scratch_dir,
    )

    attributed = bucket_totals.filter(~has_updates).unionByName(
        _join_updates_as_of(bucket_totals.filter(has_updates), updates)
    )
    hourly_sales = attributed.groupBy(
        "state", hour_number(F.col("epoch")).alias("hour_number")
    ).agg(*sum_columns("sales"))
    return roll_up_hours(hourly_sales, ["sales"])


def _join_updates_as_of(bucket_totals: DataFrame, updates: DataFrame) -> DataFrame:
    valid_from = first_second_from(F.col("changed_at")).alias("epoch")
    changes = updates.groupBy(F.col("cust_id").alias("mover"), valid_from).agg(
        latest_update()["state"].alias("moved_to")
    )
    timeline = bucket_totals.unionByName(changes, allowMissingColumns=True).withColumn(
        "is_sale", F.col("moved_to").isNull()
    )
    forward_filled = with_window_columns(
        timeline,
        ["mover"],
        slices=F.floor(F.col("epoch") / (30 * DAY)),
        order=["epoch", "is_sale"],
        previous={"updated_state": F.col("moved_to")},
    )
    sales = forward_filled.filter("is_sale").withColumn(
        "state", F.coalesce("updated_state", "state")
    )
    return sales.filter(F.col("state").isNotNull()).select(*bucket_totals.columns)


@job
def rollup_state_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-grain totals by the customer's state at the time of each sale."""
    inputs = Inputs(spark, data_dir)
    with scratch_folder(spark) as scratch_dir:
        return materialize(
            compute_point_in_time_totals(
                inputs.sales(), inputs.states(), inputs.updates(), scratch_dir
            )
        )
