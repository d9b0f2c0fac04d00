"""Five-grain totals in local time. An hour repeated by DST counts as one period; a skipped hour has no period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import hour_number, to_local_epoch
from tallyhouse.operators.rollup import five_grain_totals, roll_up_hours
from tallyhouse.operators.states import with_state
from tallyhouse.plans.inputs import Inputs


def compute_local_time_totals(
    sales: DataFrame, states: DataFrame, state_zones: DataFrame
) -> DataFrame:
    """Aggregate ``sales`` at all five grains in each state's time zone, falling back to UTC if it is unknown."""
    # Safe to broadcast: the lookup table has at most one row per two-letter state code.
    zones = state_zones.select(F.col("state_code").alias("state"), "time_zone")
    sales_with_zone = with_state(
        sales.select("cust_id", "epoch", "amount"), states
    ).join(F.broadcast(zones), "state", "left")
    local_hour = hour_number(_to_local_time(_get_supported_zones(zones))).alias(
        "hour_number"
    )
    hourly_sales = sales_with_zone.groupBy("state", local_hour).agg(
        F.sum("amount").alias("sales")
    )
    return roll_up_hours(hourly_sales, ["sales"])


def _get_supported_zones(zones: DataFrame) -> list[str]:
    """Return the distinct time zones in ``zones`` that Spark recognizes."""
    supported_zones = zones.filter(
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    )
    return sorted({row.time_zone for row in supported_zones.collect()})


def _to_local_time(zones: list[str]) -> Column:
    """Convert ``epoch`` to local time.

    Uses one branch per zone because Spark resolves a literal zone once, but a zone column on every row.
    """
    epoch = F.col("epoch")
    return F.coalesce(
        *(
            F.when(F.col("time_zone") == zone, to_local_epoch(epoch, zone))
            for zone in zones
        ),
        epoch
    )


@job
def sales_rollup_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Compute the five-grain totals in a single time zone."""
    inputs = Inputs(spark, data_dir)
    return five_grain_totals(inputs.sales(zone), inputs.states())


@job
def sales_rollup_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-grain totals in each state's local time zone."""
    inputs = Inputs(spark, data_dir)
    return compute_local_time_totals(
        inputs.sales(), inputs.states(), inputs.table("state_zones")
    )
