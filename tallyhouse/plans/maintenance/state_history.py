"""Customer state history (SCD Type 2) and migration flows between states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import utc_date
from tallyhouse.operators.running import (
    slice_hot_groups,
    with_window_columns,
    with_range_slices,
)
from tallyhouse.operators.states import latest_update
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.store import Store, Table

STATE_HISTORY = Table(
    "state_history",
    "cust_id string, version int, state string, valid_from timestamp, valid_to timestamp",
)

_MIN_TIMESTAMP = -(2**63)


def build_state_history(
    states: DataFrame, updates: DataFrame, scratch_dir: Folder | None = None
) -> DataFrame:
    """Return one row per customer and continuous period in a state, from ``valid_from`` up to ``valid_to``.

    ``valid_from`` is null for the state that comes from the customer master.
    """
    versions = with_window_columns(
        materialize(_find_period_starts(states, updates, scratch_dir), scratch_dir),
        ["cust_id"],
        slices=F.col("slice"),
        order=["micros"],
        totals={"version": F.lit(1)},
        following={"valid_to": F.col("changed_at")},
    )
    never_updated = states.join(
        _get_distinct_customer_ids(updates), "cust_id", "left_anti"
    ).withColumn("version", F.lit(1))
    periods = versions.select(
        "cust_id",
        "version",
        "state",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
    return periods.unionByName(never_updated, allowMissingColumns=True)


def compute_migration_flows(
    states: DataFrame, updates: DataFrame, scratch_dir: Folder | None = None
) -> DataFrame:
    """Count ``moves`` and distinct ``customers`` per year, origin state and destination state."""
    moves = _find_period_starts(states, updates, scratch_dir).filter(
        F.col("state_before").isNotNull()
    )
    grouped_moves = moves.groupBy(
        F.year(utc_date(F.col("changed_at"))).alias("year"),
        F.col("state_before").alias("from_state"),
        F.col("state").alias("to_state"),
    )
    return grouped_moves.agg(
        F.count("*").alias("moves"), F.count_distinct("cust_id").alias("customers")
    )


def _find_period_starts(
    states: DataFrame, updates: DataFrame, scratch_dir: Folder | None
) -> DataFrame:
    """Return each updated customer's initial state and every update whose state differs from ``state_before``."""
    changes = updates.groupBy("cust_id", "changed_at").agg(
        latest_update()["state"].alias("state")
    )
    timelines = changes.unionByName(
        states.join(_get_distinct_customer_ids(updates), "cust_id", "left_semi"),
        allowMissingColumns=True,
    )
    micros = F.coalesce(F.unix_micros("changed_at"), F.lit(_MIN_TIMESTAMP))
    timelines = materialize(timelines.withColumn("micros", micros), scratch_dir)
    range_sliced = with_range_slices(
        timelines, ["cust_id", "micros"], "slice", scratch_dir
    )
    hot_key_sliced = range_sliced.withColumn(
        "slice", slice_hot_groups(range_sliced, ["cust_id"], F.col("slice"))
    )
    state = F.col("state")
    with_previous_state = with_window_columns(
        hot_key_sliced,
        ["cust_id"],
        slices=F.col("slice"),
        order=["micros"],
        previous={"state_before": state},
    )
    return with_previous_state.filter(~state.eqNullSafe(F.col("state_before")))


def _get_distinct_customer_ids(updates: DataFrame) -> DataFrame:
    return updates.select("cust_id").distinct()


@job
def customer_state_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each customer's state history as SCD Type 2 validity periods."""
    inputs = Inputs(spark, data_dir)
    with inputs.cached_states() as states, scratch_folder(spark) as scratch_dir:
        return Store(spark, target).publish(
            STATE_HISTORY, build_state_history(states, inputs.updates(), scratch_dir)
        )


@job
def state_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who moved between each pair of states in each year."""
    inputs = Inputs(spark, data_dir)
    with scratch_folder(spark) as scratch_dir:
        return materialize(
            compute_migration_flows(inputs.states(), inputs.updates(), scratch_dir)
        )
