"""The customer-to-state lookup table, maintained incrementally from address changes, corrections and sign-ups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.lines import customer_fault
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.parsing import parse_updates
from tallyhouse.operators.parts import customer_partition, in_partitions_of
from tallyhouse.operators.redelivery import (
    ARRIVAL_PARTITION,
    ARRIVAL_SCHEMA,
    get_new_records,
    with_arrival_date,
)
from tallyhouse.operators.states import latest_update
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.store import Commit, Store, Table
from tallyhouse.sources.tables import SCHEMAS

# Hash-partitioned by customer id.
LOOKUP = Table(
    "lookup",
    "cust_id string, master_state string, state string, changed_at timestamp, line_id bigint, update_count bigint, "
    "part int",
    partition_by=("part",),
)
# Deduplicated log of all updates received. Rejected updates have a reason in set_aside.
UPDATE_LOG = Table(
    "update_log",
    f"{SCHEMAS['customer_update_text']}, set_aside string, {ARRIVAL_SCHEMA}",
    partition_by=ARRIVAL_PARTITION,
)


def initialize_lookup(store: Store, states: DataFrame) -> None:
    """Seed the lookup from the customer master's states, unless the store is already initialized."""
    if store.has("master"):
        return
    default_columns = {
        "changed_at": F.lit(None),
        "line_id": F.lit(None),
        "update_count": F.lit(0),
    }
    states_with_partition = states.withColumn("part", customer_partition(store, states))
    with store.commit("master") as commit:
        commit.replace(
            LOOKUP,
            states_with_partition.withColumns(
                {"master_state": F.col("state"), **default_columns}
            ),
        )


def upsert_updates(commit: Commit, lines: DataFrame) -> None:
    """Log new updates and upsert them into the lookup, overwriting only the affected partitions.

    Each row keeps the ``changed_at`` and ``line_id`` of the update that set its state, so a late-arriving older
    update is counted but does not change the state.
    """
    rejection_reason = F.coalesce(
        customer_fault(F.col("line")), F.when(F.col("changed_at").isNull(), "undated")
    )
    new_lines = get_new_records(with_arrival_date(lines), commit.store.read(UPDATE_LOG))
    logged_lines = commit.append(
        UPDATE_LOG, new_lines.withColumn("set_aside", rejection_reason)
    )

    updates = parse_updates(logged_lines).withColumn(
        "part", customer_partition(commit.store)
    )
    changes = updates.groupBy("cust_id", "part").agg(
        latest_update().alias("update"), F.count("*").alias("added")
    )
    existing = commit.store.read(LOOKUP).filter(in_partitions_of(updates))
    latest_version = F.greatest("update", F.struct("changed_at", "line_id", "state"))
    merged = existing.join(changes, ["cust_id", "part"], "full").withColumn(
        "newest", latest_version
    )
    update_count = (coalesce_zero("update_count") + coalesce_zero("added")).alias(
        "update_count"
    )
    commit.replace_partitions(
        LOOKUP,
        merged.select("cust_id", "master_state", "newest.*", update_count, "part"),
    )


def apply_updates(store: Store, lines: DataFrame) -> None:
    """Upsert a batch of update lines into the lookup in a separate commit."""
    with store.commit("updates") as commit:
        upsert_updates(commit, lines)


@job
def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer updates into the lookup table, and return each customer's original and current state."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    initialize_lookup(store, inputs.states())
    apply_updates(store, inputs.table("customer_update_text"))
    master_state = F.col("master_state")
    action = (
        F.when(master_state.isNull(), "inserted")
        .when(F.col("state") != master_state, "moved")
        .otherwise("kept")
    )
    return store.read(LOOKUP).select(
        "cust_id",
        master_state.alias("old_state"),
        "state",
        "changed_at",
        action.alias("action"),
    )
