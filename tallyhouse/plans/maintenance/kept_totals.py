"""A stored table of five-grain totals, updated incrementally by deliveries and restated when customers move.

The table grows with the date range rather than the sales volume, so each change rewrites it in full in one commit.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.redelivery import fingerprint
from tallyhouse.operators.rollup import (
    PERIOD_SCHEMA,
    hourly_totals,
    post,
    roll_up_hours,
)
from tallyhouse.operators.states import MEASURES, latest_update, state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.store import Store, Table

log = logging.getLogger(__name__)

# old_sales and action record how the latest change affected each row.
STORED_TOTALS = Table(
    "kept_totals",
    f"{PERIOD_SCHEMA}, sale_count bigint, old_sales bigint, sales bigint, action string",
)
RESTATEMENTS = Table(
    "restatements",
    f"{PERIOD_SCHEMA}, old_sales bigint, new_sales bigint, restatement string",
)
# The latest applied update per customer, which overrides the customer master when attributing sales.
RESTATED_CUSTOMERS = Table(
    "restated_customers",
    "cust_id string, changed_at timestamp, line_id bigint, state string",
)


class OtherSales(Exception):
    """Raised when the sales given for a restatement differ from those used to build the stored totals."""


def booking_states(store: Store, master_states: DataFrame) -> DataFrame:
    """Return the ``state`` to attribute each customer's sales to: the restated one if any, else the master state."""
    if not store.live_writes(RESTATED_CUSTOMERS):
        return master_states
    restated = store.read(RESTATED_CUSTOMERS).select("cust_id", "state")
    return master_states.join(restated, "cust_id", "left_anti").unionByName(restated)


def is_merged(store: Store, delivery_id: str) -> bool:
    """Return whether the delivery is already merged into the totals, logging the skip if so."""
    return store.skips(f"merge-{delivery_id}")


def merge_delivery(
    store: Store, sales: DataFrame, states: DataFrame, delivery_id: str
) -> None:
    """Merge a delivery into the totals without reading earlier sales. Idempotent per ``delivery_id``."""
    if not is_merged(store, delivery_id):
        merge_hourly_totals(
            store, hourly_totals(sales, booking_states(store, states)), delivery_id
        )


def merge_hourly_totals(
    store: Store, hourly_sales: DataFrame, delivery_id: str
) -> None:
    """Merge a delivery's hourly totals into the stored totals. The delivery must not already be merged."""
    deltas = roll_up_hours(hourly_sales, MEASURES)
    with store.commit(f"merge-{delivery_id}") as commit:
        if store.live_writes(STORED_TOTALS):
            commit.replace(STORED_TOTALS, post(store.read(STORED_TOTALS), deltas))
        else:
            commit.replace(
                STORED_TOTALS,
                deltas.withColumns(
                    {"old_sales": F.lit(None), "action": F.lit("inserted")}
                ),
            )


def restate_totals(
    store: Store,
    sales: DataFrame,
    states: DataFrame,
    updates: DataFrame,
    restatement_id: str,
) -> None:
    """Reattribute all sales of customers whose state changed, and record each changed total.

    ``sales`` and the master ``states`` must be those used to build the stored totals. Only the sales of moved
    customers are aggregated: they are subtracted from the current state and added to the new one. Updates older
    than one already applied are ignored. Idempotent per ``restatement_id``.
    """
    label = f"restate-{restatement_id}"
    if store.skips(label):
        return
    with scratch_folder(store.spark) as scratch_dir, store.commit(label) as commit:
        all_updates = store.read(RESTATED_CUSTOMERS).unionByName(
            updates.select(*RESTATED_CUSTOMERS.types)
        )
        latest_updates = (
            all_updates.groupBy("cust_id")
            .agg(latest_update().alias("last"))
            .select("cust_id", "last.*")
        )
        moved_customers = materialize(
            _find_moved_customers(
                booking_states(store, states),
                commit.replace(RESTATED_CUSTOMERS, latest_updates),
            ),
            scratch_dir,
        )
        totals = materialize(
            post(
                store.read(STORED_TOTALS),
                roll_up_hours(
                    compute_transfer_deltas(sales, moved_customers), MEASURES
                ),
            ),
            scratch_dir,
        )
        changes = totals.filter(
            ~F.col("old_sales").eqNullSafe(F.col("sales"))
        ).withColumnRenamed("sales", "new_sales")
        commit.replace(STORED_TOTALS, totals.filter(F.col("action") != "deleted"))
        commit.append(
            RESTATEMENTS, changes.withColumn("restatement", F.lit(restatement_id))
        )


def compute_transfer_deltas(sales: DataFrame, moved_customers: DataFrame) -> DataFrame:
    """Return the hourly deltas that transfer moved customers' sales from ``old_state`` to ``new_state``."""
    count, total = map(F.col, MEASURES)
    delta_columns = F.stack(
        F.lit(2), "old_state", -count, -total, "new_state", count, total
    ).alias("state", *MEASURES)
    hourly_deltas = state_totals(sales, moved_customers, "hour_number").select(
        "hour_number", delta_columns
    )
    return hourly_deltas.filter(F.col("state").isNotNull())


def _find_moved_customers(old_states: DataFrame, new_states: DataFrame) -> DataFrame:
    return (
        new_states.select("cust_id", F.col("state").alias("new_state"))
        .join(old_states.withColumnRenamed("state", "old_state"), "cust_id", "left")
        .filter(~F.col("new_state").eqNullSafe(F.col("old_state")))
    )


@job
def rollup_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the five-grain totals, then merge the next delivery without rereading historical sales.

    Historical sales are read only to initialise a new target. Deliveries are identified by content fingerprint, so
    each is merged once.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    with inputs.cached_states() as states:
        if store.live_writes(STORED_TOTALS):
            log.warning("skipped sales_text: %s has totals already", store.folder.path)
        else:
            merge_hourly_totals(store, hourly_totals(inputs.sales(), states), "base")
        merge_delivery(
            store,
            inputs.delivery(),
            states,
            fingerprint(inputs.table("sales_delta_text")),
        )
    return store.read(STORED_TOTALS).drop("sale_count")


@job
def rollup_restate_moves(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restate the stored totals using the customer updates and return every total that they change.

    Update batches are identified by content fingerprint, so each is applied once. The sales input must not change
    after the first run.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    sales = inputs.sales()
    restatement_id = fingerprint(inputs.table("customer_update_text"))
    history_id = f"history-of-{inputs.table('sales_text').count()}-lines"
    with inputs.cached_states() as states:
        if not is_merged(store, history_id):
            if store.live_writes(STORED_TOTALS):
                raise OtherSales(
                    f"the totals in {store.folder.path} were not made from the sales in {data_dir}"
                )
            merge_hourly_totals(store, hourly_totals(sales, states), history_id)
        restate_totals(store, sales, states, inputs.updates(), restatement_id)
    return (
        store.read(RESTATEMENTS)
        .filter(F.col("restatement") == restatement_id)
        .drop("restatement")
    )
