"""Parking and replay of orphan sales, which arrive before their customer record."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sales_aggregates
from tallyhouse.operators.parsing import with_sale_calendar
from tallyhouse.operators.redelivery import in_batch_id_range
from tallyhouse.operators.states import get_orphan_sales, get_latest_states, with_state
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import cached, materialize, scratch_folder
from tallyhouse.sources.store import Store, Table

log = logging.getLogger(__name__)

PARKED_SALES = Table(
    "parked_sales", "line_id bigint, cust_id string, epoch bigint, amount int"
)
BOOKED_SALES = Table("booked_sales", f"{PARKED_SALES.schema}, state string")


def park_orphans(store: Store, sales: DataFrame, states: DataFrame) -> None:
    """Park the sales of unknown customers for later replay, skipping rows that are already parked or booked.

    This is idempotent: ``sales`` may be a new delivery, the full history including it, or a rerun of either.
    """
    with scratch_folder(store.spark) as scratch_dir:
        new_orphans = get_orphan_sales(
            sales.select(*PARKED_SALES.types), states, scratch_dir
        )
        if store.live_writes(PARKED_SALES):
            candidates = materialize(new_orphans, scratch_dir)
            stored_sales = store.read(PARKED_SALES).unionByName(
                store.read(BOOKED_SALES).drop("state")
            )
            new_orphans = materialize(
                candidates.exceptAll(
                    stored_sales.filter(in_batch_id_range(candidates)).select(
                        *candidates.columns
                    )
                ),
                scratch_dir,
            )
            if new_orphans.isEmpty():
                log.warning(
                    "nothing to park: these sales are in %s already", store.folder.path
                )
                return
        with store.commit("park") as commit:
            commit.append(PARKED_SALES, new_orphans)


def replay_parked(store: Store, updates: DataFrame) -> None:
    """Book each parked sale to the state in its customer's latest update, if there is one.

    Rows move from the parked table to the booked table in one atomic commit, so none are duplicated or lost.
    """
    parked_with_state = with_state(
        store.read(PARKED_SALES), get_latest_states(updates), "left"
    )
    with cached(parked_with_state):
        matched_sales = parked_with_state.filter(F.col("state").isNotNull())
        if not matched_sales.isEmpty():
            with store.commit("replay") as commit:
                commit.append(BOOKED_SALES, matched_sales)
                commit.replace(
                    PARKED_SALES, parked_with_state.filter(F.col("state").isNull())
                )


@job
def orphan_sales_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Park orphan sales, replay those whose customer record has since arrived, and aggregate both by month."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    park_orphans(store, inputs.sales(), inputs.states())
    replay_parked(store, inputs.updates())
    sales = store.read(BOOKED_SALES).unionByName(
        store.read(PARKED_SALES), allowMissingColumns=True
    )
    return (
        with_sale_calendar(sales)
        .groupBy("state", "year", "month")
        .agg(*sales_aggregates())
    )
