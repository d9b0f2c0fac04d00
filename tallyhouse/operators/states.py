"""Attribution of customers and their sales to states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, join_and_sum
from tallyhouse.operators.sizes import fits_broadcast
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

MEASURES = ("sale_count", "sales")


def customer_states(customers: DataFrame) -> DataFrame:
    """Return one ``state`` per ``cust_id``, taking the maximum so that the result is independent of row order."""
    return customers.groupBy("cust_id").agg(F.max("state").alias("state"))


def latest_update() -> Column:
    """Return an aggregate that selects the ``(changed_at, line_id, state)`` of a group's latest update."""
    return F.max(F.struct("changed_at", "line_id", "state"))


def get_latest_states(updates: DataFrame) -> DataFrame:
    """Return the latest ``state`` for each ``cust_id`` in ``updates``."""
    return updates.groupBy("cust_id").agg(latest_update()["state"].alias("state"))


def buyers(sales: DataFrame) -> DataFrame:
    """Return the distinct ``cust_id`` values in ``sales``."""
    return sales.select("cust_id").distinct()


def with_state(sales: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``state`` onto each sale. Sales of unknown customers are dropped, or get null with ``how="left"``."""
    return lookup(sales, states, ["cust_id"], how)


def get_orphan_sales(
    sales: DataFrame, states: DataFrame, scratch_dir: Folder | None = None
) -> DataFrame:
    """Return the sales that have no matching customer.

    If neither side can be broadcast, the unmatched ids are first materialized in ``scratch_dir``. They are usually
    few enough to broadcast, which avoids shuffling the sales.
    """
    known_ids = states.select("cust_id")
    if fits_broadcast(states) or fits_broadcast(sales):
        return lookup(sales, known_ids, ["cust_id"], "left_anti")
    orphan_ids = materialize(
        buyers(sales).join(known_ids, "cust_id", "left_anti"), scratch_dir
    )
    return lookup(sales, orphan_ids, ["cust_id"], "left_semi")


def state_totals(
    sales: DataFrame, states: DataFrame, *group_cols: Column | str, how: str = "inner"
) -> DataFrame:
    """Return ``sale_count`` and the exact ``sales`` total, grouped by ``state`` and the given sales columns.

    Sales of unknown customers are dropped, or summed under a null state with ``how="left"``.
    """
    facts = sales.select(
        "cust_id",
        *group_cols,
        F.lit(1).alias("sale_count"),
        F.col("amount").alias("sales")
    )
    return join_and_sum(facts, states, "cust_id", MEASURES, how)
