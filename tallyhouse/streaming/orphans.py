"""Buffer sales from unknown customers until the customer record arrives on a second stream.

A stream-stream join would put all pending sales for an ID in one state partition, and a placeholder ID can account
for a large share of them. Instead, they are buffered in a table and matched with a skew-safe join in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.catalog import job
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.parsing import parse_customers, parse_sales
from tallyhouse.operators.parts import customer_partition, in_partitions_of
from tallyhouse.operators.redelivery import (
    ARRIVAL_PARTITION,
    ARRIVAL_SCHEMA,
    get_new_records,
    with_arrival_date,
)
from tallyhouse.operators.sizes import limit_task_size
from tallyhouse.operators.states import get_orphan_sales
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import cached, materialize, scratch_folder
from tallyhouse.sources.store import Commit, Store, Table
from tallyhouse.streaming.closing import Watermark
from tallyhouse.streaming.feeds import replay
from tallyhouse.streaming.sink import start_batch_sink, await_termination

HOLD_HOURS = 168

_SALE_COLUMNS = ("line_id", "cust_id", "amount", "received_at")

HELD_SALES = Table(
    "held",
    "line_id bigint, cust_id string, amount int, received_at timestamp, announced boolean",
)
SETTLED_SALES = Table(
    "settled",
    f"line_id bigint, cust_id string, amount int, state string, status string, {ARRIVAL_SCHEMA}",
    partition_by=ARRIVAL_PARTITION,
)
# The first update for each customer, partitioned by a hash of the customer ID.
ANNOUNCEMENTS = Table(
    "announcements",
    "cust_id string, announced_at timestamp, update_id bigint, state string, part int",
    partition_by=("part",),
)

# Arrival time of the latest update, in epoch microseconds.
_WATERMARK = Watermark("announcements_clock")


def start_resolution(
    store: Store,
    sales_feed: DataFrame,
    update_feed: DataFrame,
    states: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Finalize each sale whose customer is missing from ``states`` exactly once, as ``resolved`` or ``expired``.

    A sale resolves to the state in its customer's first update if that update is received at most :data:`HOLD_HOURS`
    after the sale. Updates must be delivered in arrival order. Only updates advance the watermark, so a lagging or
    idle update stream keeps sales pending longer but never expires them prematurely.
    """
    partition_expr = customer_partition(store, states)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        is_sale = F.col("amount").isNotNull()
        with cached(batch_df), scratch_folder(store.spark) as scratch_dir:
            updates = batch_df.filter(~is_sale).withColumnsRenamed(
                {"received_at": "announced_at", "line_id": "update_id"}
            )
            updates = updates.withColumn("part", partition_expr).select(
                *ANNOUNCEMENTS.types
            )
            (watermark,) = updates.agg(
                F.greatest(
                    F.unix_micros(F.max("announced_at")), F.lit(_WATERMARK.read(store))
                )
            ).first()
            _WATERMARK.set(commit, watermark)

            orphan_sales = get_orphan_sales(
                batch_df.filter(is_sale).select(*_SALE_COLUMNS), states, scratch_dir
            )
            candidates = with_arrival_date(
                store.read(HELD_SALES).unionByName(
                    orphan_sales, allowMissingColumns=True
                )
            )
            with cached(candidates):
                # A pending sale that matched no earlier update can only match an update in this batch.
                lookup_partitions = candidates.filter("announced IS NOT FALSE").select(
                    partition_expr.alias("part")
                )
                prior_updates = store.read(ANNOUNCEMENTS).filter(
                    in_partitions_of(lookup_partitions.union(updates.select("part")))
                )
                first_updates = materialize(
                    _get_first_announcements(prior_updates.unionByName(updates)),
                    scratch_dir,
                )
                commit.replace_partitions(
                    ANNOUNCEMENTS, first_updates.filter(in_partitions_of(updates))
                )
                _settle_held_sales(
                    commit,
                    get_new_records(candidates, store.read(SETTLED_SALES)),
                    first_updates,
                    complete_before=watermark,
                )

    sales = parse_sales(sales_feed).select(*_SALE_COLUMNS)
    updates = parse_customers(update_feed).select(
        "line_id", "cust_id", "state", "received_at"
    )
    return start_batch_sink(
        sales.unionByName(updates, allowMissingColumns=True),
        store,
        "resolution",
        process_batch,
        interval,
    )


def end_resolution(store: Store) -> None:
    """Finalize all pending sales after both streams have ended."""
    pending_sales = store.read(HELD_SALES)
    if not pending_sales.isEmpty():
        with store.commit("end") as commit:
            _settle_held_sales(
                commit,
                with_arrival_date(pending_sales),
                store.read(ANNOUNCEMENTS),
                complete_before=None,
            )


def _get_first_announcements(updates: DataFrame) -> DataFrame:
    first_update = F.min(F.struct("announced_at", "update_id", "state")).alias("first")
    return (
        updates.groupBy("cust_id", "part")
        .agg(first_update)
        .select("cust_id", "part", "first.*")
    )


def _settle_held_sales(
    commit: Commit,
    pending_sales: DataFrame,
    updates: DataFrame,
    complete_before: int | None,
) -> None:
    """Finalize sales whose status cannot be changed by updates received at or after ``complete_before``.

    ``complete_before`` is in epoch microseconds. If it is None, all pending sales are finalized.
    """
    deadline = F.col("received_at") + F.make_interval(hours=F.lit(HOLD_HOURS))
    is_within_deadline = F.col("announced_at") <= deadline
    decided_at = F.unix_micros(F.least("announced_at", deadline))
    resolution_cols = {
        "is_final": (
            F.lit(True) if complete_before is None else decided_at < complete_before
        ),
        "announced": F.col("announced_at").isNotNull(),
        "status": F.when(is_within_deadline, "resolved").otherwise("expired"),
        "state": F.when(is_within_deadline, F.col("state")),
    }
    with cached(
        lookup(
            pending_sales, _get_first_announcements(updates), ["cust_id"], "left"
        ).withColumns(resolution_cols)
    ) as classified_sales:
        commit.append(SETTLED_SALES, classified_sales.filter("is_final"))
        commit.replace(HELD_SALES, classified_sales.filter("NOT is_final"))


@job
def stream_orphan_resolution(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Buffer streaming sales from unknown customers for up to a week, until the customer arrives on a second stream."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    with limit_task_size(inputs.table("sales_text")), inputs.cached_states() as states:
        for feeds in replay(
            store, inputs, "sales_text", "customer_update_text", count=deliveries
        ):
            await_termination(start_resolution(store, *feeds, states))
        end_resolution(store)
    return store.read(SETTLED_SALES).select(
        "line_id", "cust_id", "amount", "state", "status"
    )
