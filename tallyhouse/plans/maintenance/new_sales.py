"""Incremental updates to the stored sales and daily totals from a new delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import in_months
from tallyhouse.operators.parsing import with_sale_calendar
from tallyhouse.operators.redelivery import fingerprint, in_batch_id_range
from tallyhouse.operators.rollup import collect_distinct_months
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.loads.ingest import SALES
from tallyhouse.sources.store import Store, Table

STORED_SALES = Table(
    "distinct_sales",
    "line_id bigint, cust_id string, epoch bigint, amount int, origin string",
)
DAILY_TOTALS = Table(
    "daily_totals",
    "state string, sale_date date, sale_count bigint, sales bigint, rebuilt boolean, year int, month int",
    partition_by=("year", "month"),
)


def append_new_sales(store: Store, sales: DataFrame, origin: str) -> None:
    """Deduplicate sales by ``line_id`` and append those not yet stored, tagged with their ``origin``.

    Existing rows are never modified. The anti-join considers only stored IDs within the delivery's ID range.
    """
    new_sales = sales.select("line_id", "cust_id", "epoch", "amount").dropDuplicates(
        ["line_id"]
    )
    with store.commit(f"append-{origin}") as commit:
        if store.live_writes(STORED_SALES):
            stored_in_range = store.read(STORED_SALES).filter(in_batch_id_range(sales))
            new_sales = new_sales.join(
                stored_in_range.select("line_id"), "line_id", "left_anti"
            )
        commit.append(STORED_SALES, new_sales.withColumn("origin", F.lit(origin)))


def store_daily_totals(store: Store, sales: DataFrame, states: DataFrame) -> None:
    """Overwrite the typed sales and their daily totals, both partitioned by month."""
    with store.commit("history") as commit:
        typed_sales = with_sale_calendar(commit.replace(SALES, sales))
        commit.replace(
            DAILY_TOTALS, _compute_daily_totals(typed_sales, states, rebuilt=False)
        )


def backfill_months(
    store: Store, new_sales: DataFrame, states: DataFrame, delivery_id: str
) -> None:
    """Append a delivery's sales and rebuild the month partitions that have new sales from known customers.

    Stored sales for other months are not read. Idempotent per ``delivery_id``.
    """
    label = f"backfill-{delivery_id}"
    if store.skips(label):
        return
    with store.commit(label) as commit:
        appended_sales = commit.append(SALES, new_sales)
        months = collect_distinct_months(
            state_totals(appended_sales, states, "year", "month")
        )
        affected_sales = with_sale_calendar(
            store.read(SALES).unionByName(appended_sales).filter(in_months(months))
        )
        commit.replace_partitions(
            DAILY_TOTALS, _compute_daily_totals(affected_sales, states, rebuilt=True)
        )


def _compute_daily_totals(
    sales: DataFrame, states: DataFrame, rebuilt: bool
) -> DataFrame:
    extra_columns = {
        "rebuilt": F.lit(rebuilt),
        "year": F.year("sale_date"),
        "month": F.month("sale_date"),
    }
    return state_totals(sales, states, "sale_date").withColumns(extra_columns)


@job
def sales_append_once(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the sales, then append the next delivery, deduplicating redelivered lines."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    append_new_sales(store, inputs.sales(), "base")
    append_new_sales(store, inputs.delivery(), "delta")
    return store.read(STORED_SALES)


@job
def month_partition_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily totals, then rebuild only the months affected by the next delivery's new and late-arriving sales."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    with inputs.cached_states() as states:
        if not store.skips("history"):
            store_daily_totals(store, inputs.sales(), states)
        backfill_months(
            store,
            inputs.delivery(),
            states,
            fingerprint(inputs.table("sales_delta_text")),
        )
    return store.read(DAILY_TOTALS).drop(*DAILY_TOTALS.partition_by)
