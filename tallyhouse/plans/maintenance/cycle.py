"""End-to-end incremental pipeline that applies successive deliveries to one store.

Each delivery contains sales and customer updates. Once it is applied, all of a customer's sales are attributed to
the state in their latest update, falling back to the customer master. Sales with neither are parked. The resulting
totals match a full recomputation.
"""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import utc_date
from tallyhouse.functions.lines import is_valid_customer_line, is_sale
from tallyhouse.functions.numbers import coalesce_zero, sales_aggregates, sum_columns
from tallyhouse.operators.parsing import parse_sales, parse_updates, with_sale_calendar
from tallyhouse.operators.redelivery import content_hash, in_batch_id_range
from tallyhouse.operators.rollup import post, roll_up_hours
from tallyhouse.operators.sizes import limit_task_size
from tallyhouse.operators.states import (
    MEASURES,
    buyers,
    state_totals,
    get_latest_states,
)
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.maintenance.kept_totals import (
    STORED_TOTALS,
    compute_transfer_deltas,
)
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.split import write_partitioned
from tallyhouse.sources.store import Commit, Store, Table

log = logging.getLogger(__name__)

CYCLE_SALES = Table(
    "cycle_sales", "line_id bigint, cust_id string, epoch bigint, amount int"
)
CYCLE_UPDATES = Table(
    "cycle_updates",
    "line_id bigint, cust_id string, changed_at timestamp, state string",
)
# Customers with sales. A null state means their sales are parked; old_state is the state before the latest delivery.
BUYERS = Table("buyers", "cust_id string, old_state string, state string")
BUYER_MONTHS = Table(
    "buyer_months",
    "cust_id string, year int, month int, sale_count bigint, sales bigint",
)
# Snapshot of the monthly metrics after each delivery. Deliveries are numbered by cycle, starting at 1.
CYCLE_FIGURES = Table(
    "cycle_figures",
    "cycle int, cycle_year int, state string, year int, month int, sale_count bigint, buyers bigint, sales bigint",
)
CYCLE_LOG = Table(
    "cycle_log",
    "cycle int, cycle_year int, malformed bigint, undated bigint, repeated bigint, parked bigint",
)


def apply_delivery(
    store: Store,
    cycle_year: int,
    sales_lines: DataFrame,
    update_lines: DataFrame,
    states: DataFrame,
) -> None:
    """Apply a delivery in a single commit, skipping it if one with the same content is already stored.

    Lines are deduplicated by ``line_id``, keeping the earliest received. Ties go to the lowest ``precedence``, if
    that column is present. ``states`` comes from the customer master and is used only for new buyers.
    """
    sales_stats, update_stats = _compute_line_stats(sales_lines, update_lines)
    label = f"cycle-{cycle_year}-{sales_stats.contents}-{update_stats.contents}"
    if store.skips(label):
        return
    cycle_columns = {
        "cycle": F.lit(store.read(CYCLE_LOG).count() + 1),
        "cycle_year": F.lit(cycle_year),
    }
    with limit_task_size(sales_lines), store.commit(label) as commit:
        new_sales = with_sale_calendar(
            _append_new(commit, CYCLE_SALES, sales_lines, parse_sales(sales_lines))
        )
        new_updates = _append_new(
            commit, CYCLE_UPDATES, update_lines, parse_updates(update_lines)
        )
        lookup = commit.replace(
            BUYERS, _extend_lookup(store, new_sales, new_updates, states)
        )
        commit.replace(STORED_TOTALS, _update_monthly_totals(store, new_sales, lookup))

        new_buyer_months = commit.append(
            BUYER_MONTHS,
            new_sales.groupBy("cust_id", "year", "month").agg(*sales_aggregates()),
        )
        monthly_metrics = _aggregate_state_months(
            store.read(BUYER_MONTHS).unionByName(new_buyer_months), lookup
        )
        commit.append(CYCLE_FIGURES, monthly_metrics.withColumns(cycle_columns))

        parked = new_buyer_months.join(
            lookup.filter(F.col("state").isNull()), "cust_id", "left_semi"
        )
        counts = {
            "malformed": F.lit(sales_stats.malformed + update_stats.malformed),
            "undated": F.lit(
                update_stats.lines - update_stats.malformed - update_stats.usable
            ),
            "repeated": F.lit(
                sales_stats.usable
                - new_sales.count()
                + update_stats.usable
                - new_updates.count()
            ),
        }
        log_entry = parked.agg(
            coalesce_zero(F.sum("sale_count")).alias("parked")
        ).withColumns(cycle_columns | counts)
        log_row = commit.append(CYCLE_LOG, log_entry).first()
    log.info("applied a delivery: %s", log_row.asDict())


def read_figures_by_year(store: Store) -> DataFrame:
    """Return the metrics snapshot taken after the last delivery of each ``cycle_year``."""
    latest_cycles = (
        store.read(CYCLE_LOG).groupBy("cycle_year").agg(F.max("cycle").alias("cycle"))
    )
    return (
        store.read(CYCLE_FIGURES)
        .join(latest_cycles, "cycle", "left_semi")
        .drop("cycle")
    )


def _compute_line_stats(sales_lines: DataFrame, update_lines: DataFrame) -> list[Row]:
    is_valid_sale = is_sale(F.col("line"))
    is_valid_customer = is_valid_customer_line(F.col("line"))
    checks = (
        (sales_lines, is_valid_sale, is_valid_sale),
        (
            update_lines,
            is_valid_customer,
            is_valid_customer & F.col("changed_at").isNotNull(),
        ),
    )
    return [
        lines.agg(
            content_hash(*sorted(set(lines.columns) - {"precedence"})).alias(
                "contents"
            ),
            F.count("*").alias("lines"),
            F.count_if(~is_well_formed).alias("malformed"),
            F.count_if(is_usable).alias("usable"),
        ).first()
        for lines, is_well_formed, is_usable in checks
    ]


def _append_new(
    commit: Commit, table: Table, lines: DataFrame, parsed: DataFrame
) -> DataFrame:
    order_columns = [
        name for name in ("received_at", "precedence") if name in parsed.columns
    ]
    first_record = F.min(
        F.struct(*order_columns, *(name for name in table.types if name != "line_id"))
    ).alias("first")
    deduplicated = (
        parsed.groupBy("line_id").agg(first_record).select("line_id", "first.*")
    )
    return commit.append(
        table,
        deduplicated.join(
            commit.store.read(table).filter(in_batch_id_range(lines)),
            "line_id",
            "left_anti",
        ),
    )


def _extend_lookup(
    store: Store, new_sales: DataFrame, new_updates: DataFrame, states: DataFrame
) -> DataFrame:
    existing_buyers = store.read(BUYERS).drop("old_state")
    new_buyers = (
        buyers(new_sales)
        .join(existing_buyers, "cust_id", "left_anti")
        .join(states, "cust_id", "left")
    )
    latest_states = get_latest_states(
        store.read(CYCLE_UPDATES).unionByName(new_updates)
    )
    all_buyers = (
        existing_buyers.unionByName(new_buyers)
        .withColumnRenamed("state", "old_state")
        .join(latest_states, "cust_id", "left")
    )
    return all_buyers.withColumn("state", F.coalesce("state", "old_state"))


def _update_monthly_totals(
    store: Store, new_sales: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Add the new sales and reattribute the earlier sales of customers whose state changed or became known."""
    new_totals = state_totals(
        new_sales, lookup.dropna(subset="state").drop("old_state"), "hour_number"
    )
    moved_customers = lookup.filter(
        "state IS DISTINCT FROM old_state"
    ).withColumnRenamed("state", "new_state")
    deltas = new_totals.unionByName(
        compute_transfer_deltas(
            with_sale_calendar(store.read(CYCLE_SALES)), moved_customers
        )
    )
    return post(store.read(STORED_TOTALS), roll_up_hours(deltas, MEASURES)).filter(
        F.col("action") != "deleted"
    )


def _aggregate_state_months(buyer_months: DataFrame, lookup: DataFrame) -> DataFrame:
    per_buyer = (
        buyer_months.join(lookup, "cust_id")
        .groupBy("cust_id", "state", "year", "month")
        .agg(*sum_columns(*MEASURES))
    )
    return per_buyer.groupBy("state", "year", "month").agg(
        F.count("*").alias("buyers"), *sum_columns(*MEASURES)
    )


@job
def reporting_cycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply each year's sales and customer updates as one delivery and return the monthly metrics after each."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    base = inputs.table("sales_text")
    delta = inputs.table("sales_delta_text")
    feeds = {
        "sales": base.withColumn("precedence", F.lit(0)).union(
            delta.withColumn("precedence", F.lit(1))
        ),
        "updates": inputs.table("customer_update_text"),
    }
    with scratch_folder(spark) as scratch_dir, inputs.cached_states() as states:
        years, partitioned_feeds = set(), []
        for name, lines in feeds.items():
            lines_with_year = lines.withColumn(
                "cycle_year", F.year(utc_date(F.col("received_at")))
            )
            write_partitioned(lines_with_year, "cycle_year", (scratch_dir / name).path)
            years |= {
                int(folder.removeprefix("cycle_year="))
                for folder in (scratch_dir / name).names()
            }
            partitioned_feeds.append(
                spark.read.schema(lines_with_year.schema).parquet(
                    (scratch_dir / name).path
                )
            )
        for year in sorted(years):
            delivery = (
                lines.filter(F.col("cycle_year") == year).drop("cycle_year")
                for lines in partitioned_feeds
            )
            apply_delivery(store, year, *delivery, states)
    return read_figures_by_year(store)
