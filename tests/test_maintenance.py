"""Stored tables under repeated, interrupted and out-of-order updates. All customer records are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DAY, HOUR
from tallyhouse.operators.parsing import parse_updates
from tallyhouse.operators.rollup import five_grain_totals
from tallyhouse.plans.audits.figures import (
    OutOfBalance,
    verify_row_count,
    verify_totals,
)
from tallyhouse.plans.maintenance.customer_lookup import (
    LOOKUP,
    UPDATE_LOG,
    apply_updates,
    initialize_lookup,
)
from tallyhouse.plans.maintenance.kept_totals import (
    STORED_TOTALS,
    RESTATEMENTS,
    merge_delivery,
    restate_totals,
)
from tallyhouse.plans.maintenance.new_sales import (
    DAILY_TOTALS,
    STORED_SALES,
    append_new_sales,
    backfill_months,
    month_partition_backfill,
    store_daily_totals,
)
from tallyhouse.plans.maintenance.parked_sales import (
    BOOKED_SALES,
    PARKED_SALES,
    park_orphans,
    replay_parked,
)
from tallyhouse.sources.tables import SCHEMAS
from tests.comparison import collect_rows
from tests.datasets import frame, make_sales_df, make_states_df, write_tables


@pytest.fixture
def states(spark):
    return make_states_df(spark, a="CA", b="NY")


def make_update_lines_df(spark, *updates):
    """Build a DataFrame of raw customer updates from ``(line_id, changed_at, line)`` tuples."""
    return frame(
        spark,
        SCHEMAS["customer_update_text"],
        [(line_id, changed_at, 0, line) for line_id, changed_at, line in updates],
    )


def test_append_never_duplicates_or_overwrites_stored_sales(spark, store):
    append_new_sales(store, make_sales_df(spark, (0, "a", 1)), "base")
    batch_df = make_sales_df(spark, (0, "a", 99), (0, "a", 1))
    for _ in range(2):
        append_new_sales(store, batch_df.union(batch_df), "delta")
    assert sorted(store.read(STORED_SALES).collect()) == [
        (0, "a", 0, 1, "base"),
        (1, "a", 0, 1, "delta"),
    ]


def test_merge_is_atomic_and_idempotent(spark, store, states, stopped):
    merge_delivery(
        store, make_sales_df(spark, (0, "a", 1), (0, "b", 2)), states, "base"
    )
    initial_totals = collect_rows(store.read(STORED_TOTALS))
    batch_df = make_sales_df(spark, (1, "a", 5), (2, "a", -5), (HOUR, "a", 10))
    with stopped():
        merge_delivery(store, batch_df, states, "january")
    assert collect_rows(store.read(STORED_TOTALS)) == initial_totals

    for _ in range(2):
        merge_delivery(store, batch_df, states, "january")
    hourly_df = (
        store.read(STORED_TOTALS)
        .filter("grain = 'hour'")
        .select("state", "hour", "old_sales", "sales", "action")
    )
    expected = [
        ("CA", 0, 1, 1, "updated"),
        ("CA", 1, None, 10, "inserted"),
        ("NY", 0, 2, 2, "kept"),
    ]
    assert collect_rows(hourly_df) == Counter(expected)


def test_backfill_rewrites_only_months_with_new_sales_from_known_customers(
    spark, store, states
):
    existing_sales_df = make_sales_df(
        spark, (0, "a", 1), (31 * DAY, "a", 2), (32 * DAY, "b", 4)
    )
    new_sales_df = make_sales_df(spark, (31 * DAY, "a", 8), (0, "stranger", 16))
    store_daily_totals(store, existing_sales_df, states)
    original_files = set(store.read(DAILY_TOTALS).inputFiles())
    for _ in range(2):
        backfill_months(store, new_sales_df, states, "february")
        totals_df = store.read(DAILY_TOTALS)
        assert sorted(totals_df.select("sales", "rebuilt").collect()) == [
            (1, False),
            (4, True),
            (10, True),
        ]
        assert (
            set(totals_df.inputFiles()) & original_files
            == {file for file in original_files if "month=1/" in file}
            != set()
        )


def test_backfill_reads_only_affected_month_partitions(spark, store, tmp_path):
    customers, february_line = [(1, "a#Ann#CA")], f"{31 * DAY}#a#2"
    base_dir = write_tables(
        tmp_path / "1",
        customer_text=customers,
        sales_text=[(1, "f", 0, "0#a#1"), (2, "f", 0, february_line)],
    )
    month_partition_backfill(spark, base_dir, store.folder.path)
    (january_file,) = Path(store.folder.path).glob(
        "sales/*/year=1970/month=1/*.parquet"
    )
    january_file.write_text("made-up damage that the backfill must never see")
    delta_dir = write_tables(
        tmp_path / "2",
        customer_text=customers,
        sales_delta_text=[(3, "g", 0, f"{31 * DAY}#a#8")],
    )
    backfilled_df = month_partition_backfill(spark, delta_dir, store.folder.path)
    assert sorted(backfilled_df.select("sales", "rebuilt").collect()) == [
        (1, False),
        (10, True),
    ]


def test_lookup_ignores_duplicate_and_stale_updates_and_quarantines_invalid_ones(
    spark, store, states
):
    initialize_lookup(store, states)
    first_batch_df = make_update_lines_df(
        spark, (1, 20, "a#Ann#Elm St TX"), (2, None, "b#Bo#Oak St TX"), (3, 20, "b#Bo")
    )
    second_batch_df = make_update_lines_df(
        spark, (4, 10, "a#Ann#Elm St AZ"), (5, 10, "c#Cy#Ash St OR")
    )
    for batch_df in (
        first_batch_df,
        second_batch_df,
        first_batch_df.union(second_batch_df),
    ):
        apply_updates(store, batch_df)
    lookup_df = store.read(LOOKUP).select(
        "cust_id", "master_state", "state", "update_count"
    )
    assert sorted(lookup_df.collect()) == [
        ("a", "CA", "TX", 2),
        ("b", "NY", "NY", 0),
        ("c", None, "OR", 1),
    ]
    log_rows = sorted(store.read(UPDATE_LOG).select("line_id", "set_aside").collect())
    assert log_rows == [
        (1, None),
        (2, "undated"),
        (3, "too_few_fields"),
        (4, None),
        (5, None),
    ]


def test_totals_restated_between_batches_match_full_recompute(spark, store, states):
    sales_df = make_sales_df(
        spark, (0, "a", 5), (1, "a", -5), (0, "b", 2), (DAY, "c", 7)
    )
    later_sales_df = make_sales_df(spark, (0, "a", 9))
    updates_df = parse_updates(
        make_update_lines_df(spark, (1, 0, "a#Ann#Elm St NY"), (2, 0, "c#Cy#Ash St OR"))
    )
    new_states_df = make_states_df(spark, a="NY", b="NY", c="OR")
    merge_delivery(store, sales_df, states, "january")
    for _ in range(2):
        restate_totals(store, sales_df, states, updates_df, "january")
    merge_delivery(store, later_sales_df, new_states_df, "february")
    expected_df = five_grain_totals(
        sales_df.union(later_sales_df), new_states_df, ["sale_count", "sales"]
    )
    assert collect_rows(
        store.read(STORED_TOTALS).select(*expected_df.columns)
    ) == collect_rows(expected_df)
    changes = collect_rows(
        store.read(RESTATEMENTS).select("state", "old_sales", "new_sales")
    )
    assert changes == {("CA", 0, None): 5, ("OR", None, 7): 5}


def test_orphan_sale_is_booked_exactly_once_when_customer_arrives(
    spark, store, states, stopped
):
    sales_df = make_sales_df(spark, (0, "a", 1), (0, "c", 2), (0, "d", 4))
    updates_df = parse_updates(make_update_lines_df(spark, (1, 0, "c#Cy#Ash St OR")))
    park_orphans(store, sales_df, states)
    with stopped():
        replay_parked(store, updates_df)
    for _ in range(2):
        park_orphans(store, sales_df, states)
        replay_parked(store, updates_df)
    assert store.read(BOOKED_SALES).collect() == [(1, "c", 0, 2, "OR")]
    assert store.read(PARKED_SALES).collect() == [(2, "d", 0, 4)]


def test_reconciliation_reports_mismatched_grain(spark, states):
    totals_df = five_grain_totals(
        make_sales_df(spark, (0, "a", 1), (DAY, "b", 2)), states
    )
    control_totals_df = frame(spark, "reported_sales bigint", [(1,), (2,)])
    verify_totals(totals_df, control_totals_df)
    with pytest.raises(OutOfBalance, match=r"are 3, .*: \{'day': 1\}"):
        verify_totals(
            totals_df.filter((F.col("grain") != "day") | (F.col("state") == "CA")),
            control_totals_df,
        )


def test_reconciliation_detects_join_fanout(spark):
    with pytest.raises(OutOfBalance, match="2 rows were delivered, but 3"):
        verify_row_count(spark.range(2), frame(spark, "row_count bigint", [(1,), (2,)]))
