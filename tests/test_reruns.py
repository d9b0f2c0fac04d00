"""Rerun registered jobs against the same target: after an interruption, with identical input, and with new input.

All records are synthetic.
"""

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.functions.calendar import DAY
from tallyhouse.plans.maintenance.cycle import BUYERS, CYCLE_LOG
from tallyhouse.plans.maintenance.kept_totals import STORED_TOTALS, OtherSales
from tests.comparison import collect_rows, snapshot_mtimes
from tests.datasets import SECOND, write_tables

JOBS = get_all_jobs()
CUSTOMER_MASTER = [(1, "a#Ann#CA"), (2, "idle#Ida#NY")]
SALES = [
    (1, "f", 0, "0#a#10"),
    (2, "f", 0, "0#stranger#3"),
    (2, "f", 0, "0#stranger#3"),
]
NEXT_YEAR = 400 * DAY * SECOND


@pytest.fixture
def run(spark, store, tmp_path_factory):
    """Run a job against a fixed target, with the customer, sales and any extra tables in a new directory per call."""

    def run_job(job_name, **tables):
        input_dir = write_tables(
            tmp_path_factory.mktemp("in"),
            **{"customer_text": CUSTOMER_MASTER, "sales_text": SALES, **tables}
        )
        return JOBS[job_name](spark, input_dir, store.folder.path)

    return run_job


@pytest.fixture
def run_twice(run, store):
    """Call ``run`` twice and assert that the second run returns the same rows and modifies no files."""

    def assert_idempotent(job_name, **tables):
        initial_rows = collect_rows(run(job_name, **tables))
        initial_mtimes = snapshot_mtimes(store.folder.path)
        assert (
            collect_rows(run(job_name, **tables)),
            snapshot_mtimes(store.folder.path),
        ) == (initial_rows, initial_mtimes)

    return assert_idempotent


@pytest.mark.parametrize(
    "name", ["rollup_incremental_merge", "month_partition_backfill"]
)
def test_each_batch_is_applied_exactly_once(run, run_twice, name):
    run_twice(name, sales_delta_text=[(3, "g", 0, "0#a#1")])
    assert {
        row.sales
        for row in run(name, sales_delta_text=[(4, "h", 0, "0#a#100")]).collect()
    } == {111}


def test_totals_are_restated_on_each_customer_state_change(run, run_twice, store):
    ny_update, stale_update, tx_update = (
        (1, 10, 0, "a#Ann#NY"),
        (2, 5, 0, "a#Ann#AZ"),
        (3, 20, 0, "a#Ann#TX"),
    )
    run_twice("rollup_restate_moves", customer_update_text=[ny_update])
    assert run("rollup_restate_moves", customer_update_text=[stale_update]).isEmpty()
    changes_df = run(
        "rollup_restate_moves", customer_update_text=[ny_update, tx_update]
    )
    assert collect_rows(changes_df.select("state", "old_sales", "new_sales")) == {
        ("NY", 10, None): 5,
        ("TX", None, 10): 5,
    }
    assert collect_rows(
        store.read(STORED_TOTALS).select("state", "sale_count", "sales")
    ) == {("TX", 1, 10): 5}
    with pytest.raises(OtherSales):
        run("rollup_restate_moves", sales_text=SALES[:1])


def test_orphan_sales_accumulate_across_runs(run, run_twice):
    run_twice(
        "orphan_sales_replay", customer_update_text=[(1, 0, 0, "stranger#Sam#OR")]
    )
    result_df = run(
        "orphan_sales_replay", sales_text=[*SALES, (3, "g", 0, "0#other#100")]
    )
    assert collect_rows(result_df.select("state", "sale_count", "sales")) == {
        ("OR", 2, 6): 1,
        (None, 1, 100): 1,
    }


def test_reporting_cycle_replays_orphan_sales_and_applies_state_changes(
    run, run_twice, store, stopped
):
    with stopped():
        run("reporting_cycle")
    run_twice("reporting_cycle")
    delta = [
        (1, "g", NEXT_YEAR, "0#a#999"),
        (3, "g", NEXT_YEAR, "0#a#100"),
        (4, "g", NEXT_YEAR, "junk"),
    ]
    updates = [
        (1, 0, NEXT_YEAR, "stranger#Sam#TX"),
        (2, 0, NEXT_YEAR, "a#Ann#TX"),
        (3, None, NEXT_YEAR, "a#Ann#AZ"),
    ]
    metrics_df = run(
        "reporting_cycle", sales_delta_text=delta, customer_update_text=updates
    ).drop("year", "month")
    assert set(collect_rows(metrics_df)) == {
        (1970, "CA", 1, 1, 10),
        (1970, None, 1, 1, 3),
        (1971, "TX", 3, 2, 113),
    }
    assert collect_rows(store.read(STORED_TOTALS).select("state", "sales")) == {
        ("TX", 113): 5
    }
    assert {row.cust_id for row in store.read(BUYERS).collect()} == {"a", "stranger"}
    assert sorted(store.read(CYCLE_LOG).collect()) == [
        (1, 1970, 0, 0, 1, 1),
        (2, 1971, 1, 1, 1, 0),
    ]
