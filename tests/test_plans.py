"""Tests for the physical plan properties that determine cost on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.catalog import get_all_jobs
from tallyhouse.plans.customers.rankings import top_customers_by_state
from tallyhouse.plans.reports.totals import sales_rollup
from tallyhouse.session import configured

SINGLE_PASS_JOBS = [
    "customer_cohort_retention",
    "customer_year_sales",
    "daily_running_totals",
    "daily_sales_outliers",
    "duplicate_customer_audit",
    "monthly_growth",
    "orphan_sales_audit",
    "overflow_audit",
    "peak_hours",
    "region_rollup_shares",
    "rolling_active_customers",
    "rollup_statistics",
    "sales_gaps",
    "sales_rollup",
    "sales_rollup_by_week",
    "sales_rollup_cascade",
    "sales_rollup_in_zone",
    "top_customers_by_state",
    "weekday_hour_cube",
    "yearly_sales_bridge",
]
SCANS_WITH_A_LARGE_MASTER = {
    "amount_percentiles": 1,
    "approx_amount_percentiles": 1,
    "enriched_sales_table": 1,
    # One scan for the refunds, and one for the sales they might reverse.
    "refund_matching": 2,
    "rollup_state_at_sale_time": 1,
    "sales_rollup": 1,
    "sales_rollup_local_time": 1,
    "sampled_sales_preview": 1,
}


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that runs a query and returns its final plan after adaptive query execution (AQE)."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_each_input_is_scanned_once_and_pruned_to_line_column(
    spark, small_dir, without_broadcasts, final_plan, name
):
    result_df = get_all_jobs()[name](spark, small_dir)
    plan = final_plan(result_df)
    text_tables = [
        file for file in result_df.inputFiles() if file.endswith("_text.parquet")
    ]
    assert plan.count("ReadSchema: struct<line:string>") == len(text_tables)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_small_customer_master_is_broadcast(spark, small_dir, final_plan):
    plan = final_plan(sales_rollup(spark, small_dir))
    assert "BroadcastHashJoin" in plan and not re.search(
        r"hashpartitioning\(cust_id#\d+, (salt|hour_number)", plan
    )


def test_join_with_large_customer_master_shuffles_sales_once(
    spark, small_dir, without_broadcasts, final_plan
):
    plan = final_plan(sales_rollup(spark, small_dir))
    sales_subplan = re.search(
        r"Expand.*partial_sum.*SortMergeJoin(.*?)FileScan", plan, re.DOTALL
    )[1]
    assert "Broadcast" not in plan
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)", sales_subplan) == [
        ("cust_id", "salt")
    ]


@pytest.mark.parametrize(("name", "scans"), SCANS_WITH_A_LARGE_MASTER.items())
def test_hot_key_detection_adds_no_full_scan(
    spark, small_dir, without_broadcasts, monkeypatch, name, scans
):
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(self, *args):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args)

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        with_plan_capture(dataframe_cls.collect, lambda df: df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        get_all_jobs()[name](spark, small_dir).collect()
    sales_scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "sales_text" in line
    ]
    assert sum("file_path" not in line for line in sales_scans) == scans


def test_top_customers_applies_partial_limit_before_shuffle(
    spark, small_dir, final_plan
):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        final_plan(top_customers_by_state(spark, small_dir)),
    )
