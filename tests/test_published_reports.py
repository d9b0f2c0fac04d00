"""Tests for published report files: per-state reports, monthly reports, the CSV sheet and the totals table."""

import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DAY, HOUR
from tallyhouse.functions.report_lines import HEADER
from tallyhouse.operators.rollup import PERIOD_COLUMNS, hourly_totals
from tallyhouse.plans.audits.figures import OutOfBalance, report_reconciliation
from tallyhouse.plans.reports import release
from tallyhouse.plans.reports.input_checks import ChecksFailed
from tallyhouse.plans.reports.month_sheet import write_month_sheet
from tallyhouse.plans.reports.monthly_reports import MANIFEST, publish_monthly_reports
from tallyhouse.plans.reports.state_reports import write_state_reports
from tallyhouse.plans.reports.totals import publish_totals
from tests.comparison import collect_rows, snapshot_mtimes, read_output_lines
from tests.datasets import (
    NEW_YEAR_2024,
    make_sales_df,
    make_states_df,
    write_tables,
    write_text,
)

EDGE_CASE_STATES = {
    "a": "CA",
    "b": "ca",
    "c": "C ",
    "d": " C",
    "e": "..",
    "f": "a/",
    "g": '",',
}


@pytest.fixture
def awkward_inputs(spark):
    sales = [
        (NEW_YEAR_2024 + hour * HOUR, cust_id, hour)
        for cust_id in EDGE_CASE_STATES
        for hour in (12, 5)
    ]
    return make_sales_df(spark, *sales), make_states_df(spark, **EDGE_CASE_STATES)


def test_state_reports_have_separate_directories_and_chronological_rows(
    tmp_path, awkward_inputs, many_tasks
):
    write_state_reports(hourly_totals(*awkward_inputs), str(tmp_path / "out"))
    report_dirs = list((tmp_path / "out").glob("report=*"))
    assert len(
        {report_dir.name.lower().strip(" .") for report_dir in report_dirs}
    ) == len(EDGE_CASE_STATES)
    assert read_output_lines(tmp_path / "out" / "report=CA") == [
        HEADER,
        "CA#####17",
        "CA#2024####17",
        "CA#2024#1###17",
        "CA#2024#1#1##17",
        "CA#2024#1#1#5#5",
        "CA#2024#1#1#12#12",
    ]


def test_state_values_round_trip_through_standard_csv_reader(tmp_path, awkward_inputs):
    write_month_sheet(*awkward_inputs, str(tmp_path / "out"))
    files = (tmp_path / "out").glob("*.csv")
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    assert sorted(row["state"] for row in rows) == sorted(EDGE_CASE_STATES.values())
    assert {(row["m01"], row["m02"], row["sales"]) for row in rows} == {
        ("17", "", "17")
    }


def test_restart_skips_committed_months_and_rewrites_partial_output(
    spark, store, stopped
):
    sales_df = make_sales_df(
        spark, *((NEW_YEAR_2024 + days * DAY, "a", days) for days in (1, 31, 60))
    )
    hourly_df = hourly_totals(sales_df, make_states_df(spark, a="CA"))
    reports_dir = Path(store.folder.path) / "reports"
    with stopped(2):
        publish_monthly_reports(store, hourly_df, months_per_commit=1)
    assert collect_rows(store.read(MANIFEST)) == Counter([(2024, 1, 1, 4, 1, 1)])
    january_mtimes = snapshot_mtimes(reports_dir / "report=2024-01")
    next((reports_dir / "report=2024-02").glob("part-*")).write_text(HEADER[:9])

    publish_monthly_reports(store, hourly_df)
    assert snapshot_mtimes(reports_dir / "report=2024-01") == january_mtimes
    assert read_output_lines(reports_dir / "report=2024-02") == [
        HEADER,
        "CA#2024#2###31",
        "CA#2024#2#1##31",
        "CA#2024#2#1#0#31",
    ]
    assert sorted(store.read(MANIFEST).select("month", "sales").collect()) == [
        (1, 1),
        (2, 31),
        (3, 60),
    ]

    store_mtimes = snapshot_mtimes(store.folder.path)
    publish_monthly_reports(store, hourly_df)
    assert snapshot_mtimes(store.folder.path) == store_mtimes


def test_totals_are_overwritten_on_rerun_and_partition_pruned_by_grain(spark, store):
    for amount in (5, 8):
        publish_totals(
            store.folder,
            hourly_totals(
                make_sales_df(spark, (0, "a", amount)), make_states_df(spark, a="CA")
            ),
        )
    totals_dir = Path(store.folder.path) / "totals"
    assert pq.read_table(totals_dir)["sales"].to_pylist() == [8] * 5
    for file in totals_dir.glob("grain=hour/*.parquet"):
        file.write_text("made-up damage that a reader of the years must never see")
    yearly_df = (
        spark.read.parquet(str(totals_dir))
        .filter("grain = 'year'")
        .select(*PERIOD_COLUMNS, "sales")
    )
    assert yearly_df.collect() == [("year", "CA", 1970, None, None, None, 8)]


def test_reconciliation_fails_on_altered_published_total(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        sales_text=[(1, "f", 0, "0#a#5")],
        customer_text=[(1, "a#Ann#CA")],
    )
    assert (
        report_reconciliation(spark, input_dir, store.folder.path)
        .first()
        .reported_sales
        == 5
    )
    (file,) = Path(store.folder.path).glob("totals/grain=day/*.parquet")
    pq.write_table(pq.ParquetFile(file).read(), file.with_name("made-up-copy.parquet"))
    with pytest.raises(OutOfBalance, match="'day': 10"):
        report_reconciliation(spark, input_dir, store.folder.path)


def write_one_too_many(hours, folder):
    write_state_reports(hours.withColumn("sales", F.col("sales") + 1), folder)


def test_release_is_replaced_only_after_validation_passes(spark, tmp_path, monkeypatch):
    customers_path, sales_path = write_text(
        tmp_path / "customers", ["a#Ann#CA"]
    ), write_text(tmp_path / "sales", ["0#a#5"])
    release_dir = tmp_path / "out" / "release"
    release.publish_release(
        spark, customers_path, sales_path, str(release_dir.parent), strict=True
    )
    initial_mtimes = snapshot_mtimes(release_dir)

    write_text(
        tmp_path / "sales", ["0#a#2", "0#stranger#9", "made-up damage"], "more.txt"
    )
    with pytest.raises(ChecksFailed):
        release.publish_release(
            spark, customers_path, sales_path, str(release_dir.parent), strict=True
        )
    with monkeypatch.context() as patch, pytest.raises(
        OutOfBalance, match=r"\{'state_report': 17\}"
    ):
        patch.setattr(release, "write_state_reports", write_one_too_many)
        release.publish_release(
            spark, customers_path, sales_path, str(release_dir.parent)
        )
    assert snapshot_mtimes(release_dir) == initial_mtimes

    release.publish_release(spark, customers_path, sales_path, str(release_dir.parent))
    assert pq.read_table(release_dir / "totals")["sales"].to_pylist() == [7] * 5
    assert sorted(pq.read_table(release_dir / "dropped")["line"].to_pylist()) == [
        "0#stranger#9",
        "made-up damage",
    ]
