"""Resumable publishing of one text report per calendar month."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import in_months
from tallyhouse.functions.numbers import sum_where
from tallyhouse.functions.report_lines import (
    CORRECTED_LAYOUT,
    HEADER,
    line_sort_key,
    format_total_line,
)
from tallyhouse.operators.rollup import (
    hourly_totals,
    collect_distinct_months,
    roll_up_hours,
    with_calendar,
)
from tallyhouse.operators.states import MEASURES
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.text import write_sorted_lines

MANIFEST = Table(
    "manifest",
    "year int, month int, states bigint, line_count bigint, sale_count bigint, sales bigint",
)


def publish_monthly_reports(
    store: Store, hourly_sales: DataFrame, months_per_commit: int = 24
) -> None:
    """Write ``<store>/reports/report=YYYY-MM`` for every month with sales that is not yet in the manifest.

    A month is added to the manifest only once its folder is complete. Uncommitted folders from an interrupted run
    are moved to ``<store>/unfinished`` and their reports are rewritten.
    """
    published_months = collect_distinct_months(store.read(MANIFEST))
    _quarantine_unlisted_reports(store, published_months)
    totals = roll_up_hours(
        with_calendar(hourly_sales).filter(~in_months(published_months)), MEASURES
    )
    with scratch_folder(store.spark) as scratch:
        totals = materialize(totals.filter(F.col("month").isNotNull()), scratch)
        pending_months = collect_distinct_months(totals)
        for start in range(0, len(pending_months), months_per_commit):
            _publish_months(
                store,
                totals.filter(
                    in_months(pending_months[start : start + months_per_commit])
                ),
            )


def write_month_reports(totals: DataFrame, output_folder: str) -> None:
    """Write ``report=YYYY-MM`` for each month of five-grain totals: a header, then lines in lexicographic order."""
    report = F.concat_ws("-", F.lpad("year", 4, "0"), F.lpad("month", 2, "0")).alias(
        "report"
    )
    headers = (
        totals.filter(F.col("grain") == "month")
        .select(report, F.lit(HEADER).alias("line"))
        .distinct()
    )
    body_lines = totals.filter(F.col("month").isNotNull()).select(
        report, format_total_line(CORRECTED_LAYOUT).alias("line")
    )
    write_sorted_lines(
        headers.unionByName(body_lines),
        output_folder,
        [line_sort_key()],
        subfolder="report",
    )


def _publish_months(store: Store, totals: DataFrame) -> None:
    is_month = F.col("grain") == "month"
    manifest_entries = totals.groupBy("year", "month").agg(
        F.count_if(is_month).alias("states"),
        (F.count("*") + 1).alias("line_count"),
        sum_where(is_month, "sale_count").alias("sale_count"),
        sum_where(is_month, "sales").alias("sales"),
    )
    with store.commit("months") as commit:
        commit.append(MANIFEST, manifest_entries)
        staging = store.folder / "_staging" / commit.id
        write_month_reports(totals, staging.path)
        for folder in staging.names():
            (staging / folder).move_to(store.folder / "reports" / folder)


def _quarantine_unlisted_reports(
    store: Store, published_months: Collection[tuple[int, int]]
) -> None:
    reports = store.folder / "reports"
    for folder in set(reports.names()) - {
        f"report={year:04d}-{month:02d}" for year, month in published_months
    }:
        (reports / folder).move_to(
            store.folder / "unfinished" / f"{folder}-{uuid.uuid4().hex[:8]}"
        )


@job
def monthly_reports_resumable(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one text report per calendar month and return the manifest of completed reports."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    publish_monthly_reports(store, hourly_totals(inputs.sales(), inputs.states()))
    return store.read(MANIFEST)
