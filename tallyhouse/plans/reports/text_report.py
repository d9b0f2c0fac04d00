"""Build the sorted text report of sales by state and period from customer and sales text files."""

import logging
from collections.abc import Collection
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.report_lines import (
    CLASSIC_LAYOUT,
    CORRECTED_LAYOUT,
    HEADER,
    ReportLayout,
    line_sort_key,
    format_total_line,
)
from tallyhouse.operators.rollup import roll_up_hours
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.reports.input_checks import (
    CHECK_NAMES,
    CheckResult,
    ChecksFailed,
    checked_hours,
)
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.text import (
    read_numbered_lines,
    require_absent,
    write_sorted_lines,
)

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession,
    customers: str | DataFrame,
    sales_folder: str,
    output_folder: str,
    *,
    layout: ReportLayout = CLASSIC_LAYOUT,
    zone: str = "UTC",
    required: Collection[str] = (),
) -> list[CheckResult]:
    """Write the report to a folder that does not exist yet, and return the results of the input checks.

    See :func:`checked_hours` for ``customers`` and ``required``. If a required check fails, nothing is written.
    """
    require_absent(spark, output_folder)
    with checked_hours(spark, customers, sales_folder, zone, required) as (
        hourly_sales,
        checks,
    ):
        write_totals(roll_up_hours(hourly_sales, ["sales"]), output_folder, layout)
    return checks


def write_totals(
    totals: DataFrame, output_folder: str, layout: ReportLayout = CLASSIC_LAYOUT
) -> None:
    """Write five-grain totals as text: the header, then the lines in lexicographic order."""
    header = totals.sparkSession.range(1, numPartitions=1).select(
        F.lit(HEADER).alias("line")
    )
    body = totals.select(format_total_line(layout).alias("line"))
    write_sorted_lines(header.unionByName(body), output_folder, [line_sort_key()])


@job
def sales_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the text report in the classic layout (seven-field year lines, 32-bit sums) and return its lines."""
    output_folder = target or new_scratch_path(spark, "report")
    _write_report_from_tables(spark, data_dir, output_folder)
    return read_numbered_lines(spark, output_folder)


@job
def sales_report_corrected(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the text report with exact sums and six fields per line, so any delimited-text reader can load it."""
    output_folder = target or new_scratch_path(spark, "report")
    _write_report_from_tables(spark, data_dir, output_folder, layout=CORRECTED_LAYOUT)
    return read_numbered_lines(spark, output_folder)


@job
def sales_report_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the text report only if every line is well-formed and every customer known; return the check results."""
    output_folder = target or new_scratch_path(spark, "report")
    try:
        checks, published = (
            _write_report_from_tables(
                spark, data_dir, output_folder, required=CHECK_NAMES
            ),
            True,
        )
    except ChecksFailed as error:
        log.warning("%s", error)
        checks, published = error.checks, False
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{**asdict(check), "published": published} for check in checks]
        )
    )


def _write_report_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    layout: ReportLayout = CLASSIC_LAYOUT,
    required: Collection[str] = (),
) -> list[CheckResult]:
    require_absent(spark, output_folder)
    with Inputs(spark, data_dir).as_text_folders("customer_text", "sales_text") as (
        customer_folder,
        sales_folder,
    ):
        return write_report(
            spark,
            customer_folder,
            sales_folder,
            output_folder,
            layout=layout,
            required=required,
        )
