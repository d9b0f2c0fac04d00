"""Parsing of published reports into structured data for loading, repair and consolidation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import LEVELS
from tallyhouse.functions.numbers import coalesce_zero, sum_columns
from tallyhouse.functions.report_lines import (
    CORRECTED_LAYOUT,
    HEADER,
    is_total_line,
    line_sort_key,
    format_total_line,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.parsing import parse_totals
from tallyhouse.operators.rollup import PERIOD_SCHEMA, hourly_totals, roll_up
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.text import (
    read_numbered_lines,
    require_absent,
    write_sorted_lines,
)

EDITION_KEY = ("report_id", "edition")

ARCHIVED_TOTALS = Table(
    "archived_totals",
    f"report_id bigint, edition int, line_no bigint, {PERIOD_SCHEMA}, sales int",
)
QUARANTINED_LINES = Table("stray_lines", SCHEMAS["report_archive_text"])


def load_archive(store: Store, lines: DataFrame) -> None:
    """Overwrite the parsed totals (as published) and the quarantine table of lines that are neither header nor total."""
    line = F.col("line")
    with store.commit("archive") as commit:
        commit.replace(ARCHIVED_TOTALS, parse_totals(lines))
        commit.replace(
            QUARANTINED_LINES,
            lines.filter(~is_total_line(line) & ~line.eqNullSafe(HEADER)),
        )


def get_deduplicated_totals(lines: DataFrame) -> DataFrame:
    """Return ``sales`` per edition, state and period, keeping the last line if a period is duplicated."""
    grouped = parse_totals(lines).groupBy(*EDITION_KEY, "state", *LEVELS)
    return grouped.agg(F.max_by("sales", "line_no").cast("bigint").alias("sales"))


def get_latest_editions(lines: DataFrame) -> DataFrame:
    """Return the lines of each report's latest edition, which fully supersedes earlier editions."""
    return lookup(
        lines,
        lines.groupBy("report_id").agg(F.max("edition").alias("edition")),
        EDITION_KEY,
        "left_semi",
    )


def get_latest_hourly_totals(lines: DataFrame) -> DataFrame:
    """Return the hourly totals of each report's latest edition. Coarser totals may have overflowed int32."""
    return get_deduplicated_totals(get_latest_editions(lines)).filter(
        F.col("hour").isNotNull()
    )


def write_repaired_reports(lines: DataFrame, output_folder: str) -> None:
    """Recompute each report from its hourly totals and write it under ``report_id=<id>`` in the corrected layout."""
    require_absent(lines.sparkSession, output_folder)
    totals = roll_up(
        get_latest_hourly_totals(lines), sum_columns("sales"), within=["report_id"]
    )
    headers = lines.select("report_id", F.lit(HEADER).alias("line")).distinct()
    total_lines = totals.select(
        "report_id", format_total_line(CORRECTED_LAYOUT).alias("line")
    )
    write_sorted_lines(
        headers.unionByName(total_lines),
        output_folder,
        [line_sort_key()],
        subfolder="report_id",
    )


def consolidate_totals(
    lines: DataFrame, sales: DataFrame, states: DataFrame
) -> DataFrame:
    """Roll up archived hourly totals and current sales to five grains, with separate and combined sales columns."""
    hourly = (
        get_latest_hourly_totals(lines)
        .select("state", *LEVELS, F.col("sales").alias("archived_sales"))
        .unionByName(
            hourly_totals(sales, states).select(
                "state", *LEVELS, F.col("sales").alias("current_sales")
            ),
            allowMissingColumns=True,
        )
    )
    totals = roll_up(
        hourly,
        [
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("archived_sales", "current_sales")
        ],
    )
    return totals.withColumn("sales", F.col("archived_sales") + F.col("current_sales"))


@job
def archive_report_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the published text reports into a typed table, including seven-field year lines."""
    store = Store(spark, target)
    load_archive(store, Inputs(spark, data_dir).table("report_archive_text"))
    return store.read(ARCHIVED_TOTALS)


@job
def archive_history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate archived reports and current raw sales into a single history at five grains."""
    inputs = Inputs(spark, data_dir)
    return consolidate_totals(
        inputs.table("report_archive_text"), inputs.sales(), inputs.states()
    )


@job
def archive_report_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Republish each archived report, sorted, with a header and exact sums of its hourly totals, and return the lines."""
    output_folder = target or new_scratch_path(spark, "repaired-reports")
    write_repaired_reports(
        Inputs(spark, data_dir).table("report_archive_text"), output_folder
    )
    lines = read_numbered_lines(spark, output_folder, subfolder="report_id")
    return lines.withColumn("report_id", F.col("report_id").cast("bigint"))
