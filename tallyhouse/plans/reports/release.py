"""Publish the totals table, state reports and monthly reports as one verified release.

Follows write-audit-publish: a release is staged, read back and reconciled with the input before it replaces the
previous one::

    <target>/release/totals          Parquet, partitioned by grain
    <target>/release/states          text reports, one folder per state
    <target>/release/months          text reports, one folder per month
    <target>/release/dropped         Parquet: lines excluded from the totals, partitioned by drop reason
    <target>/release/manifest        Parquet: row counts and sales totals read back from the outputs
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.lines import field, is_valid_customer_line, last_field
from tallyhouse.functions.numbers import coalesce_zero, sum_where, sum_columns
from tallyhouse.functions.report_lines import HEADER
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.parsing import (
    parse_customers,
    parse_sales,
    parse_sales_or_null,
)
from tallyhouse.operators.rollup import GRAINS, roll_up_hours
from tallyhouse.plans.audits.figures import OutOfBalance
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.reports.input_checks import CHECK_NAMES, checked_hours
from tallyhouse.plans.reports.monthly_reports import write_month_reports
from tallyhouse.plans.reports.state_reports import (
    read_state_reports,
    write_state_reports,
)
from tallyhouse.plans.reports.totals import TOTALS, read_totals, write_totals_table
from tallyhouse.sources.files import Folder
from tallyhouse.sources.published import replacing
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.text import read_lines, read_subfolders

MANIFEST_SCHEMA = "kind string, name string, entries bigint, sales bigint"

_DROP_REASONS = ("customer_line", "sales_line", "unknown_customer")


def publish_release(
    spark: SparkSession,
    customer_folder: str,
    sales_folder: str,
    target: str,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Replace ``<target>/release`` and return its manifest. With ``strict``, any dropped line aborts the release."""
    with (
        checked_hours(
            spark, customer_folder, sales_folder, zone, CHECK_NAMES if strict else ()
        ) as (hourly_sales, _),
        replacing(Folder(spark, target), "release") as release,
    ):
        sales_lines = read_lines(spark, sales_folder)
        write_totals_table(hourly_sales, release / TOTALS)
        write_state_reports(hourly_sales, (release / "states").path)
        write_month_reports(
            roll_up_hours(hourly_sales, ["sales"]), (release / "months").path
        )
        dropped = _get_dropped_lines(read_lines(spark, customer_folder), sales_lines)
        dropped.write.partitionBy("name").parquet((release / "dropped").path)
        describe_release(release).write.parquet((release / "manifest").path)
        verify_release(read_manifest(release), sales_lines)
    return read_manifest(Folder(spark, target) / "release")


def read_manifest(release: Folder) -> DataFrame:
    """Read the stored manifest of a release."""
    return release.spark.read.schema(MANIFEST_SCHEMA).parquet(
        (release / "manifest").path
    )


def describe_release(release: Folder) -> DataFrame:
    """Compute ``entries`` and ``sales`` from the release's current files for each grain, report and drop reason."""
    spark, line = release.spark, F.col("line")
    hour_total = F.when(field(line, 5) != "", last_field(line).try_cast("bigint"))
    month = F.concat_ws(
        "-", F.split("report", "-").cast("array<int>").cast("array<string>")
    )
    dropped = spark.read.schema("line string, amount int, name string").parquet(
        (release / "dropped").path
    )
    drop_reasons = spark.range(1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, _DROP_REASONS))).alias("name")
    )

    def to_manifest_rows(
        kind: str,
        df: DataFrame,
        name: Column | str,
        sales: Column | str,
        entries: int = 1,
    ) -> DataFrame:
        return df.select(F.lit(kind), name, F.lit(entries), sales).toDF(
            "kind", "name", "entries", "sales"
        )

    state_lines = read_state_reports(
        spark, (release / "states").path, numbered=False
    ).filter(line != HEADER)
    month_lines = read_subfolders(spark, (release / "months").path, "report").filter(
        line != HEADER
    )
    return (
        to_manifest_rows("table", read_totals(release), "grain", "sales")
        .union(to_manifest_rows("state_report", state_lines, "state", hour_total))
        .union(to_manifest_rows("month_report", month_lines, month, hour_total))
        .union(to_manifest_rows("dropped", dropped, "name", "amount"))
        .union(
            to_manifest_rows(
                "dropped",
                drop_reasons,
                "name",
                F.when(F.col("name") == "unknown_customer", 0),
                entries=0,
            )
        )
        .groupBy("kind", "name")
        .agg(*sum_columns("entries", "sales"))
    )


def verify_release(manifest: DataFrame, sales_lines: DataFrame) -> None:
    """Reconcile the manifest with the input sales.

    Raises :class:`OutOfBalance` unless each grain and report type, plus dropped sales, sums to the input total.
    """
    (expected,) = parse_sales(sales_lines).agg(coalesce_zero(F.sum("amount"))).first()
    kind = F.col("kind")
    filters = {grain: (kind == "table") & (F.col("name") == grain) for grain in GRAINS}
    filters |= {
        report_kind: kind == report_kind
        for report_kind in ("state_report", "month_report")
    }
    totals = (
        coalesce_zero(sum_where(condition | (kind == "dropped"), "sales")).alias(name)
        for name, condition in filters.items()
    )
    if mismatches := {
        name: total
        for name, total in manifest.agg(*totals).first().asDict().items()
        if total != expected
    }:
        raise OutOfBalance(
            f"the sales are {expected}, but these outputs add up differently: {mismatches}"
        )


def _get_dropped_lines(customer_lines: DataFrame, sales_lines: DataFrame) -> DataFrame:
    customer_ids = parse_customers(customer_lines).select("cust_id").distinct()
    parsed_sales = parse_sales_or_null(sales_lines).select("line", "cust_id", "amount")
    dropped_sales = lookup(parsed_sales, customer_ids, ["cust_id"], "left_anti")
    drop_reason = (
        F.when(F.col("amount").isNull(), "sales_line")
        .otherwise("unknown_customer")
        .alias("name")
    )
    invalid_customers = customer_lines.filter(
        ~is_valid_customer_line(F.col("line"))
    ).withColumn("name", F.lit("customer_line"))
    return dropped_sales.select("line", "amount", drop_reason).unionByName(
        invalid_customers, allowMissingColumns=True
    )


@job
def report_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the totals, the state reports and the monthly reports as one verified release; return its manifest."""
    with Inputs(spark, data_dir).as_text_folders("customer_text", "sales_text") as (
        customer_folder,
        sales_folder,
    ):
        return publish_release(
            spark,
            customer_folder,
            sales_folder,
            target or new_scratch_path(spark, "release"),
        )
