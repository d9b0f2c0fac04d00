"""Overflow and reconciliation checks for report totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import utc_date
from tallyhouse.functions.numbers import coalesce_zero, sum_where, wrap_int32
from tallyhouse.operators.parsing import parse_sales_or_null
from tallyhouse.operators.rollup import GRAINS, five_grain_totals, hourly_totals
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.reports.totals import TOTALS, publish_totals, read_totals
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder


class OutOfBalance(Exception):
    """Raised when an output does not reconcile with its input."""


def find_overflows(totals: DataFrame) -> DataFrame:
    """Return totals that overflow int32, with the ``wrapped_sales`` value that the classic layout prints."""
    return totals.withColumn("wrapped_sales", wrap_int32(F.col("sales"))).filter(
        "wrapped_sales != sales"
    )


def aggregate_deliveries(sales_lines: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate all delivered lines into ``sale_count`` and ``sales`` per ``received_date``, ``state`` and ``is_sale``.

    Malformed lines and the sales of unknown customers have a null state.
    """
    received_date = utc_date(F.col("received_at")).alias("received_date")
    is_sale = F.col("amount").isNotNull().alias("is_sale")
    return state_totals(
        parse_sales_or_null(sales_lines), states, received_date, is_sale, how="left"
    )


def compute_control_totals(delivery_totals: DataFrame) -> DataFrame:
    """Compute control totals per arrival date, classifying every row as malformed, orphaned or reported."""
    is_malformed = ~F.col("is_sale")
    is_reported = F.col("state").isNotNull()
    is_orphaned = ~is_malformed & ~is_reported
    return delivery_totals.groupBy("received_date").agg(
        F.sum("sale_count").alias("row_count"),
        coalesce_zero(sum_where(is_malformed, "sale_count")).alias("malformed"),
        coalesce_zero(sum_where(is_orphaned, "sale_count")).alias("orphaned"),
        coalesce_zero(sum_where(is_reported, "sale_count")).alias("reported"),
        coalesce_zero(sum_where(is_orphaned, "sales")).alias("orphaned_sales"),
        coalesce_zero(sum_where(is_reported, "sales")).alias("reported_sales"),
    )


def verify_row_count(sales_lines: DataFrame, control_totals: DataFrame) -> None:
    """Raise :class:`OutOfBalance` if the control and input row counts differ, e.g. because of join fan-out."""
    expected, (actual,) = (
        sales_lines.count(),
        control_totals.agg(coalesce_zero(F.sum("row_count"))).first(),
    )
    if actual != expected:
        raise OutOfBalance(
            f"{expected} rows were delivered, but {actual} are accounted for"
        )


def verify_totals(totals: DataFrame, control_totals: DataFrame) -> None:
    """Raise :class:`OutOfBalance` unless each of the five grains sums to the ``reported_sales`` control total."""
    expected = control_totals.agg(coalesce_zero(F.sum("reported_sales"))).first()[0]
    actual = totals.agg(
        *(
            coalesce_zero(sum_where(F.col("grain") == grain, "sales")).alias(grain)
            for grain in GRAINS
        )
    ).first()
    if mismatches := {
        grain: total for grain, total in actual.asDict().items() if total != expected
    }:
        raise OutOfBalance(
            f"reported sales are {expected}, but these grains add up differently: {mismatches}"
        )


@job
def overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report totals affected by int32 overflow, with their exact and printed values."""
    inputs = Inputs(spark, data_dir)
    return find_overflows(five_grain_totals(inputs.sales(), inputs.states()))


@job
def report_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute control totals and verify that every delivered sales line is reported or otherwise accounted for.

    Reconciles against the totals published under ``target``, publishing them first if they do not exist.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("sales_text")
    with scratch_folder(spark) as scratch_dir, inputs.cached_states() as states:
        output_folder = Folder(spark, target) if target else scratch_dir
        if not (output_folder / TOTALS).exists():
            publish_totals(output_folder, hourly_totals(inputs.sales(), states))
        control_totals = materialize(
            compute_control_totals(aggregate_deliveries(lines, states))
        )
        verify_row_count(lines, control_totals)
        verify_totals(read_totals(output_folder), control_totals)
    return control_totals
