"""Per-state text reports in chronological order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import LEVELS
from tallyhouse.functions.report_lines import (
    CORRECTED_LAYOUT,
    HEADER,
    format_total_line,
)
from tallyhouse.operators.rollup import hourly_totals, roll_up_hours
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.text import (
    read_numbered_lines,
    read_subfolders,
    require_absent,
    write_sorted_lines,
)


def write_state_reports(hourly_sales: DataFrame, output_folder: str) -> None:
    """Write one folder per state: the header, then each total directly before the periods it covers.

    Uppercase state codes are used as is in the folder name, e.g. ``report=CA``. Other values are hex-encoded UTF-8,
    e.g. ``report=x6361`` for ``ca``, because file systems may ignore case and trailing whitespace.
    """
    require_absent(hourly_sales.sparkSession, output_folder)
    line = format_total_line(CORRECTED_LAYOUT)
    with_header = F.when(
        F.col("grain") == "state", F.array(F.lit(HEADER), line)
    ).otherwise(F.array(line))
    lines = roll_up_hours(hourly_sales, ["sales"]).select(
        _encode_folder_name(F.col("state")).alias("report"),
        *LEVELS,
        F.posexplode(with_header).alias("position", "line")
    )
    write_sorted_lines(lines, output_folder, [*LEVELS, "position"], subfolder="report")


def read_state_reports(
    spark: SparkSession, folder: str, numbered: bool = True
) -> DataFrame:
    """Read the output of :func:`write_state_reports` as ``state``, ``line_no`` (if ``numbered``) and ``line``."""
    lines = (read_numbered_lines if numbered else read_subfolders)(
        spark, folder, "report"
    )
    return lines.select(_decode_folder_name(F.col("report")).alias("state"), "*").drop(
        "report"
    )


def _encode_folder_name(state: Column) -> Column:
    return F.when(state.rlike(r"\A[A-Z]+\z"), state).otherwise(
        F.concat(F.lit("x"), F.hex(state))
    )


def _decode_folder_name(folder_name: Column) -> Column:
    decoded = F.unhex(F.substr(folder_name, F.lit(2))).cast("string")
    return F.when(folder_name.startswith("x"), decoded).otherwise(folder_name)


@job
def sales_report_per_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one text report per state in chronological order and return the report lines."""
    inputs = Inputs(spark, data_dir)
    output_folder = target or new_scratch_path(spark, "state-reports")
    write_state_reports(hourly_totals(inputs.sales(), inputs.states()), output_folder)
    return read_state_reports(spark, output_folder)
