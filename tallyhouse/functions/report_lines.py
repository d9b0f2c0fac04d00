"""Formatting and parsing of text report lines."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import LEVELS
from tallyhouse.functions.lines import DELIMITER, INTEGER_PATTERN, field, last_field
from tallyhouse.functions.numbers import wrap_int32

HEADER = "state#year#month#day#hour#sales"

# Templates for published total lines, from state to hour grain: S is the state, N a calendar field, T the total.
_LINE_TEMPLATES = ("S#####T", "S#N#####T", "S#N#N###T", "S#N#N#N##T", "S#N#N#N#N#T")
_TEMPLATE_SUBSTITUTIONS = str.maketrans(
    {"S": "[^#]{2}", "N": "[0-9]{1,4}+", "T": INTEGER_PATTERN}
)
_TOTAL_LINE_PATTERN = (
    rf"\A(?:{'|'.join(_LINE_TEMPLATES).translate(_TEMPLATE_SUBSTITUTIONS)})\z"
)


@dataclass(frozen=True)
class ReportLayout:
    """Compatibility flags that preserve legacy report format quirks for downstream consumers."""

    seven_field_years: bool
    wrap_sums: bool


CLASSIC_LAYOUT = ReportLayout(seven_field_years=True, wrap_sums=True)
CORRECTED_LAYOUT = ReportLayout(seven_field_years=False, wrap_sums=False)


def format_total_line(layout: ReportLayout) -> Column:
    """Format a totals row as a report line, with unpadded numbers and empty fields below the row's grain."""
    fields = [
        F.col("state"),
        *(F.coalesce(F.col(level).cast("string"), F.lit("")) for level in LEVELS),
    ]
    if layout.seven_field_years:
        # The extra field is null at other grains, so concat_ws skips it.
        fields.append(F.when(F.col("grain") == "year", ""))
    total = wrap_int32(F.col("sales")) if layout.wrap_sums else F.col("sales")
    return F.concat_ws(DELIMITER, *fields, total.cast("string"))


def line_sort_key() -> Column:
    """Return a sort key that orders ``line`` lexicographically, with the header first."""
    return F.nullif(F.col("line"), F.lit(HEADER)).asc_nulls_first()


def is_total_line(line: Column) -> Column:
    """Check whether a line is a valid total in the classic layout. Never null."""
    return F.coalesce(
        line.rlike(_TOTAL_LINE_PATTERN) & last_field(line).try_cast("int").isNotNull(),
        F.lit(False),
    )


def total_fields(line: Column) -> dict[str, Column]:
    """Parse a total line into its state, calendar fields (null below its grain) and reported sum, keyed by name."""
    calendar_fields = {
        level: F.nullif(field(line, position), F.lit("")).try_cast("int")
        for position, level in enumerate(LEVELS, start=2)
    }
    return {
        "state": field(line, 1),
        **calendar_fields,
        "sales": last_field(line).try_cast("int"),
    }
