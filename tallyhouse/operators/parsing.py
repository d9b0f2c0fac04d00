"""Parse a raw ``line`` column into typed columns. Other columns, such as ``line_id``, pass through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    calendar_parts,
    epoch_to_date,
    hour_number,
    to_local_epoch,
)
from tallyhouse.functions.lines import (
    customer_fields,
    is_valid_customer_line,
    is_sale,
    sale_fields,
)
from tallyhouse.functions.report_lines import is_total_line, total_fields
from tallyhouse.operators.rollup import grain_name


def parse_sales(lines: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Parse valid sale lines into ``epoch``, ``cust_id``, ``amount`` and the :func:`with_sale_calendar` columns."""
    line = F.col("line")
    return with_sale_calendar(
        lines.filter(is_sale(line)).withColumns(sale_fields(line)).drop("line"),
        timezone,
    )


def parse_sales_or_null(lines: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Like :func:`parse_sales`, but keep the ``line`` column and return malformed rows with null fields."""
    line = F.col("line")
    fields = {
        name: F.when(F.col("well_formed"), value)
        for name, value in sale_fields(line).items()
    }
    sales = (
        lines.withColumn("well_formed", is_sale(line))
        .withColumns(fields)
        .drop("well_formed")
    )
    return with_sale_calendar(sales, timezone)


def with_sale_calendar(sales: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Set ``hour_number``, ``sale_date``, ``year``, ``month``, ``day`` and ``hour`` in the given time zone."""
    local_epoch = to_local_epoch(F.col("epoch"), timezone)
    return sales.withColumns(
        {
            "hour_number": hour_number(local_epoch),
            "sale_date": epoch_to_date(local_epoch),
            **calendar_parts(local_epoch),
        }
    )


def parse_customers(lines: DataFrame) -> DataFrame:
    """Parse valid customer lines into ``cust_id``, ``name``, ``address``, ``rest`` and ``state``."""
    line = F.col("line")
    return (
        lines.filter(is_valid_customer_line(line))
        .withColumns(customer_fields(line))
        .drop("line")
    )


def parse_updates(lines: DataFrame) -> DataFrame:
    """Parse valid customer updates that have a non-null ``changed_at``."""
    return parse_customers(lines.filter(F.col("changed_at").isNotNull()))


def parse_totals(lines: DataFrame) -> DataFrame:
    """Parse published report totals into ``grain``, ``state``, the calendar columns and ``sales`` as printed."""
    line = F.col("line")
    return (
        lines.filter(is_total_line(line))
        .withColumns(total_fields(line))
        .withColumn("grain", grain_name())
        .drop("line")
    )
