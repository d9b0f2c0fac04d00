"""Numeric and aggregation helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_SPAN = 2**32


def wrap_int32(total: Column) -> Column:
    """Wrap an exact total to emulate signed 32-bit integer overflow.

    Addition modulo 2**32 is order-independent, so wrapping the final sum is equivalent to wrapping at every step.
    """
    half_span = INT32_SPAN // 2
    return (F.pmod(total + half_span, F.lit(INT32_SPAN)) - half_span).cast("int")


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition. Returns null if no rows match."""
    return F.sum(F.when(condition, F.col(column)))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count (``sale_count``) and the exact total amount (``sales``)."""
    return [F.count("*").alias("sale_count"), F.sum("amount").alias("sales")]
