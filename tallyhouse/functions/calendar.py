"""Calendar arithmetic on epoch seconds.

All calculations use whole hours and days since 1970, so results are independent of the session and system time
zones. Dates are UTC unless the epoch was first shifted with :func:`to_local_epoch`.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# The first second of year 1 and the last second of year 9999.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

# Calendar rollup levels below state, from coarsest to finest.
LEVELS = ("year", "month", "day", "hour")


def hour_number(epoch: Column) -> Column:
    """Return the number of whole hours since 1970, negative for earlier times."""
    return F.floor(epoch / HOUR)


def epoch_to_date(epoch: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(epoch / DAY).try_cast("int"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(F.unix_seconds(instant))


def first_second_from(instant: Column) -> Column:
    """Round a timestamp up to a whole epoch second. Sales timestamps have one-second precision."""
    return F.unix_seconds(instant) + (F.unix_micros(instant) % 1_000_000 != 0).cast(
        "int"
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the year, month and day from a date, keyed by name."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def calendar_parts(epoch: Column) -> dict[str, Column]:
    """Extract the year, month, day and hour from epoch seconds, keyed by name."""
    return {
        **date_parts(epoch_to_date(epoch)),
        "hour": F.pmod(hour_number(epoch), F.lit(24)).cast("int"),
    }


def month_number(date: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for the given ``(year, month)`` pairs. Enables partition pruning on month-partitioned tables."""
    month_keys = ", ".join(str(year * 100 + month) for year, month in months)
    return (
        F.expr(f"year * 100 + month IN ({month_keys})") if month_keys else F.lit(False)
    )


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def to_local_epoch(epoch: Column, zone: str) -> Column:
    """Shift ``epoch`` so that interpreting it as UTC gives the local time in ``zone``."""
    if zone == "UTC":
        return epoch
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), zone))
