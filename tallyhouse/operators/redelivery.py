"""Deduplication of redelivered rows, with no limit on the lookback period.

A redelivered row is an exact duplicate, including ``received_at``. The original must therefore have the same arrival
date, so lookups in a table with :data:`ARRIVAL_SCHEMA` only need to scan that date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import utc_date

ARRIVAL_SCHEMA = "received_date date, received_month date"
ARRIVAL_PARTITION = ("received_month",)


def content_hash(*columns: str) -> Column:
    """Return an aggregate hash of a multiset of rows, independent of row order and file layout."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(20, 0)"))
    return F.concat_ws("-", F.count("*"), F.hex(F.xxhash64(hash_sum)))


def fingerprint(delivery: DataFrame) -> str:
    """Return a content hash that identifies a delivery, even if it is redelivered from another folder."""
    return delivery.agg(content_hash(*delivery.columns)).first()[0]


def in_batch_id_range(batch: DataFrame) -> Column:
    """Return a predicate for the batch's ``line_id`` range, which lets a scan skip most stored rows."""
    min_id, max_id = batch.agg(F.min("line_id"), F.max("line_id")).first()
    return F.col("line_id").between(F.lit(min_id), F.lit(max_id))


def with_arrival_date(df: DataFrame) -> DataFrame:
    """Add ``received_date`` (the UTC date of ``received_at``) and ``received_month`` (the first day of its month)."""
    received_date = utc_date(F.col("received_at"))
    return df.withColumns(
        {
            "received_date": received_date,
            "received_month": F.trunc(received_date, "month"),
        }
    )


def get_new_records(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row for each ``line_id`` in the batch that is not already stored."""
    return deduplicate_excluding_ids(batch, get_ids_for_arrival_dates(batch, existing))


def deduplicate_excluding_ids(df: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Deduplicate on ``line_id`` and exclude ``seen_ids``. Duplicates are combined map-side, before the shuffle."""
    return df.dropDuplicates(["line_id"]).join(seen_ids, "line_id", "left_anti")


def get_ids_for_arrival_dates(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the stored ``line_id`` values for the batch's arrival dates. Distinct dates are few enough to collect."""
    epoch_days = [
        day
        for (day,) in batch.select(F.unix_date("received_date")).distinct().collect()
    ]
    if not epoch_days:
        return existing.select("line_id").limit(0)
    date_exprs = [f"date_from_unix_date({day})" for day in epoch_days]
    month_exprs = [f"trunc({date_expr}, 'month')" for date_expr in date_exprs]
    date_filter = f"received_month IN ({', '.join(month_exprs)}) AND received_date IN ({', '.join(date_exprs)})"
    return existing.filter(date_filter).select("line_id")
