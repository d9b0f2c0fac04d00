"""Running totals and lag/lead values over groups too large for one task.

A standard window sends an entire group to one task. This module splits each group into consecutive slices instead.
One window runs within each slice, and a second runs over per-slice summaries to compute the carry-over from earlier
or later slices, which is then joined back to the rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.skew import estimate_salt_buckets
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

_FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    slices: Column,
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns computed over each group in ascending ``order``.

    The input is read twice, so materialize it first if it is expensive to compute.

    :param group_cols: non-null grouping columns; if empty, all rows form a single group
    :param slices: slice key that is non-decreasing along ``order``, or null for a whole group to leave it unsplit
    :param order: non-null sort columns that uniquely identify a row within its slice
    :param totals: output columns holding the running sum of a value, including the current row
    :param previous: output columns holding the last non-null value before the current row
    :param following: output columns holding the first non-null value after the current row
    """
    df = df.withColumn("_slice", slices)
    slice_window = Window.partitionBy(*group_cols, "_slice")
    group_window = Window.partitionBy(*group_cols)
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    local_cols = {}
    slice_aggs = []
    carry_cols = []
    output_cols = {}

    for name, value in (totals or {}).items():
        local_cols[name] = F.sum(value).over(
            slice_window.orderBy(*order).rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
        )
        slice_aggs.append(F.sum(value).alias(name))
        carry_cols.append(
            F.sum(name)
            .over(
                group_window.orderBy("_slice").rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
            )
            .alias(name)
        )
        output_cols[name] = F.col(name) + coalesce_zero(f"_carried.{name}")

    for lag_lead_cols, direction, boundary_agg in (
        (previous, F.asc, F.max_by),
        (following, F.desc, F.min_by),
    ):
        local_window = slice_window.orderBy(*map(direction, order)).rowsBetween(
            *_FRAME_BEFORE_CURRENT_ROW
        )
        carry_window = group_window.orderBy(direction("_slice")).rowsBetween(
            *_FRAME_BEFORE_CURRENT_ROW
        )
        for name, value in (lag_lead_cols or {}).items():
            local_cols[name] = F.last(value, ignorenulls=True).over(local_window)
            slice_aggs.append(
                boundary_agg(value, F.when(value.isNotNull(), sort_key)).alias(name)
            )
            carry_cols.append(
                F.last(name, ignorenulls=True).over(carry_window).alias(name)
            )
            output_cols[name] = F.coalesce(name, f"_carried.{name}")

    slice_summaries = (
        df.filter(F.col("_slice").isNotNull())
        .groupBy(*group_cols, "_slice")
        .agg(*slice_aggs)
    )
    carry_overs = slice_summaries.select(
        *group_cols, "_slice", F.struct(*carry_cols).alias("_carried")
    )
    joined = df.withColumns(local_cols).join(
        carry_overs, [*group_cols, "_slice"], "left"
    )
    return joined.withColumns(output_cols).drop("_slice", "_carried")


def slice_hot_groups(
    df: DataFrame, group_cols: Sequence[str], slices: Column
) -> Column:
    """Return ``slices`` for hot groups, else null. Slicing the many small groups would nearly double the shuffle."""
    num_buckets = estimate_salt_buckets(df, group_cols)
    return F.when(F.lit(False) if num_buckets is None else num_buckets > 1, slices)


def with_range_slices(
    df: DataFrame,
    order: Sequence[str],
    slice_col: str,
    scratch_dir: Folder | None = None,
) -> DataFrame:
    """Assign roughly equal-sized slices by range partitioning on ``order``, for data with no natural slice key.

    Spark resamples the range boundaries for every consumer of a plan, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(slice_col, F.spark_partition_id()),
        scratch_dir,
    )
