"""Calendar rollups: totals per key, overall and by year, month, day and hour."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import HOUR, LEVELS, calendar_parts
from tallyhouse.functions.numbers import coalesce_zero, sum_columns
from tallyhouse.operators.states import state_totals

GRAINS = ("state", *LEVELS)

# The columns that uniquely identify a report total.
PERIOD_COLUMNS = ("grain", "state", *LEVELS)
PERIOD_SCHEMA = "grain string, state string, year int, month int, day int, hour int"


def grain_name(key: str = "state", levels: Sequence[str] = LEVELS) -> Column:
    """Return the name of a row's finest non-null calendar column, or the key name if all are null."""
    return F.coalesce(
        *(F.when(F.col(level).isNotNull(), level) for level in reversed(levels)),
        F.lit(key)
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``hour`` columns derived from ``hour_number``."""
    return df.withColumns(calendar_parts(F.col("hour_number") * HOUR))


def roll_up(
    df: DataFrame,
    aggregates: Sequence[Column],
    key: str = "state",
    levels: Sequence[str] = LEVELS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at every grain in one shuffle, returning ``grain``, the grouping columns and the aggregates.

    Input levels must be non-null; output levels finer than a row's grain are null. The ``within`` columns are added
    to every grouping set, and there is no grand total. Grouping sets replicate each input row once per grain, so
    pass data pre-aggregated to the finest grain rather than raw facts.
    """
    grouping_sets = [
        [*within, key, *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    totals = df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(*aggregates)
    return totals.select(grain_name(key, levels).alias("grain"), *totals.columns)


def roll_up_hours(hourly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum measures at all five grains, from rows with a ``state`` and an ``hour_number``."""
    return roll_up(with_calendar(hourly), sum_columns(*measures))


def roll_up_cascading(hourly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the same sums as :func:`roll_up`, aggregating each grain from the next finer one.

    ``hourly`` must have one row per state and hour. This avoids reshuffling those rows but costs a stage per grain.
    """
    grain_totals = [hourly.select("state", *LEVELS, *measures)]
    for depth in reversed(range(len(LEVELS))):
        grain_totals.append(
            grain_totals[-1]
            .groupBy("state", *LEVELS[:depth])
            .agg(*sum_columns(*measures))
        )
    totals = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), grain_totals
    )
    return totals.select(grain_name().alias("grain"), *totals.columns)


def hourly_totals(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Return ``sale_count``, ``sales`` and calendar columns for each state and hour that has sales."""
    return with_calendar(state_totals(sales, states, "hour_number"))


def five_grain_totals(
    sales: DataFrame, states: DataFrame, measures: Sequence[str] = ("sales",)
) -> DataFrame:
    """Return the report totals (exact ``sales``, optionally ``sale_count``) for each state and period with sales."""
    return roll_up_hours(state_totals(sales, states, "hour_number"), measures)


def post(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply ``sale_count`` and ``sales`` deltas to five-grain totals, keeping the previous sales as ``old_sales``.

    ``action`` is ``inserted``, ``updated``, ``kept``, or ``deleted`` (with null ``sales``) if no sales remain.
    """
    existing = totals.select(
        *PERIOD_COLUMNS, "sale_count", F.col("sales").alias("old_sales")
    )
    combined = existing.unionByName(
        deltas.withColumnRenamed("sales", "added"), allowMissingColumns=True
    )
    periods = combined.groupBy(*PERIOD_COLUMNS).agg(
        *sum_columns("sale_count", "old_sales", "added")
    )
    old_sales = F.col("old_sales")
    delta = F.col("added")
    is_empty = F.col("sale_count") == 0
    action = (
        F.when(is_empty, "deleted")
        .when(old_sales.isNull(), "inserted")
        .when(delta.isNull(), "kept")
    )
    new_cols = {
        "sales": F.when(~is_empty, coalesce_zero(old_sales) + coalesce_zero(delta)),
        "action": action.otherwise("updated"),
    }
    return periods.withColumns(new_cols).drop("added")


def collect_distinct_months(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the sorted, distinct ``(year, month)`` pairs. There are fewer than 120,000 for years 1 to 9999."""
    return sorted(map(tuple, df.select("year", "month").distinct().collect()))


def fill_missing_days(daily: DataFrame, measure: str) -> DataFrame:
    """Zero-fill the measure for every missing ``sale_date`` in the months for which a state has data."""
    values_by_day = F.map_from_entries(
        F.collect_list(F.struct(F.dayofmonth("sale_date"), measure))
    )
    monthly = daily.groupBy(
        "state", F.trunc("sale_date", "month").alias("first_day")
    ).agg(values_by_day.alias("by_day"))
    day_of_month = F.explode(
        F.sequence(F.lit(1), F.dayofmonth(F.last_day("first_day")))
    )
    return monthly.withColumn("day", day_of_month).select(
        "state",
        F.date_add("first_day", F.col("day") - 1).alias("sale_date"),
        coalesce_zero(F.try_element_at("by_day", "day")).alias(measure),
    )
