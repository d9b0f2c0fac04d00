"""Daily sales forecast per state.

The sale count is forecast first because it is robust to refunds and outlier amounts: the state's recent seasonally
adjusted level times the day's seasonal factor. It is then converted to an amount using the median ratio of sales to
expected count on past days with a similar expected count. The median minimises absolute error and correctly gives 0
for a state with no sales on most days.
"""

from calendar import monthrange
from dataclasses import replace
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.models.seasons import SeasonalFactors, fit_seasonal_factors
from tallyhouse.sources.scratch import materialize

_RECENT_DAYS = 182
_HALF_LIFE_DAYS = 28


def forecast_daily_sales(
    sales: DataFrame, states: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` sales from ``cutoff`` onwards, for each state with an earlier sale.

    The forecast uses only sales before the cutoff.
    """
    daily_totals = materialize(state_totals(sales, states, "sale_date"))
    sale_date = F.col("sale_date")
    known_states = daily_totals.filter(sale_date < cutoff).select("state").distinct()
    seasonal_factor = _fill_missing_months(
        fit_seasonal_factors(daily_totals.filter(sale_date < cutoff.replace(day=1)))
    ).factor(sale_date)

    day_offsets = F.explode(
        F.sequence(F.lit(-_RECENT_DAYS), F.lit(horizon_days - 1))
    ).alias("offset")
    grid = known_states.select("state", day_offsets).withColumn(
        "sale_date", F.date_add(F.lit(cutoff), "offset")
    )
    grid = grid.join(daily_totals, ["state", "sale_date"], "left").fillna(
        0, ["sale_count", "sales"]
    )
    weight = F.when(sale_date < cutoff, F.pow(2.0, F.col("offset") / _HALF_LIFE_DAYS))
    level = coalesce_zero(
        F.try_divide(
            _sum_by_state(weight * F.col("sale_count")),
            _sum_by_state(weight * seasonal_factor),
        )
    )
    grid = materialize(grid.withColumn("expected", level * seasonal_factor))

    forecast = F.col("expected") * _compute_median_sales_ratio(
        grid.filter(sale_date < cutoff)
    )
    return grid.filter(sale_date >= cutoff).select(
        "state", sale_date, F.col("sales").alias("actual"), forecast.alias("forecast")
    )


def _sum_by_state(value: Column) -> Column:
    """Sum ``value`` per state, in date order so that the floating-point result is deterministic."""
    state_window = Window.partitionBy("state").orderBy("sale_date")
    return F.sum(value).over(
        state_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _fill_missing_months(factors: SeasonalFactors) -> SeasonalFactors:
    """Impute missing month factors with the mean of the observed ones. With no history, set all factors to 1."""
    observed_factors = [factor for factor in factors.months if factor]
    if not observed_factors:
        return SeasonalFactors((1.0,) * 12, (1.0,) * 7)
    return replace(
        factors,
        months=tuple(factor or fmean(observed_factors) for factor in factors.months),
    )


def _compute_median_sales_ratio(history: DataFrame) -> Column:
    """Return the median of ``sales / expected`` over past days in the nearest log2 bucket of ``expected``.

    Each bucket spans a factor of two, so at most a few dozen are collected. Together they cover half a year of days
    per state.
    """
    bucket = F.floor(F.log2(F.greatest("expected", F.lit(2.0**-10))))
    by_bucket = history.filter(F.col("expected") > 0).groupBy(
        bucket.alias("size_class")
    )
    medians = by_bucket.agg(
        F.median(F.col("sales") / F.col("expected")).alias("median")
    ).collect()
    candidates = [
        F.array(F.abs(bucket - row.size_class), F.lit(row.median)) for row in medians
    ]
    return F.array_min(F.array(*candidates))[1] if candidates else F.lit(0)


@job
def daily_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each state's daily sales from the cutoff to the end of that month, alongside the actuals."""
    inputs = Inputs(spark, data_dir)
    days_left = monthrange(cutoff.year, cutoff.month)[1] - cutoff.day + 1
    return forecast_daily_sales(inputs.sales(), inputs.states(), cutoff, days_left)
