"""Multiplicative seasonal model of daily sale counts: a level per state and year, times month and weekday factors."""

import calendar
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import coalesce_zero, sum_where
from tallyhouse.operators.rollup import fill_missing_days
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class SeasonalFactors:
    """Relative factors for January to December and Monday to Sunday. A factor is 0 if no sales were observed."""

    months: tuple[float, ...]
    weekdays: tuple[float, ...]

    def factor(self, date: Column) -> Column:
        """Return the product of the month and weekday factors for ``date``."""
        return (
            F.lit(list(self.months))[F.month(date) - 1]
            * F.lit(list(self.weekdays))[F.weekday(date)]
        )


def fit_seasonal_factors(daily_counts: DataFrame) -> SeasonalFactors:
    """Fit the factors to ``daily_counts(state, sale_date, sale_count)`` by iterative proportional fitting.

    Every day of an active month (one in which the state has a sale) is an observation. State-years with the same
    calendar and active months are equivalent in the fit, so they are pooled in Spark. There are 14 calendars and
    4095 sets of months, which bounds the rows collected to the driver regardless of data size.
    """
    sale_date = F.col("sale_date")
    margin_conditions = {
        **{f"month_{month}": F.month(sale_date) == month + 1 for month in range(12)},
        **{
            f"weekday_{weekday}": F.weekday(sale_date) == weekday
            for weekday in range(7)
        },
    }
    state_years = daily_counts.groupBy(
        "state", F.trunc(sale_date, "year").alias("new_year")
    ).agg(
        F.bit_or(F.expr("shiftleft(1, month(sale_date))")).alias("traded_months"),
        *(
            coalesce_zero(sum_where(condition, "sale_count")).alias(name)
            for name, condition in margin_conditions.items()
        ),
    )
    calendar_keys = F.weekday("new_year"), F.weekday(F.add_months("new_year", 12))
    pooled = state_years.groupBy(*calendar_keys, "traded_months").agg(
        F.year(F.min("new_year")).alias("year"),
        F.array(*map(F.sum, margin_conditions)).alias("counts"),
    )
    pools = sorted((row.year, row.counts) for row in pooled.collect())

    counts = np.array([counts for _, counts in pools], dtype=float).reshape(
        -1, len(margin_conditions)
    )
    by_month = counts[:, :12]
    by_weekday = counts[:, 12:]
    day_counts = np.array(
        [_count_days_by_month_and_weekday(year) for year, _ in pools]
    ).reshape(-1, 12, 7)
    return _fit_margins(
        day_counts * (by_month > 0)[:, :, None],
        by_month.sum(1),
        by_month.sum(0),
        by_weekday.sum(0),
    )


@cache
def _count_days_by_month_and_weekday(year: int) -> np.ndarray:
    get_month_weeks = calendar.Calendar(calendar.MONDAY).monthdayscalendar
    return np.array(
        [
            np.count_nonzero(get_month_weeks(year, month), axis=0)
            for month in range(1, 13)
        ]
    )


def _fit_margins(
    day_counts: np.ndarray,
    by_pool: np.ndarray,
    by_month: np.ndarray,
    by_weekday: np.ndarray,
) -> SeasonalFactors:
    """Rescale each set of factors in turn until the fitted counts match all three observed margins.

    ``day_counts`` is indexed by ``[pool, month, weekday]``.
    """
    month_factors = np.ones(12)
    weekday_factors = np.ones(7)
    for _ in range(_MAX_ITERATIONS):
        previous_factors = np.concatenate([month_factors, weekday_factors])
        levels = _safe_divide(by_pool, day_counts @ weekday_factors @ month_factors)
        exposure = np.tensordot(levels, day_counts, axes=1)
        month_factors = _safe_divide(by_month, exposure @ weekday_factors)
        weekday_factors = _safe_divide(by_weekday, month_factors @ exposure)
        if np.allclose(
            np.concatenate([month_factors, weekday_factors]),
            previous_factors,
            rtol=_TOLERANCE,
            atol=0,
        ):
            return SeasonalFactors(
                tuple(month_factors.tolist()), tuple(weekday_factors.tolist())
            )
    raise ArithmeticError("the seasonal factors did not converge")


def _safe_divide(observed: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    return np.divide(observed, fitted, out=np.zeros_like(observed), where=fitted > 0)


def expected_counts(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Return the actual ``sale_count`` and ``expected`` count for each day of the months in which a state has sales."""
    daily_counts = materialize(state_totals(sales, states, "sale_date").drop("sales"))
    factor = fit_seasonal_factors(daily_counts).factor(F.col("sale_date"))
    state_year_window = Window.partitionBy("state", F.year("sale_date"))
    level = F.sum("sale_count").over(state_year_window) / F.sum(factor).over(
        state_year_window
    )
    return fill_missing_days(daily_counts, "sale_count").withColumn(
        "expected", level * factor
    )


@job
def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's expected daily sale count, for seasonally adjusted comparisons."""
    inputs = Inputs(spark, data_dir)
    return expected_counts(inputs.sales(), inputs.states())
