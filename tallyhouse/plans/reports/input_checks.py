"""Aggregation of the customer and sales text inputs into hourly totals, with checks that count every rejected line."""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lines import is_valid_customer_line
from tallyhouse.functions.numbers import coalesce_zero, sum_where
from tallyhouse.operators.parsing import parse_customers, parse_sales_or_null
from tallyhouse.operators.states import customer_states, state_totals
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.text import read_lines

log = logging.getLogger(__name__)

CHECK_NAMES = ("customer_line", "sales_line", "known_customer")


@dataclass(frozen=True)
class CheckResult:
    """Result of one data quality check: the number of input lines checked and the number excluded from the report."""

    check_name: str
    checked: int
    failed: int

    def __str__(self) -> str:
        return f"{self.check_name}: {self.failed} of {self.checked} lines failed"


class ChecksFailed(Exception):
    """Raised when a required check fails, so no report is written. ``checks`` holds all the results."""

    def __init__(
        self, checks: Sequence[CheckResult], failed_checks: Sequence[CheckResult]
    ):
        super().__init__("no report written; " + "; ".join(map(str, failed_checks)))
        self.checks = list(checks)


@contextmanager
def checked_hours(
    spark: SparkSession,
    customers: str | DataFrame,
    sales_folder: str,
    zone: str = "UTC",
    required: Collection[str] = (),
    rebook: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[tuple[DataFrame, list[CheckResult]]]:
    """Yield the totals per ``state`` and ``hour_number``, cached for the ``with`` block, and the input check results.

    ``customers`` is the customer master folder or a prebuilt state lookup, such as the stored buyers table.
    ``rebook`` transforms that lookup to reattribute the sales of customers who have since moved.

    Malformed lines and sales of unknown customers are excluded, counted and logged. If a check named in ``required``
    fails, :class:`ChecksFailed` is raised and the block does not run.

    The sales are read in a single pass: rejected rows are aggregated with the rest, under a null state or hour.
    """
    if unknown_checks := set(required) - set(CHECK_NAMES):
        raise ValueError(f"no such checks: {sorted(unknown_checks)}")
    if isinstance(customers, DataFrame):
        states, checks = customers, []
    else:
        lines = read_lines(spark, customers)
        states, checks = customer_states(parse_customers(lines)), [
            _check_customers(lines)
        ]
    sales = parse_sales_or_null(read_lines(spark, sales_folder), zone)

    with cached(
        state_totals(
            sales, rebook(states) if rebook else states, "hour_number", how="left"
        )
    ) as hourly_sales:
        checks += _check_sales(hourly_sales)
        if failed_checks := [
            check for check in checks if check.failed and check.check_name in required
        ]:
            raise ChecksFailed(checks, failed_checks)
        for check in checks:
            log.log(logging.WARNING if check.failed else logging.INFO, "%s", check)
        yield hourly_sales.filter(F.col("state").isNotNull()), checks


def _check_customers(lines: DataFrame) -> CheckResult:
    return CheckResult(
        "customer_line",
        *lines.agg(
            F.count("*"), F.count_if(~is_valid_customer_line(F.col("line")))
        ).first(),
    )


def _check_sales(hourly_sales: DataFrame) -> list[CheckResult]:
    line_count, valid_count, matched_count = hourly_sales.agg(
        coalesce_zero(F.sum("sale_count")),
        coalesce_zero(sum_where(F.col("hour_number").isNotNull(), "sale_count")),
        coalesce_zero(sum_where(F.col("state").isNotNull(), "sale_count")),
    ).first()
    return [
        CheckResult("sales_line", line_count, line_count - valid_count),
        CheckResult("known_customer", valid_count, valid_count - matched_count),
    ]
