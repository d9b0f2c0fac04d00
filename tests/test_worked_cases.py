"""Tests for job-specific business rules, using small synthetic inputs and hand-calculated expected results."""

from collections import Counter

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.functions.calendar import DAY, HOUR
from tallyhouse.functions.report_lines import HEADER
from tests.comparison import collect_rows
from tests.datasets import SECOND, write_tables

YEAR = 365 * DAY


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(
        name,
        sales=(),
        customers=("a#Ann#CA", "b#Bo#CA", "c#Cy#CA", "d#Di#CA"),
        **tables,
    ):
        tables.setdefault(
            "sales_text",
            [(line_id, "file", 0, line) for line_id, line in enumerate(sales)],
        )
        return collect_rows(
            get_all_jobs()[name](
                spark,
                write_tables(
                    tmp_path, customer_text=list(enumerate(customers)), **tables
                ),
            )
        )

    return run_job


def test_sales_bridge_breaks_down_yearly_change_by_customer(result_of):
    sales = [
        "0#a#10",
        "0#b#20",
        "0#c#40",
        f"{YEAR}#a#15",
        f"{YEAR}#b#12",
        f"{YEAR}#d#100",
    ]
    assert result_of("yearly_sales_bridge", sales) == Counter(
        [
            ("CA", 1970, 0, 70, 0, 0, 0, 70),
            ("CA", 1971, 70, 100, -40, 5, -8, 127),
            ("CA", 1972, 127, 0, -127, 0, 0, 0),
        ]
    )


def test_initial_monthly_total_includes_sales_received_by_third_of_next_month(
    result_of,
):
    feb_4_cutoff = 34 * DAY * SECOND
    rows = [(1, "f", feb_4_cutoff - 1, "0#a#-40"), (2, "f", feb_4_cutoff, "0#a#10")]
    rows.append((3, "f", YEAR * SECOND, f"{31 * DAY}#a#7"))
    assert result_of("month_end_revisions", sales_text=rows) == Counter(
        [("CA", 1970, 1, -40, -30, 1, 0.25), ("CA", 1970, 2, 0, 7, 1, None)]
    )


def test_orphan_id_gets_suggestion_only_for_unique_match(result_of):
    customers = ["K7#Kay#NY", "8#Eve#CA", "08#Ivy#TX"]
    sales = ["0# k7#1", "0# k7#2", "0#008#4", "0#K7#8", "0#nobody#16", "0#000#32"]
    assert result_of("orphan_id_suggestions", sales, customers) == Counter(
        [(" k7", 2, 3, 1, "K7", "NY"), ("008", 1, 4, 2, None, None)]
    )


def test_migration_flows_count_only_state_changes(result_of):
    lines = ["a#Ann#NY", "a#Ann#NY", "a#Ann#CA", "a#Ann#NY", "b#Bo#NY", "new#Ned#TX"]
    updates = [(i, i, 0, line) for i, line in enumerate(lines)] + [
        (9, YEAR * SECOND, 0, "new#Ned#CA")
    ]
    assert result_of("state_migration_flows", customer_update_text=updates) == Counter(
        [(1970, "CA", "NY", 3, 2), (1970, "NY", "CA", 1, 1), (1971, "TX", "CA", 1, 1)]
    )


def test_overstatement_counts_only_redelivered_rows(result_of):
    rows = [(1, "f", 0, f"{HOUR}#a#5")] * 3 + [
        (2, "f", 0, f"{HOUR}#a#5"),
        (3, "f", 0, "0#a#9"),
    ]
    assert result_of(
        "redelivery_overstatement", sales_text=rows + [(4, "f", 0, "0#stranger#1")] * 2
    ) == Counter(
        [
            ("state", "CA", None, None, None, None, 2, 10),
            ("year", "CA", 1970, None, None, None, 2, 10),
            ("month", "CA", 1970, 1, None, None, 2, 10),
            ("day", "CA", 1970, 1, 1, None, 2, 10),
            ("hour", "CA", 1970, 1, 1, 1, 2, 10),
        ]
    )


def test_report_repair_aggregates_last_line_per_hour_of_latest_edition(result_of):
    lines = [
        "CA#####-3",
        "CA#2020#1#2#9#1",
        "stray",
        "CA#2020#1#2#10#2000000000",
        "CA#2020#1#2#9#2000000001",
    ]
    archive = [
        (7, 1, 1, "NY#2020#1#1#0#5"),
        *((7, 2, line_number, line) for line_number, line in enumerate(lines)),
    ]
    expected = [
        HEADER,
        "CA#####4000000001",
        "CA#2020####4000000001",
        "CA#2020#1###4000000001",
    ]
    expected += [
        "CA#2020#1#2##4000000001",
        "CA#2020#1#2#10#2000000000",
        "CA#2020#1#2#9#2000000001",
    ]
    assert result_of("archive_report_repair", report_archive_text=archive) == Counter(
        (7, line_number, line) for line_number, line in enumerate(expected, 1)
    )


def test_weekly_rollup_uses_iso_week_year(result_of):
    # An ISO week belongs to the year of its Thursday, and 1970-01-01 was a Thursday.
    assert result_of(
        "sales_rollup_by_week", [f"{-4 * DAY}#a#1", f"{-3 * DAY}#a#2", "0#b#4"]
    ) == Counter(
        [
            ("state", "CA", None, None, None, 3, 7),
            ("week_year", "CA", 1969, None, None, 1, 1),
            ("week", "CA", 1969, 52, None, 1, 1),
            ("weekday", "CA", 1969, 52, 7, 1, 1),
            ("week_year", "CA", 1970, None, None, 2, 6),
            ("week", "CA", 1970, 1, None, 2, 6),
            ("weekday", "CA", 1970, 1, 1, 1, 2),
            ("weekday", "CA", 1970, 1, 4, 1, 4),
        ]
    )


def test_state_repair_uses_address_then_falls_back_to_unambiguous_postcode(result_of):
    customers = [
        "1#A#CA#11111",
        "2#B#CA#x#11111",
        "3#C#NY#11111",
        "4#D#CA#22222",
        "5#E#NY#22222",
    ]
    customers += [
        "word#F#CA St ny 12#11111",
        "post#G#Elm St#123456#11111",
        "tie#H#Oak St#22222",
    ]
    zones = [("CA", None, None), ("NY", None, None)]
    assert result_of(
        "customer_state_repair", ["0#post#5", "0#post#2"], customers, state_zones=zones
    ) == Counter(
        [
            ("word", "12", "NY", "address", 0, 0),
            ("post", "St", "CA", "postcode", 2, 7),
            ("tie", "St", None, "none", 0, 0),
        ]
    )
