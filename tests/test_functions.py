"""Test line format, calendar and numeric functions against plain Python. All malformed lines are synthetic."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    MAX_EPOCH,
    MIN_EPOCH,
    calendar_parts,
    first_second_from,
    to_local_epoch,
)
from tallyhouse.functions.lines import customer_fault, fold_case, sale_fault
from tallyhouse.functions.numbers import wrap_int32
from tallyhouse.functions.report_lines import CLASSIC_LAYOUT, HEADER, format_total_line
from tallyhouse.operators.parsing import parse_customers, parse_sales, parse_totals
from tallyhouse.operators.rollup import PERIOD_COLUMNS, PERIOD_SCHEMA
from tests.comparison import collect_rows
from tests.datasets import MALFORMED_CUSTOMERS, MALFORMED_SALES, frame


def apply(spark, data_type, values, column_fn):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def make_lines_df(spark, lines):
    return frame(spark, "line string", [(line,) for line in lines])


def generate_random_lines(fragments):
    rng = random.Random(0)
    fields = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 1, 2, 2, 3])))
        for _ in range(500)
    ]
    return [
        "#".join(rng.choices(fields, k=rng.choice([1, 2, 3, 3, 3, 3, 4, 5])))
        for _ in range(5000)
    ]


def test_malformed_sales_line_reports_first_validation_error(spark):
    assert apply(spark, "string", [*MALFORMED_SALES, "1#7#5"], sale_fault) == [
        *MALFORMED_SALES.values(),
        None,
    ]


def test_malformed_customer_line_reports_first_validation_error(spark):
    lines = [*MALFORMED_CUSTOMERS, "##CA"]
    assert apply(spark, "string", lines, customer_fault) == [
        *MALFORMED_CUSTOMERS.values(),
        None,
    ]


def test_parse_sales_matches_reference_parser(spark):
    lines = generate_random_lines(
        [
            "0",
            "7",
            "42",
            "+",
            "-",
            " ",
            ".",
            "x",
            "٣",
            "2147483647",
            "2147483648",
            str(MAX_EPOCH),
        ]
    )
    matches = (
        re.fullmatch(r"([+-]?[0-9]+)#([^#]*)#([+-]?[0-9]+)", line) for line in lines
    )
    sales = [(int(match[1]), match[2], int(match[3])) for match in matches if match]
    expected = Counter(
        sale
        for sale in sales
        if MIN_EPOCH <= sale[0] <= MAX_EPOCH and -(2**31) <= sale[2] < 2**31
    )
    assert 100 < expected.total() < len(sales)
    assert (
        collect_rows(
            parse_sales(make_lines_df(spark, lines)).select(
                "epoch", "cust_id", "amount"
            )
        )
        == expected
    )


def test_parse_customers_matches_reference_parser(spark):
    lines = generate_random_lines(["a", "CA", " ", '"', "é", "😀", "\t", "\u2028"])
    records = [
        [*line.split("#", 3), None][:4] for line in lines if line.count("#") >= 2
    ]
    expected = Counter(
        (*fields, fields[2][-2:]) for fields in records if len(fields[2]) >= 2
    )
    assert collect_rows(parse_customers(make_lines_df(spark, lines))) == expected


def test_classic_total_lines_round_trip(spark):
    totals = [
        ("state", "C ", None, None, None, None, -7),
        ("year", "É😀", 1, None, None, None, 0),
        ("month", "12", 2024, 12, None, None, 2**31 - 1),
        ("day", "ca", 9999, 2, 29, None, -(2**31)),
        ("hour", "CA", 1969, 12, 31, 0, 5),
    ]
    formatted_df = frame(spark, f"{PERIOD_SCHEMA}, sales bigint", totals).select(
        format_total_line(CLASSIC_LAYOUT).alias("line")
    )
    parsed_df = parse_totals(
        formatted_df.union(make_lines_df(spark, [HEADER, None, ""]))
    )
    assert collect_rows(parsed_df.select(*PERIOD_COLUMNS, "sales")) == Counter(totals)


def test_calendar_is_utc_and_proleptic_regardless_of_session_time_zone(spark):
    rng = random.Random(0)
    epochs = [
        MIN_EPOCH,
        -3601,
        -3600,
        -1,
        0,
        3599,
        MAX_EPOCH,
        *(rng.randint(MIN_EPOCH, MAX_EPOCH) for _ in range(500)),
    ]
    timestamps = [datetime(1970, 1, 1) + timedelta(seconds=epoch) for epoch in epochs]
    parts = apply(
        spark, "bigint", epochs, lambda epoch: F.array(*calendar_parts(epoch).values())
    )
    assert parts == [[ts.year, ts.month, ts.day, ts.hour] for ts in timestamps]


def test_to_local_epoch_handles_dst_transitions(spark):
    epochs = [1572768000, 1572771600, 1552211999, 1552212000]
    hours = apply(
        spark,
        "bigint",
        epochs,
        lambda epoch: calendar_parts(to_local_epoch(epoch, "America/Los_Angeles"))[
            "hour"
        ],
    )
    assert hours == [1, 1, 1, 3]


def test_timestamps_round_up_to_seconds_before_and_after_unix_epoch(spark):
    micros = [-1_000_001, -1_000_000, -1, 0, 1, 1_000_000]
    assert apply(spark, "timestamp", micros, first_second_from) == [-1, -1, 0, 0, 1, 1]


def test_wrap_int32_emulates_integer_overflow(spark):
    totals = [
        0,
        2**31 - 1,
        2**31,
        2 * (2**31 - 1),
        -(2**31),
        -(2**31) - 1,
        5 * 2**32 + 3,
    ]
    assert apply(spark, "bigint", totals, wrap_int32) == [
        0,
        2**31 - 1,
        -(2**31),
        -2,
        -(2**31),
        2**31 - 1,
        3,
    ]


def test_fold_case_lowercases_only_ascii_letters(spark):
    assert apply(spark, "string", ["FIRM 1", "ÉMILE", "İI", ""], fold_case) == [
        "firm 1",
        "Émile",
        "İi",
        "",
    ]
