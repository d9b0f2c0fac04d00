"""Builders for small test datasets. All names, addresses and malformed lines are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import DAY, HOUR, MAX_EPOCH, MIN_EPOCH
from tallyhouse.functions.report_lines import HEADER
from tallyhouse.operators.parsing import parse_sales
from tallyhouse.sources.tables import SCHEMAS

SECOND = 1_000_000
NEW_YEAR_2024 = 1704067200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

_IDS = [
    "7",
    "007",
    "7 ",
    " 7",
    "K7",
    "k7",
    "",
    "é",
    "😀",
    "\uffff",
    "NULL",
    *(f"c{i}" for i in range(40)),
]
_UNKNOWN_IDS = ["GUEST", "new1", "new2", "short", "07", "C1", "c2 ", "0c3"]
_STATES = [
    "CA",
    "ca",
    "CA",
    "NY",
    "NF",
    "AZ",
    "A ",
    " A",
    "  ",
    "12",
    "..",
    "a/",
    '",',
    '\\"',
    "É😀",
    "É\uffff",
    "%2",
]
_AMOUNTS = [
    "5",
    "5",
    "+5",
    "005",
    "-5",
    "-5",
    "0",
    "-0",
    "70",
    "-70",
    "4095",
    "4096",
    "2147483647",
    "-2147483648",
]
# Both ends of the supported range, the Gregorian cutover, the Unix epoch, a leap day and both US DST transitions.
_BASE_EPOCHS = [
    MIN_EPOCH + DAY,
    -12219292800,
    0,
    NEW_YEAR_2024,
    1709164800,
    1710064800,
    1730624400,
    MAX_EPOCH - 40 * DAY,
]
_EPOCH_OFFSETS = [
    0,
    0,
    1,
    -1,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
    7 * HOUR,
    6 * DAY,
    7 * DAY,
    30 * DAY,
    30 * DAY + 1,
]
_DELAYS = [
    -1,
    0,
    0,
    1,
    HOUR * SECOND,
    72 * HOUR * SECOND,
    72 * HOUR * SECOND + 1,
    73 * HOUR * SECOND,
]

MALFORMED_SALES = {
    None: "empty",
    "": "empty",
    "   ": "too_few_fields",
    "1#7": "too_few_fields",
    "1,7,5": "too_few_fields",
    "##": "bad_epoch",
    "epoch#cust_id#amount": "bad_epoch",
    " 1#7#5": "bad_epoch",
    "1.0#7#5": "bad_epoch",
    "١#7#5": "bad_epoch",
    f"{MAX_EPOCH + 1}#7#5": "bad_epoch",
    f"{MIN_EPOCH - 1}#7#x": "bad_epoch",
    "9223372036854775807#7#5": "bad_epoch",
    "99999999999999999999#7#5": "bad_epoch",
    "1#7#": "bad_amount",
    "1#7#+": "bad_amount",
    "1#7#5 ": "bad_amount",
    "1#7#5\t": "bad_amount",
    "1#7#5\u2028": "bad_amount",
    "1#7#5#": "bad_amount",
    "1#7#5#5": "bad_amount",
    "1#7#12.5": "bad_amount",
    "1#7#2e3": "bad_amount",
    "1#7#−5": "bad_amount",
    "1#7#2147483648": "bad_amount",
    "1#7#-2147483649": "bad_amount",
}
MALFORMED_CUSTOMERS = {
    None: "empty",
    "": "empty",
    "new1": "too_few_fields",
    "c1#Name": "too_few_fields",
    "short#Name#A#12345": "short_address",
    "short#Name#😀": "short_address",
    "short#Name##1 Elm St CA": "short_address",
}


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Timestamps are microseconds since the Unix epoch."""
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name])
        for column, type_name in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, with size statistics available to the planner."""
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def make_sales_df(spark: SparkSession, *sales: tuple[int, str, int]) -> DataFrame:
    """Create a parsed sales DataFrame from ``(epoch, cust_id, amount)`` tuples, with line ids starting at 0."""
    lines = enumerate("#".join(map(str, sale)) for sale in sales)
    return parse_sales(frame(spark, "line_id bigint, line string", lines))


def make_states_df(spark: SparkSession, **states: str) -> DataFrame:
    """Create a lookup DataFrame that maps each customer id to the given state."""
    return frame(spark, "cust_id string, state string", states.items())


def write_text(folder: Path, lines: Iterable[str], name: str = "lines.txt") -> str:
    """Write a text file to a folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def write_feed_file(folder: Path, table: str, rows: Iterable[tuple]) -> str:
    """Add a Parquet file with an input table's schema to a folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to a data folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write a dataset with ties, duplicates, boundary values and malformed records.

    The data is skewed: one customer accounts for a third of the rows.
    """
    rng = random.Random(seed)
    sales = _generate_sales(rng, range(3000))
    return write_tables(
        folder,
        sales_text=sales,
        sales_delta_text=_generate_sales(rng, range(2990, 3100), _BASE_EPOCHS[2:5])
        + [row for row in sales[:9] if row[0] < 2990],
        customer_text=list(enumerate(_generate_customers(rng))),
        customer_update_text=_generate_updates(rng),
        report_archive_text=_generate_archive(rng),
        state_zones=[
            ("CA", "West", "America/Los_Angeles"),
            ("AZ", "West", "Nowhere/Else"),
            ("NF", None, "America/St_Johns"),
            ("NY", "East", None),
            ("TX", "South", "America/Chicago"),
        ],
        orders=_generate_priced_facts(rng),
        lineitem=_generate_priced_facts(rng),
        events=_generate_priced_facts(rng),
        customer=[(1, 0), (2, 1), (3, 9), (4, None)],
        supplier=[(1, 1), (2, 1), (3, None)],
        nation=[(0, "NORTH"), (1, "SOUTH")],
    )


def write_dense_tables(folder: Path, seed: int = 1) -> str:
    """Write two weeks of sales at half-hour intervals.

    The data is dense enough that hourly windows, visits and allowed lateness span any batch boundary.
    """
    rng = random.Random(seed)
    base_epochs = range(NEW_YEAR_2024, NEW_YEAR_2024 + 14 * DAY, HOUR // 2)
    sales, updates = [], []
    for line_id in range(3000):
        epoch = rng.choice(base_epochs) + rng.choice([0, 0, 0, 1])
        cust_id = rng.choice(["c0", "c1", f"c{rng.randrange(20)}"])
        delay = rng.choice([*_DELAYS, rng.randrange(80) * HOUR * SECOND])
        sales.append(
            (
                line_id,
                "file",
                epoch * SECOND + delay,
                f"{epoch}#{cust_id}#{rng.choice([*_AMOUNTS, 'x'])}",
            )
        )
    for line_id in range(40):
        changed_at, received_at = (
            rng.choice(base_epochs[::48]) * SECOND for _ in range(2)
        )
        updates.append(
            (
                line_id,
                changed_at,
                received_at,
                f"c{rng.randrange(18)}#Moved#9 New St {rng.choice(_STATES)}",
            )
        )
    return write_tables(
        folder,
        sales_text=sales + rng.choices(sales, k=300),
        customer_text=[(i, f"c{i}#Firm#1 Elm St {_STATES[i]}") for i in range(5)],
        customer_update_text=updates + updates[:5],
    )


def _random_epoch(rng: random.Random, base_epochs: list[int] = _BASE_EPOCHS) -> int:
    return (
        rng.choice(base_epochs)
        + rng.choice(_EPOCH_OFFSETS)
        + rng.choice(_EPOCH_OFFSETS[:-2])
    )


def _random_customer_id(rng: random.Random) -> str:
    return "c0" if rng.random() < 1 / 3 else rng.choice(_IDS[:-5] + _UNKNOWN_IDS)


def _generate_sales(
    rng: random.Random, line_ids: range, base_epochs: list[int] = _BASE_EPOCHS
) -> list[tuple]:
    rows = []
    for line_id in line_ids:
        epoch = _random_epoch(rng, base_epochs)
        line = f"{epoch}#{_random_customer_id(rng)}#{rng.choice(_AMOUNTS)}"
        if rng.random() < 0.03:
            line = rng.choice(
                [*MALFORMED_SALES, f"{MIN_EPOCH}#c1#1", f"+000{MAX_EPOCH}#c1#1"]
            )
        rows.append(
            (
                line_id,
                f"file {rng.randrange(150)}",
                epoch * SECOND + rng.choice(_DELAYS),
                line,
            )
        )
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_customers(rng: random.Random) -> list[str | None]:
    lines = [
        f"{cust_id}#Firm {cust_id}#1 Elm St {rng.choice(_STATES)}"
        for cust_id in _IDS + rng.choices(_IDS, k=15)
    ]
    lines = [line + rng.choice(["", "#", "#12345", "#a#b"]) for line in lines]
    lines += [f"c0#Firm c0#1 Elm St {state}" for state in ("CA", "CA", "A ")]
    linked_ids = [f"link{i}" for i in range(60)] + ["c5"]
    rng.shuffle(linked_ids)
    for i, (left_id, right_id) in enumerate(zip(linked_ids, linked_ids[1:])):
        lines += [
            f"{left_id}#Twin {i}#2 Oak St 00",
            f"{right_id}# TWIN {i} # 2 oak st 00",
        ]
    lines += [f"anonymous{i}#No Name#Withheld ??" for i in range(30)]
    lines += [
        "e1#Émile#3 Ash St NY",
        "e2#émile#3 Ash St NY",
        "t1#\tTab#4 Fir St NY",
        "t2#Tab#4 Fir St NY",
    ]
    lines += [
        "b1# #5 Yew St NY",
        "b2# #5 Yew St NY",
        "b3#Blank#  ",
        "b4#Blank#  ",
        "s1#A#B Ltd#6 Box St NY",
    ]
    return lines + list(MALFORMED_CUSTOMERS)


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for line_id in range(300):
        changed_at = (
            None
            if rng.random() < 0.1
            else _random_epoch(rng) * SECOND + rng.choice([0, 0, 1, -1])
        )
        cust_id = (
            "c0" if rng.random() < 1 / 3 else rng.choice(_IDS[:20] + _UNKNOWN_IDS[1:4])
        )
        line = f"{cust_id}#Moved#9 New St {rng.choice(_STATES[:6])}"
        if rng.random() < 0.05:
            line = rng.choice(list(MALFORMED_CUSTOMERS))
        rows.append(
            (
                line_id,
                changed_at,
                _random_epoch(rng, _BASE_EPOCHS[2:]) * SECOND + rng.choice([0, 0, 1]),
                line,
            )
        )
    return rows + rng.choices(rows, k=30)


def _generate_archive(rng: random.Random) -> list[tuple]:
    invalid_lines = [
        None,
        "",
        HEADER,
        "CA#2019####5",
        "CA######5",
        "C#####5",
        "CA#####2147483648",
        "CA#12345#####5",
    ]
    rows = [
        (9, 1, 1, HEADER),
        (9, 1, 2, "CA#####5"),
        (9, 1, 3, "CA#2019#####5"),
        (9, 2, 1, None),
        (8, 1, 7, HEADER),
    ]
    for report_id, edition in [(1, 1), (1, 2), (1, 5), (2, 3), (3, -1), (3, 0)]:
        line_no = rng.choice([-3, 1, 65500])
        for position in range(120):
            depth = rng.randrange(5)
            date_parts = [
                rng.choice(["1", "01", "2024", "0"]) for _ in range(depth)
            ] + [""] * (4 - depth + (depth == 1))
            line = "#".join(
                [
                    rng.choice(["CA", "ca", "É😀", "É\uffff"]),
                    *date_parts,
                    rng.choice([*_AMOUNTS, "-2"]),
                ]
            )
            if position == 0 or rng.random() < 0.1:
                line = rng.choice([HEADER, rng.choice(invalid_lines)])
            rows.append((report_id, edition, line_no, line))
            line_no += rng.choice([1, 1, 1, 70000])
    return rows + [
        (7, 1, 1, "CA#####-2"),
        (7, 1, 2, "CA#1#####2147483647"),
        (7, 1, 3, "CA#2#####2147483647"),
    ]


def _generate_priced_facts(rng: random.Random) -> list[tuple]:
    prices = [1.25, 100.5, -3.0, 0.0, None, float("nan"), float("inf"), float("-inf")]
    timestamps = [
        None,
        *(
            datetime(2024, 3, 10) + timedelta(hours=hours)
            for hours in (0, 2, 2.5, 30, 9000)
        ),
    ]
    return [
        (rng.choice([1, 2, 3, 4, 5, None]), rng.choice(prices), rng.choice(timestamps))
        for _ in range(200)
    ]
