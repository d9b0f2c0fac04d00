"""End-to-end tests for the text report. Customers, addresses and malformed lines are synthetic."""

import gzip
import random

import pytest

from tallyhouse.functions.report_lines import CORRECTED_LAYOUT, HEADER
from tallyhouse.plans.reports.input_checks import CHECK_NAMES, CheckResult, ChecksFailed
from tallyhouse.plans.reports.text_report import sales_report_strict, write_report
from tallyhouse.session import configured
from tallyhouse.sources.text import read_numbered_lines
from tests.comparison import snapshot_mtimes, read_output_lines
from tests.datasets import write_tables, write_text
from tests.worked_example import CUSTOMERS, EXPECTED_REPORT, SALES


@pytest.fixture
def output(tmp_path):
    return tmp_path / "report"


@pytest.fixture
def report(spark, tmp_path, output):
    def run_report(customers=CUSTOMERS, sales=SALES, **options):
        input_dirs = write_text(tmp_path / "customers", customers), write_text(
            tmp_path / "sales", sales
        )
        return write_report(spark, *input_dirs, str(output), **options)

    return run_report


def test_worked_example_matches_expected_report(report, output):
    checks = report(required=CHECK_NAMES)
    assert read_output_lines(output) == EXPECTED_REPORT
    assert checks == [
        CheckResult("customer_line", 4, 0),
        CheckResult("sales_line", 11, 0),
        CheckResult("known_customer", 11, 0),
    ]


def test_input_order_and_duplicate_customers_do_not_affect_report(
    report, output, without_broadcasts
):
    report(
        [*CUSTOMERS[::-1], *CUSTOMERS, "123#AAA Inc#An earlier address AZ"],
        SALES[::-1],
        required=CHECK_NAMES,
    )
    assert read_output_lines(output) == EXPECTED_REPORT


def test_multi_file_report_is_globally_sorted_with_one_header(
    spark, report, output, many_tasks
):
    rng = random.Random(0)
    report(
        sales=[
            f"{rng.randrange(10**8)}#{rng.choice([123, 456, 789])}#{rng.randint(-9, 99)}"
            for _ in range(2000)
        ]
    )
    lines = read_output_lines(output)
    assert len(list(output.glob("part-*"))) == 16
    assert lines == [HEADER, *sorted(set(lines) - {HEADER})]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert sorted(read_numbered_lines(spark, str(output)).collect()) == list(
            enumerate(lines, start=1)
        )


def test_classic_layout_wraps_sums_to_int32_and_has_seven_field_year_lines(
    report, output
):
    report(sales=["0#123#2147483647"] * 2)
    assert read_output_lines(output)[1:3] == ["CA#####-2", "CA#1970#####-2"]


def test_corrected_layout_has_exact_sums_and_six_fields(report, output):
    report(sales=["0#123#2147483647"] * 2, layout=CORRECTED_LAYOUT)
    assert read_output_lines(output)[1:3] == [
        "CA#####4294967294",
        "CA#1970####4294967294",
    ]
    assert {line.count("#") for line in read_output_lines(output)} == {5}


def test_repeated_dst_hour_is_aggregated_into_one_line(report, output):
    report(sales=["1572768000#123#1", "1572771600#123#2"], zone="America/Los_Angeles")
    assert read_output_lines(output)[-2:] == ["CA#2019#11#3##3", "CA#2019#11#3#1#3"]


def test_rejected_lines_are_excluded_counted_and_logged(report, output, caplog):
    checks = report(
        [*CUSTOMERS, "999#Short#A"],
        [*SALES, "", "1#123#1.5", "1#999#1", "1#0123#1", "1#123 #1"],
    )
    assert read_output_lines(output) == EXPECTED_REPORT
    assert checks == [
        CheckResult("customer_line", 5, 1),
        CheckResult("sales_line", 16, 2),
        CheckResult("known_customer", 14, 3),
    ]
    assert "known_customer: 3 of 14 lines failed" in caplog.text


@pytest.mark.parametrize(
    ("check", "customers", "sales"),
    [
        ("customer_line", ["3#n"], []),
        ("sales_line", [], [""]),
        ("known_customer", [], ["1454284800#999#1"]),
    ],
)
def test_strict_run_fails_on_one_invalid_line_before_writing(
    report, output, check, customers, sales
):
    with pytest.raises(
        ChecksFailed, match=rf"written; {check}: 1 of \d+ lines failed$"
    ):
        report(CUSTOMERS + customers, SALES + sales, required=CHECK_NAMES)
    assert not output.exists()


def test_existing_output_directory_raises_and_is_not_modified(report, output):
    original_mtimes = snapshot_mtimes(write_text(output, ["an earlier report"]))
    with pytest.raises(FileExistsError):
        report()
    assert snapshot_mtimes(output) == original_mtimes


def test_unknown_check_name_raises(report):
    with pytest.raises(ValueError, match="sale_line"):
        report(required=["sale_line"])


def test_reads_gzip_files_and_crlf_line_endings(report, tmp_path, output):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "more.txt.gz").write_bytes(
        gzip.compress("\r\n".join(SALES[4:]).encode())
    )
    report(sales=SALES[:4], required=CHECK_NAMES)
    assert read_output_lines(output) == EXPECTED_REPORT


@pytest.mark.parametrize(("start", "published"), [("", True), ("\ufeff", False)])
def test_strict_job_publishes_only_when_inputs_are_valid(
    spark, tmp_path, output, start, published
):
    sales = [
        (line_id, "file", 0, line)
        for line_id, line in enumerate([start + SALES[0], *SALES[1:]])
    ]
    data_dir = write_tables(
        tmp_path / "tables", sales_text=sales, customer_text=list(enumerate(CUSTOMERS))
    )
    assert [
        row.published
        for row in sales_report_strict(spark, data_dir, str(output)).collect()
    ] == [published] * 3
    assert read_output_lines(output) == (EXPECTED_REPORT if published else [])
