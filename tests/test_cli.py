"""CLI tests that run in the shared test SparkSession. The invalid lines are synthetic."""

import pytest

from tallyhouse import cli
from tallyhouse.catalog import get_all_jobs
from tallyhouse.plans.maintenance.customer_lookup import LOOKUP
from tallyhouse.plans.maintenance.kept_totals import STORED_TOTALS
from tallyhouse.plans.reports.monthly_reports import MANIFEST
from tallyhouse.streaming.hourly_close import CLOSED_HOURS
from tallyhouse.streaming.monitor import FEED_DAYS
from tallyhouse.streaming.orphans import SETTLED_SALES
from tallyhouse.streaming.sales import INGESTED_SALES, LIVE_TOTALS
from tallyhouse.streaming.visits import VISITS
from tests.comparison import read_output_lines
from tests.datasets import write_feed_file, write_text
from tests.worked_example import CUSTOMERS, EXPECTED_REPORT, SALES


@pytest.fixture
def run(spark, monkeypatch, tmp_path, store, small_dir):
    """Return a CLI runner that replaces uppercase placeholders with test directory paths."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    paths = {
        "CUSTOMERS": write_text(tmp_path / "customers", CUSTOMERS),
        "SALES": write_text(tmp_path / "sales", [*SALES, "0#999#1"]),
        "FEED": write_feed_file(
            tmp_path / "feed",
            "sales_text",
            [(1, "f", 0, "0#123#1"), (2, "f", 0, "0#999#1")],
        ),
        "UPDATES": write_feed_file(
            tmp_path / "updates",
            "customer_update_text",
            [(1, 0, 0, "999#New#Elm St TX")],
        ),
        "OUTPUT": str(tmp_path / "output"),
        "STORE": store.folder.path,
        "TABLES": small_dir,
    }
    return lambda command: cli.main([paths.get(arg, arg) for arg in command.split()])


def test_report_does_not_overwrite_existing_output(run, tmp_path, caplog):
    assert run("report CUSTOMERS SALES OUTPUT --require sales_line") == 0
    assert run("report CUSTOMERS SALES OUTPUT --corrected") == 1
    assert "already exists" in caplog.text
    assert read_output_lines(tmp_path / "output") == EXPECTED_REPORT


def test_strict_report_fails_and_logs_failed_check(run, tmp_path, caplog):
    assert run("report CUSTOMERS SALES OUTPUT --strict") == 1
    assert "no report written; known_customer: 1 of 12 lines failed" in caplog.text
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "command", ["totals", "state-reports", "monthly-reports", "merge"]
)
def test_report_commands_log_dropped_lines_and_support_strict_mode(
    run, tmp_path, caplog, command
):
    arguments = f"{command} CUSTOMERS SALES OUTPUT {'january' * (command == 'merge')}"
    assert run(f"{arguments} --strict") == 1 and not (tmp_path / "output").exists()
    caplog.clear()
    assert run(arguments) == 0 and "known_customer: 1 of 12 lines failed" in caplog.text


def test_report_can_use_stored_buyers_instead_of_customer_master(run, tmp_path):
    assert run("report STORE SALES OUTPUT --buyers") == 1
    assert run("buyers CUSTOMERS SALES STORE") == 0
    assert run("report STORE SALES OUTPUT --buyers") == 0
    assert read_output_lines(tmp_path / "output") == EXPECTED_REPORT


def test_state_reports_use_requested_time_zone(run, tmp_path):
    assert run("state-reports CUSTOMERS SALES OUTPUT --zone America/Anchorage") == 0
    assert (
        read_output_lines(tmp_path / "output" / "report=AK")[-1]
        == "AK#2016#7#31#19#123458"
    )


def test_totals_registers_queryable_view(spark, run):
    assert run("totals CUSTOMERS SALES STORE --view sales_totals") == 0
    assert spark.sql(
        "SELECT sales FROM sales_totals WHERE grain = 'state' AND state = 'AL'"
    ).collect() == [(617289,)]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("monthly-reports CUSTOMERS SALES STORE", MANIFEST, 4),
        ("merge CUSTOMERS SALES STORE january", STORED_TOTALS, 25),
        ("deliver CUSTOMERS FEED UPDATES STORE 1970", STORED_TOTALS, 10),
        ("stream-totals CUSTOMERS SALES STORE", LIVE_TOTALS, 25),
        ("stream-ingest CUSTOMERS FEED STORE", INGESTED_SALES, 2),
        ("stream-lookup CUSTOMERS UPDATES STORE", LOOKUP, 5),
        ("stream-hours CUSTOMERS FEED STORE --end", CLOSED_HOURS, 1),
        ("stream-visits FEED STORE --end", VISITS, 2),
        ("stream-monitor FEED STORE --end", FEED_DAYS, 1),
        ("stream-orphans CUSTOMERS FEED UPDATES STORE --end", SETTLED_SALES, 1),
    ],
)
def test_command_populates_target_table(run, store, command, table, rows):
    assert run(command) == 0
    assert store.read(table).count() == rows


def test_compact_merges_streaming_writes(run, store):
    assert run("stream-monitor FEED STORE --end") == run("compact STORE") == 0
    assert (store.read(FEED_DAYS).count(), len(store.live_writes(FEED_DAYS))) == (1, 1)


def test_run_executes_job_by_name(spark, run, tmp_path, store):
    assert run("run ingest_customers TABLES --target STORE --result OUTPUT") == 0
    assert (
        store.has("customers")
        and "state" in spark.read.parquet(str(tmp_path / "output")).columns
    )


def test_run_passes_options_to_job(spark, run, tmp_path):
    assert (
        run("run daily_sales_forecast TABLES --cutoff 2024-02-28 --result OUTPUT") == 0
    )
    dates = {
        str(row.sale_date)
        for row in spark.read.parquet(str(tmp_path / "output")).collect()
    }
    assert dates == {"2024-02-28", "2024-02-29"}


def test_jobs_lists_each_job_with_description(run, capsys):
    assert run("jobs") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_jobs()) and all(descriptions.values())


@pytest.mark.parametrize(
    "command",
    [
        "run no_such_job TABLES",
        "run peak_hours TABLES --target STORE",
        "stream-visits FEED STORE --end --interval 1m",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
