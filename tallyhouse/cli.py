"""Sales totals by state and calendar period, from #-delimited customer and sales text."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import get_all_jobs
from tallyhouse.functions.report_lines import CLASSIC_LAYOUT, CORRECTED_LAYOUT
from tallyhouse.operators.parsing import parse_customers, parse_sales
from tallyhouse.operators.states import customer_states
from tallyhouse.plans.audits.figures import OutOfBalance
from tallyhouse.plans.loads.compaction import restore_file
from tallyhouse.plans.loads.enriched import (
    TRANSACTING_CUSTOMERS,
    get_transacting_customer_states,
)
from tallyhouse.plans.loads.ingest import MALFORMED_SALES
from tallyhouse.plans.maintenance.customer_lookup import UPDATE_LOG
from tallyhouse.plans.maintenance.cycle import apply_delivery
from tallyhouse.plans.maintenance.kept_totals import (
    OtherSales,
    booking_states,
    is_merged,
    merge_hourly_totals,
)
from tallyhouse.plans.reports.input_checks import (
    CHECK_NAMES,
    ChecksFailed,
    checked_hours,
)
from tallyhouse.plans.reports.monthly_reports import publish_monthly_reports
from tallyhouse.plans.reports.release import publish_release
from tallyhouse.plans.reports.state_reports import write_state_reports
from tallyhouse.plans.reports.text_report import write_report
from tallyhouse.plans.reports.totals import create_totals_view, publish_totals
from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.text import read_lines, require_absent, write_sorted_lines
from tallyhouse.streaming.closing import UNTIMELY_SALES
from tallyhouse.streaming.customer_lookup import start_lookup_updates
from tallyhouse.streaming.feeds import read_feed, read_text_feed
from tallyhouse.streaming.hourly_close import (
    CLOSED_HOURS,
    end_hourly_close,
    start_hourly_close,
)
from tallyhouse.streaming.monitor import (
    FEED_DAYS,
    UNCOUNTED_LINES,
    end_monitor,
    start_monitor,
)
from tallyhouse.streaming.orphans import SETTLED_SALES, end_resolution, start_resolution
from tallyhouse.streaming.sales import INGESTED_SALES, start_ingest, start_totals
from tallyhouse.streaming.sink import await_termination
from tallyhouse.streaming.visits import VISITS, end_visits, start_visits

log = logging.getLogger("tallyhouse")

_ARGUMENTS = {
    "customers": {"help": "folder of customer text files"},
    "sales": {"help": "folder of sales text files"},
    "sales_feed": {"help": "folder where Parquet files of sales lines arrive"},
    "update_feed": {"help": "folder where Parquet files of customer updates arrive"},
    "output": {"help": "folder to create"},
    "store": {"help": "folder that keeps this job's tables from one run to the next"},
    "delivery": {
        "help": "name by which this delivery is recognised if it is merged again"
    },
    "year": {
        "type": int,
        "help": "the year that this delivery's figures are filed under",
    },
    "file_name": {"help": "name under which the file was delivered"},
    "job": {"help": "a name from the jobs command"},
    "data_dir": {"help": "folder of input tables"},
    "--corrected": {
        "action": "store_true",
        "help": "six fields on every line, and sums that do not wrap",
    },
    "--zone": {"help": "time zone of the calendar, such as America/Chicago"},
    "--buyers": {
        "action": "store_true",
        "help": "customers is a store that the buyers command filled for these sales",
    },
    "--strict": {
        "action": "store_true",
        "help": "write nothing unless every check passes",
    },
    "--require": {
        "action": "append",
        "choices": CHECK_NAMES,
        "help": "write nothing unless this check passes",
    },
    "--view": {"help": "name of a catalog view to point at the new table"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of this size (default: in one)",
    },
    "--end": {
        "action": "store_true",
        "help": "no more files will come: close everything that is still open",
    },
    "--target": {
        "help": "where a job that writes keeps its tables or text (default: scratch space)"
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "first day, as YYYY-MM-DD, that a model does not learn from",
    },
    "--horizon-days": {
        "type": int,
        "help": "how long a customer must stay away to count as lapsed",
    },
    "--deliveries": {
        "type": int,
        "help": "in how many pieces a stream replays the tables",
    },
    "--result": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}
# Options of the run command that are forwarded to the job.
_JOB_OPTIONS = ("target", "zone", "cutoff", "horizon_days", "deliveries")
_APPENDED_TABLES = (
    CLOSED_HOURS,
    FEED_DAYS,
    INGESTED_SALES,
    MALFORMED_SALES,
    SETTLED_SALES,
    UNCOUNTED_LINES,
    UNTIMELY_SALES,
    UPDATE_LOG,
    VISITS,
)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sorted text report of sales by state, year, month, day and hour."""
    layout = CORRECTED_LAYOUT if args.corrected else CLASSIC_LAYOUT
    customers = _resolve_customers(spark, args)
    zone = _get_timezone(args)
    write_report(
        spark,
        customers,
        args.sales,
        args.output,
        layout=layout,
        zone=zone,
        required=_get_required_checks(args),
    )


def state_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one text report per state, in chronological order."""
    require_absent(spark, args.output)
    with _open_hourly_totals(spark, args) as hourly_totals:
        write_state_reports(hourly_totals, args.output)


def monthly_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a text report for each month that does not have one yet."""
    with _open_hourly_totals(spark, args) as hourly_totals:
        publish_monthly_reports(Store(spark, args.store), hourly_totals)


def totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the typed table of totals at state, year, month, day and hour grain."""
    with _open_hourly_totals(spark, args) as hourly_totals:
        publish_totals(Folder(spark, args.store), hourly_totals)
    if args.view:
        create_totals_view(Folder(spark, args.store), args.view)


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the totals table, the state reports and the monthly reports together, after validating them."""
    publish_release(
        spark, args.customers, args.sales, args.store, _get_timezone(args), args.strict
    )


def buyers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a state lookup limited to customers with sales, for the commands that accept --buyers."""
    sales = parse_sales(read_lines(spark, args.sales))
    Store(spark, args.store).publish(
        TRANSACTING_CUSTOMERS,
        get_transacting_customer_states(sales, _read_customer_states(spark, args)),
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently merge a sales delivery into the stored totals."""
    store = Store(spark, args.store)
    if not is_merged(store, args.delivery):
        with _open_hourly_totals(
            spark, args, partial(booking_states, store)
        ) as hourly_totals:
            merge_hourly_totals(store, hourly_totals, args.delivery)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently load a delivery of sales and customer updates into the reporting cycle's store."""
    sales = spark.read.schema(SCHEMAS["sales_text"]).parquet(args.sales_feed)
    updates = spark.read.schema(SCHEMAS["customer_update_text"]).parquet(
        args.update_feed
    )
    apply_delivery(
        Store(spark, args.store),
        args.year,
        sales,
        updates,
        _read_customer_states(spark, args),
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the lines of one source file from the monthly archives."""
    require_absent(spark, args.output)
    write_sorted_lines(
        restore_file(Folder(spark, args.store), args.file_name),
        args.output,
        ["line_no"],
    )


def stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append incoming sales to a typed table."""
    feed = read_feed(spark, args.sales_feed, "sales_text", args.batch_bytes)
    with cached(_read_customer_states(spark, args), keep_partitions=True) as states:
        await_termination(
            start_ingest(Store(spark, args.store), feed, states, args.interval)
        )


def stream_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge incoming sales text files into the stored totals."""
    feed = read_text_feed(spark, args.sales, args.batch_bytes)
    with cached(_read_customer_states(spark, args), keep_partitions=True) as states:
        await_termination(
            start_totals(Store(spark, args.store), feed, states, args.interval)
        )


def stream_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply incoming customer updates to the stored customer-to-state lookup."""
    feed = read_feed(spark, args.update_feed, "customer_update_text", args.batch_bytes)
    await_termination(
        start_lookup_updates(
            Store(spark, args.store),
            feed,
            _read_customer_states(spark, args),
            args.interval,
        )
    )


def stream_hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish finalized hourly totals from incoming sales."""
    store = Store(spark, args.store)
    feed = read_feed(spark, args.sales_feed, "sales_text")
    with cached(_read_customer_states(spark, args), keep_partitions=True) as states:
        await_termination(start_hourly_close(store, feed, states, args.interval))
    if args.end:
        end_hourly_close(store)


def stream_visits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sessionize incoming sales into customer visits."""
    store = Store(spark, args.store)
    await_termination(
        start_visits(
            store, read_feed(spark, args.sales_feed, "sales_text"), args.interval
        )
    )
    if args.end:
        end_visits(store)


def stream_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count incoming sales lines and their errors per day."""
    store = Store(spark, args.store)
    await_termination(
        start_monitor(
            store, read_feed(spark, args.sales_feed, "sales_text"), args.interval
        )
    )
    if args.end:
        end_monitor(store)


def stream_orphans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Buffer incoming sales for unknown customers until the matching customer record arrives."""
    store = Store(spark, args.store)
    sales_feed = read_feed(spark, args.sales_feed, "sales_text")
    update_feed = read_feed(spark, args.update_feed, "customer_update_text")
    with cached(_read_customer_states(spark, args), keep_partitions=True) as states:
        await_termination(
            start_resolution(store, sales_feed, update_feed, states, args.interval)
        )
    if args.end:
        end_resolution(store)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table that a stream has appended to more than once. The stream must not be running."""
    store = Store(spark, args.store)
    for table in _APPENDED_TABLES:
        if len(store.live_writes(table)) > 1:
            store.compact(table)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered job on a directory of input tables."""
    result = get_all_jobs()[args.job](spark, args.data_dir, **_get_job_options(args))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


_READ_OPTIONS = "--zone --buyers --strict --require"
_COMMANDS = {
    report: f"customers sales output --corrected {_READ_OPTIONS}",
    state_reports: f"customers sales output {_READ_OPTIONS}",
    monthly_reports: f"customers sales store {_READ_OPTIONS}",
    totals: f"customers sales store --view {_READ_OPTIONS}",
    release: "customers sales store --zone --strict",
    buyers: "customers sales store",
    merge: f"customers sales store delivery {_READ_OPTIONS}",
    deliver: "customers sales_feed update_feed store year",
    restore: "store file_name output",
    stream_ingest: "customers sales_feed store --interval --batch-bytes",
    stream_totals: "customers sales store --interval --batch-bytes",
    stream_lookup: "customers update_feed store --interval --batch-bytes",
    stream_hours: "customers sales_feed store --interval --end",
    stream_visits: "sales_feed store --interval --end",
    stream_monitor: "sales_feed store --interval --end",
    stream_orphans: "customers sales_feed update_feed store --interval --end",
    compact: "store",
    run: "job data_dir --target --zone --cutoff --horizon-days --deliveries --result",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if publishing was aborted or the input was inconsistent."""
    args = _parse_args(argv)
    if args.name == "jobs":
        for name, job_fn in get_all_jobs().items():
            print(f"{name}: {inspect.getdoc(job_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(args.local), args)
    except (
        ChecksFailed,
        FileExistsError,
        FileNotFoundError,
        OtherSales,
        OutOfBalance,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="cores to use without spark-submit (default: all)",
    )
    subparsers = parser.add_subparsers(dest="name", metavar="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that the run command takes.")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    args = parser.parse_args(argv)
    if getattr(args, "end", False) and args.interval:
        parser.error("a stream cannot both keep running and end")
    if args.name == "run":
        job_fn = get_all_jobs().get(args.job) or parser.error(
            f"no such job: {args.job}"
        )
        if (
            unknown_options := _get_job_options(args).keys()
            - inspect.signature(job_fn).parameters.keys()
        ):
            parser.error(f"{args.job} takes no {' or '.join(sorted(unknown_options))}")
    return args


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name, value in vars(args).items()
        if name in _JOB_OPTIONS and value is not None
    }


def _get_timezone(args: argparse.Namespace) -> str:
    return args.zone or "UTC"


def _get_required_checks(args: argparse.Namespace) -> Collection[str]:
    return CHECK_NAMES if args.strict else args.require or ()


def _resolve_customers(
    spark: SparkSession, args: argparse.Namespace
) -> str | DataFrame:
    if not args.buyers:
        return args.customers
    store = Store(spark, args.customers)
    if not store.live_writes(TRANSACTING_CUSTOMERS):
        raise FileNotFoundError(f"no buyers are stored in {args.customers}")
    return store.read(TRANSACTING_CUSTOMERS)


@contextmanager
def _open_hourly_totals(
    spark: SparkSession,
    args: argparse.Namespace,
    rebook: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    with checked_hours(
        spark,
        _resolve_customers(spark, args),
        args.sales,
        _get_timezone(args),
        _get_required_checks(args),
        rebook,
    ) as (hourly_totals, _):
        yield hourly_totals


def _read_customer_states(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return customer_states(parse_customers(read_lines(spark, args.customers)))
