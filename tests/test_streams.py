"""Tests for streaming output across runs and recovery after failures. All data is synthetic."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DAY, HOUR
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.loads.ingest import MALFORMED_SALES
from tallyhouse.plans.maintenance.customer_lookup import LOOKUP
from tallyhouse.sources.store import Table
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.customer_lookup import start_lookup_updates
from tallyhouse.streaming.feeds import read_feed, read_text_feed, replay
from tallyhouse.streaming.hourly_close import (
    CLOSED_HOURS,
    UNTIMELY_SALES,
    end_hourly_close,
    start_hourly_close,
)
from tallyhouse.streaming.monitor import (
    FEED_DAYS,
    UNCOUNTED_LINES,
    end_monitor,
    start_monitor,
)
from tallyhouse.streaming.orphans import (
    ANNOUNCEMENTS,
    HELD_SALES,
    SETTLED_SALES,
    end_resolution,
    start_resolution,
)
from tallyhouse.streaming.sales import (
    INGESTED_SALES,
    LIVE_TOTALS,
    start_ingest,
    start_totals,
    stream_sales_rollup,
)
from tallyhouse.streaming.sink import start_batch_sink, await_termination
from tallyhouse.streaming.visits import VISITS, end_visits, start_visits
from tests.comparison import assert_matches_sql, collect_rows
from tests.datasets import (
    SECOND,
    make_states_df,
    write_feed_file,
    write_tables,
    write_text,
)


@pytest.fixture
def states(spark):
    return make_states_df(spark, a="CA", b="NY")


@pytest.fixture
def deliver_sales(spark, tmp_path):
    """Return a function that adds a feed file of ``(line_id, received_sec, line)`` rows and returns the stream."""

    def deliver(*sales):
        rows = [
            (line_id, "file", received_sec * SECOND, line)
            for line_id, received_sec, line in sales
        ]
        return read_feed(
            spark, write_feed_file(tmp_path / "sales", "sales_text", rows), "sales_text"
        )

    return deliver


@pytest.fixture
def deliver_updates(spark, tmp_path):
    """Like ``deliver_sales``, for customer updates given as ``(line_id, changed_at, received_sec, line)``."""

    def deliver(*updates):
        table = "customer_update_text"
        rows = [
            (line_id, changed_at, received_sec * SECOND, line)
            for line_id, changed_at, received_sec, line in updates
        ]
        return read_feed(
            spark, write_feed_file(tmp_path / "updates", table, rows), table
        )

    return deliver


@pytest.fixture
def with_stops(stopped):
    """Return a function that runs a stream three times: failing before a commit, failing just after, then succeeding."""

    def run(start_query):
        for failure_context in (stopped(), stopped(after_marker=True), nullcontext()):
            with failure_context:
                await_termination(start_query())

    return run


def stored(store, table, *columns):
    return sorted(store.read(table).select(*columns or "*").collect())


def test_replay_delivers_rows_exactly_once_in_arrival_order(spark, store, small_dir):
    target = Table("copy", SCHEMAS["sales_text"])
    for feeds in replay(store, Inputs(spark, small_dir), "sales_text", count=4):
        await_termination(
            start_batch_sink(
                *feeds,
                store,
                "copy",
                lambda commit, df: commit.append(target, df),
                None,
            )
        )
    assert_matches_sql(store.read(target), "SELECT * FROM sales_text", small_dir)
    commits = (
        store.scan(target, store.live_writes(target))
        .orderBy("received_at")
        .select("commit")
        .collect()
    )
    assert commits == sorted(commits) and len(set(commits)) == 4


def test_ingest_deduplicates_redeliveries_regardless_of_delay(
    store, states, deliver_sales, with_stops
):
    first_sale = (1, 10, "0#a#5")
    await_termination(
        start_ingest(
            store, deliver_sales(first_sale, first_sale, (2, 10, "0#a#5")), states
        )
    )
    feed = deliver_sales(
        (3, 900 * DAY, "0#stranger#7"), (4, 900 * DAY, "0#a"), first_sale
    )
    with_stops(lambda: start_ingest(store, feed, states))
    assert stored(store, INGESTED_SALES, "line_id", "state") == [
        (1, "CA"),
        (2, "CA"),
        (3, None),
    ]
    assert stored(store, MALFORMED_SALES, "line_id", "file_name", "line") == [
        (4, "file", "0#a")
    ]


def test_totals_are_updated_after_each_batch(
    spark, store, states, tmp_path, with_stops
):
    feed = read_text_feed(
        spark,
        write_text(tmp_path / "sales", [f"{900 * DAY}#a#5", "0#b#1"], "first.txt"),
    )
    await_termination(start_totals(store, feed, states))
    assert set(stored(store, LIVE_TOTALS, "state", "sales")) == {("CA", 5), ("NY", 1)}
    write_text(tmp_path / "sales", ["0#a#2", "junk"], "second.txt")
    with_stops(lambda: start_totals(store, feed, states))
    totals = collect_rows(store.read(LIVE_TOTALS).select("state", "sales"))
    assert totals == {("CA", 2): 4, ("CA", 5): 4, ("CA", 7): 1, ("NY", 1): 5}


def test_live_feed_continues_from_idempotent_replay(spark, store, states, tmp_path):
    history_dir = write_tables(
        tmp_path / "tables",
        sales_text=[(1, "f", 0, "0#a#1")],
        customer_text=[(1, "a#Ann#CA")],
    )
    for _ in range(2):
        stream_sales_rollup(spark, history_dir, store.folder.path)
    write_text(tmp_path / "live", ["0#a#2"], "first.txt")
    feed = read_text_feed(
        spark, write_text(tmp_path / "live", ["0#a#4"], "second.txt"), batch_bytes=1
    )
    await_termination(start_totals(store, feed, states))
    assert stored(store, LIVE_TOTALS, "sales") == 5 * [(7,)]
    assert store.has("totals-2") and not store.has("totals-3")


def test_stream_with_trigger_interval_keeps_running(spark, store, states, tmp_path):
    feed = read_text_feed(spark, write_text(tmp_path / "sales", ["0#a#1"], "first.txt"))
    query = start_totals(store, feed, states, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        write_text(tmp_path, ["0#a#2"], "second.txt")
        (tmp_path / "second.txt").rename(tmp_path / "sales" / "second.txt")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert stored(store, LIVE_TOTALS, "sales") == 5 * [(3,)]


def test_out_of_order_update_does_not_overwrite_newer_state(
    store, states, deliver_updates, with_stops
):
    newer_update = (1, 20, 0, "a#Ann#Elm St TX")
    await_termination(
        start_lookup_updates(store, deliver_updates(newer_update), states)
    )
    feed = deliver_updates(
        (2, 10, DAY, "a#Ann#Elm St AZ"), (3, 10, DAY, "c#Cy#Ash St OR"), newer_update
    )
    with_stops(lambda: start_lookup_updates(store, feed, states))
    assert stored(store, LOOKUP, "cust_id", "state", "update_count") == [
        ("a", "TX", 2),
        ("b", "NY", 0),
        ("c", "OR", 1),
    ]


def test_hourly_window_is_published_on_close_and_is_immutable(
    store, states, deliver_sales, with_stops
):
    close_time = 73 * HOUR
    feed = deliver_sales(
        (1, 0, "0#a#1"), (2, 0, "1#a#100"), (3, close_time - 1, "5#a#2")
    )
    await_termination(start_hourly_close(store, feed, states))
    assert stored(store, CLOSED_HOURS) == []

    deliver_sales(
        (4, close_time - 1, "6#a#4"),
        (5, close_time, "7#a#200"),
        (6, close_time, f"{HOUR}#a#8"),
    )
    with_stops(lambda: start_hourly_close(store, feed, states))
    assert stored(store, CLOSED_HOURS) == [("CA", 0, 3, 7)]

    await_termination(
        start_hourly_close(store, deliver_sales((7, 9, "8#a#300")), states)
    )
    end_hourly_close(store)
    assert stored(store, CLOSED_HOURS) == [("CA", 0, 3, 7), ("CA", HOUR, 1, 8)]
    assert stored(store, UNTIMELY_SALES, "line_id", "reason") == [
        (2, "future_dated"),
        (5, "late"),
        (7, "out_of_order"),
    ]


def test_late_sale_merges_two_visits_across_restart(store, deliver_sales, with_stops):
    feed = deliver_sales(
        (1, 0, "0#a#1"),
        (2, 3600, "3600#a#2"),
        (3, 5401, "5401#a#4"),
        (4, 5401, f"{900 * DAY}#a#99"),
    )
    await_termination(start_visits(store, feed))
    assert stored(store, VISITS) == []

    deliver_sales((5, 1800 + 72 * HOUR, "1800#a#8"), (6, 1801 + 72 * HOUR, "1800#a#99"))
    deliver_sales((7, 9 * DAY, f"{9 * DAY}#b#16"))
    with_stops(lambda: start_visits(store, feed))
    closed_visits = [("a", 0, 3600, 3, 11), ("a", 5401, 5401, 1, 4)]
    assert stored(store, VISITS) == closed_visits

    end_visits(store)
    assert stored(store, VISITS) == [*closed_visits, ("b", 9 * DAY, 9 * DAY, 1, 16)]


def test_redelivery_for_closed_visit_is_quarantined_and_stream_continues(
    store, deliver_sales, with_stops
):
    first_sale = (1, 0, "0#a#1")
    await_termination(
        start_visits(store, deliver_sales(first_sale, (2, 9 * DAY, f"{9 * DAY}#a#2")))
    )
    feed = deliver_sales(first_sale, (3, 20 * DAY, f"{20 * DAY}#a#4"))
    with_stops(lambda: start_visits(store, feed))
    assert stored(store, VISITS, "sales") == [(1,), (2,)]
    assert stored(store, UNTIMELY_SALES, "line_id", "reason") == [(1, "out_of_order")]


def test_monitor_closes_days_and_quarantines_rows_for_closed_days(
    store, deliver_sales, with_stops, tmp_path
):
    first_sale = (1, 5, "9#a#1")
    await_termination(
        start_monitor(
            store, deliver_sales(first_sale, (2, 5, None), (3, DAY + HOUR, "0#a#1"))
        )
    )
    assert stored(
        store, FEED_DAYS, "row_count", "malformed", "future_dated", "late"
    ) == [(2, 1, 1, 0)]

    feed = deliver_sales(first_sale, (4, DAY + HOUR, "0#a#1"))
    # A copied file may keep its original modification time.
    os.utime(tmp_path / "sales" / "1.parquet", (DAY, DAY))
    with_stops(lambda: start_monitor(store, feed))
    end_monitor(store)
    assert stored(store, FEED_DAYS, "row_count") == [(2,), (2,)]
    assert stored(store, UNCOUNTED_LINES, "line_id", "line") == [(1, "9#a#1")]


def test_orphan_sale_is_held_until_resolved_or_expired(
    store, states, deliver_sales, deliver_updates, with_stops
):
    week = 7 * DAY
    sales = deliver_sales(
        (1, 0, "0#a#1"), (2, 0, "0#c#2"), (3, 0, "0#d#4"), (4, 5, "0#e#8")
    )
    updates = deliver_updates()
    await_termination(start_resolution(store, sales, updates, states))
    assert (stored(store, HELD_SALES, "line_id"), stored(store, SETTLED_SALES)) == (
        [(2,), (3,), (4,)],
        [],
    )

    deliver_updates((2, 0, week, "c#Cy#Ash St TX"), (1, None, week, "c#Cy#Ash St OR"))
    deliver_updates((3, 0, week + 1, "d#Di#Fir St WA"))
    with_stops(lambda: start_resolution(store, sales, updates, states))
    expected = [(2, "OR", "resolved"), (3, None, "expired")]
    assert stored(store, SETTLED_SALES, "line_id", "state", "status") == expected

    await_termination(
        start_resolution(
            store, deliver_sales((2, 0, "0#c#2"), (4, 5, "0#e#8")), updates, states
        )
    )
    end_resolution(store)
    assert stored(store, SETTLED_SALES, "line_id", "state", "status") == [
        *expected,
        (4, None, "expired"),
    ]


def corrupt_unneeded_partitions(store, table, predicate):
    """Corrupt partitions with no rows matching ``predicate`` so reads fail, and return a filter for the intact one."""
    (partition,) = {row.part for row in store.read(table).filter(predicate).collect()}
    table_dir = Path(store.folder.path, table.name)
    files = [
        file
        for file in table_dir.rglob("*.parquet")
        if f"part={partition}" not in file.parts
    ]
    assert files
    for file in files:
        file.write_text("made-up damage")
    return F.col("part") == partition


def test_batch_writes_one_file_per_month(store, states, deliver_sales, many_tasks):
    feed = deliver_sales(*((i, i % 2 * 40 * DAY, "0#a#1") for i in range(200)))
    await_termination(start_ingest(store, feed, states))
    assert len(store.read(INGESTED_SALES).inputFiles()) == 2


def test_batch_reads_only_affected_totals_partitions(spark, store, states, tmp_path):
    feed = read_text_feed(
        spark, write_text(tmp_path / "sales", ["0#a#1", f"{40 * DAY}#a#2"], "first.txt")
    )
    await_termination(start_totals(store, feed, states))
    next(
        Path(store.folder.path).glob("live_totals/*/part=197001/*.parquet")
    ).write_text("made-up damage")
    write_text(tmp_path / "sales", [f"{40 * DAY}#a#4"], "second.txt")
    await_termination(start_totals(store, feed, states))
    assert collect_rows(
        store.read(LIVE_TOTALS).filter("part != 197001").select("sales")
    ) == {(7,): 2, (6,): 3}


def test_small_batch_reads_only_affected_lookup_partition(
    spark, store, deliver_updates
):
    states = make_states_df(spark, **{f"c{i}": "CA" for i in range(50)})
    await_termination(
        start_lookup_updates(
            store, deliver_updates((1, 1, 0, "c1#Cy#NY"), (2, 1, 0, "c2#Cy#NY")), states
        )
    )
    partition_filter = corrupt_unneeded_partitions(store, LOOKUP, "cust_id = 'c1'")
    await_termination(
        start_lookup_updates(store, deliver_updates((3, 2, 0, "c1#Cy#TX")), states)
    )
    assert (
        store.read(LOOKUP)
        .filter(partition_filter)
        .filter("cust_id = 'c1'")
        .first()
        .state
        == "TX"
    )


def test_small_batch_reads_only_matching_announcements_partition(
    store, states, deliver_sales, deliver_updates
):
    updates = deliver_updates(*((i, 0, i, f"c{i % 25}#Cy#TX") for i in range(50)))
    orphan_sales = deliver_sales(*((i, 0, f"0#unheard{i}#1") for i in range(20)))
    await_termination(start_resolution(store, orphan_sales, updates, states))
    assert store.read(ANNOUNCEMENTS).count() == 25
    corrupt_unneeded_partitions(store, ANNOUNCEMENTS, "cust_id = 'c1'")
    await_termination(
        start_resolution(store, deliver_sales((99, 60, "0#c1#1")), updates, states)
    )
    assert stored(store, SETTLED_SALES, "line_id", "state") == [(99, "TX")]
