"""Tests that the number of rows per task stays bounded as the input grows."""

import json
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import limit_task_size
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.loads.file_ledger import sales_file_load_ledger
from tallyhouse.plans.maintenance.cycle import reporting_cycle
from tallyhouse.session import configured
from tallyhouse.sources.split import write_partitioned
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.hourly_close import stream_hourly_close
from tallyhouse.streaming.monitor import stream_feed_monitor
from tallyhouse.streaming.orphans import stream_orphan_resolution
from tallyhouse.streaming.sales import stream_sales_ingest

FILES, LINES = 16, 1600
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class Task(NamedTuple):
    """Metrics for one Spark task: input, output and shuffle write record counts, and peak execution memory."""

    read: int
    written: int
    shuffled: int
    memory: int


@pytest.fixture
def recorded_tasks(spark, tmp_path):
    """Capture task metrics from an event log. ``with recorded_tasks() as tasks:`` populates the list on exit."""

    @contextmanager
    def record_tasks():
        sc = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path / "events"
        tasks = []
        log_dir.mkdir()
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "tasks").read_text(encoding="utf-8").splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                read = metrics["Input Metrics"]["Records Read"]
                written = metrics["Output Metrics"]["Records Written"]
                shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                tasks.append(
                    Task(read, written, shuffled, metrics["Peak Execution Memory"])
                )

    return record_tasks


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Build synthetic sales (one per customer, amount 1) and updates, with rows from 2022 and 2023 in every file."""
    data_dir = tmp_path_factory.mktemp("two_years")
    epoch = "1650000000 + id % 2 * 365 * 86400"
    metadata = ("id AS line_id", f"timestamp_seconds({epoch}) AS received_at")
    sale, customer = (
        f"concat({epoch}, '#', id, '#1') AS line",
        "concat(id, '#Name#1 Road QV') AS line",
    )
    tables = {
        "sales_text": spark.range(0, LINES, 1, FILES).selectExpr(
            *metadata, "concat('f', id % 2) AS file_name", sale
        ),
        "sales_delta_text": spark.createDataFrame([], SCHEMAS["sales_delta_text"]),
        "customer_text": spark.range(0, 10, 1, 1).selectExpr("id AS line_id", customer),
        "customer_update_text": spark.range(10, 20, 1, 1).selectExpr(
            *metadata, "received_at AS changed_at", customer
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return Inputs(spark, str(data_dir))


@pytest.fixture
def large_files(spark, many_tasks):
    """Make Spark plan each file as 16 MB and stop it from splitting scans further to use idle cores."""
    with configured(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        yield


def count_pass_through_rows(tasks):
    return sum(
        task.written for task in tasks if task.read == task.written and not task.memory
    )


def get_max_task_shuffle(tasks):
    return max(task.shuffled for task in tasks)


def test_partitioned_write_keeps_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    df = spark.range(0, 200, 1, 1).withColumn("part", F.col("id") % 50)
    write_partitioned(df, "part", str(tmp_path / "split"))
    assert sorted(spark.read.parquet(str(tmp_path / "split")).collect()) == df.collect()


def test_partition_count_scales_with_row_count_and_conf_is_restored(spark):
    original_conf = spark.conf.getAll
    partition_counts = []
    for row_count in (2**30, 2**33):
        with limit_task_size(spark.range(row_count)):
            partition_counts.append(int(spark.conf.get(INITIAL_PARTITIONS_KEY)))
    assert partition_counts[1] == 8 * partition_counts[0]
    assert spark.conf.getAll == original_conf


def test_smaller_task_size_is_preserved_and_unknown_input_size_adds_no_partitions(
    spark,
):
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "1024",
        INITIAL_PARTITIONS_KEY: "7",
    }
    with configured(spark, user_conf), limit_task_size(
        spark.sparkContext.parallelize([(1,)]).toDF("id bigint")
    ):
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf


def test_cycle_partitions_by_year_without_sort_and_dedupes_in_small_tasks(
    spark, inputs, large_files, recorded_tasks
):
    with recorded_tasks() as tasks:
        totals_df = reporting_cycle(spark, inputs.data_dir)
    assert count_pass_through_rows(tasks) == LINES + 10
    assert get_max_task_shuffle(tasks) <= 2 * LINES / FILES
    assert dict(totals_df.groupBy("cycle_year").sum("sales").collect()) == {
        2022: LINES / 2,
        2023: LINES,
    }


def test_monitor_input_is_replayed_without_sort(spark, inputs, recorded_tasks):
    with recorded_tasks() as tasks:
        daily_df = stream_feed_monitor(spark, inputs.data_dir)
    assert count_pass_through_rows(tasks) >= LINES
    assert [row.row_count for row in daily_df.collect()] == [LINES / 2] * 2


def test_orphan_resolution_processes_backlog_in_small_tasks(
    spark, inputs, large_files, recorded_tasks
):
    with recorded_tasks() as tasks:
        settled_df = stream_orphan_resolution(spark, inputs.data_dir)
    assert get_max_task_shuffle(tasks) <= 2 * LINES / FILES
    assert dict(settled_df.groupBy("status").count().collect()) == {
        "resolved": 10,
        "expired": LINES - 20,
    }


def test_ingest_processes_backlog_in_small_tasks(
    spark, inputs, large_files, recorded_tasks
):
    with recorded_tasks() as tasks:
        sales_df = stream_sales_ingest(spark, inputs.data_dir)
    assert get_max_task_shuffle(tasks) <= 2 * LINES / FILES
    assert sorted(row.line_id for row in sales_df.collect()) == list(range(LINES))


def test_hourly_close_aggregates_backlog_in_small_tasks(
    spark, inputs, large_files, without_broadcasts, recorded_tasks
):
    with recorded_tasks() as tasks:
        hourly_df = stream_hourly_close(spark, inputs.data_dir)
    assert get_max_task_shuffle(tasks) <= 2 * LINES / FILES
    assert [(row.state, row.sales) for row in hourly_df.collect()] == [("QV", 5)] * 2


def test_ledger_counts_duplicates_in_small_tasks(
    spark, inputs, large_files, recorded_tasks
):
    with recorded_tasks() as tasks:
        ledger_df = sales_file_load_ledger(spark, inputs.data_dir)
    assert get_max_task_shuffle(tasks) <= 2 * LINES / FILES
    assert {row.file_name: row.loaded_sales for row in ledger_df.collect()} == {
        "f0": LINES / 2,
        "f1": LINES / 2,
    }
