"""Atomic, exactly-once loading of source files, tracked in a ledger."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.parsing import parse_sales, parse_sales_or_null
from tallyhouse.operators.sizes import limit_task_size, estimate_size_bytes
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.split import write_partitioned
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import SCHEMAS

LEDGER = Table(
    "ledger",
    "file_name string, row_count bigint, line_count bigint, malformed bigint, status string, loaded_sales bigint",
)
LOADED_SALES = Table(
    "loaded_sales",
    "line_id bigint, file_name string, cust_id string, epoch bigint, amount int",
)
REJECTED_LINES = Table("rejected", f"{SCHEMAS['sales_text']}, copies bigint")


def load_files(store: Store, lines: DataFrame, bytes_per_commit: int = 2**38) -> None:
    """Load the files that are not in the ledger yet, rejecting any file that contains a malformed line.

    Files are loaded in groups of about ``bytes_per_commit``. Each group's sales, rejected lines and ledger entries are
    committed atomically, so an interrupted load keeps its completed groups and leaves no partial ones.
    """
    num_groups = max(1, math.ceil(estimate_size_bytes(lines) / bytes_per_commit))
    new_lines = lookup(
        lines, store.read(LEDGER).select("file_name"), ["file_name"], "left_anti"
    )
    deduplicated = new_lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    group_id = F.pmod(F.xxhash64("file_name"), F.lit(num_groups))
    with limit_task_size(lines), scratch_folder(store.spark) as work:
        staging_dir = work / "lines"
        write_partitioned(
            deduplicated.withColumn("group", group_id), "group", staging_dir.path
        )
        for name in staging_dir.names():
            _load_file_group(
                store,
                store.spark.read.schema(deduplicated.schema).parquet(
                    (staging_dir / name).path
                ),
            )


def _load_file_group(store: Store, lines: DataFrame) -> None:
    with store.commit("files") as commit:
        ledger_entries = commit.append(LEDGER, _build_ledger_entries(lines))
        rejected_files = ledger_entries.filter(F.col("status") == "rejected").select(
            "file_name"
        )
        commit.append(
            LOADED_SALES,
            parse_sales(lookup(lines, rejected_files, ["file_name"], "left_anti")),
        )
        commit.append(
            REJECTED_LINES, lookup(lines, rejected_files, ["file_name"], "left_semi")
        )


def _build_ledger_entries(lines: DataFrame) -> DataFrame:
    malformed_count = F.count_if(F.col("amount").isNull())
    return (
        parse_sales_or_null(lines)
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("line_count"),
            malformed_count.alias("malformed"),
            F.when(malformed_count == 0, "loaded")
            .otherwise("rejected")
            .alias("status"),
            F.when(malformed_count == 0, F.sum("amount"))
            .otherwise(0)
            .alias("loaded_sales"),
        )
    )


@job
def sales_file_load_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each source sales file atomically, and return the file ledger."""
    store = Store(spark, target)
    load_files(store, Inputs(spark, data_dir).table("sales_text"))
    return store.read(LEDGER)
