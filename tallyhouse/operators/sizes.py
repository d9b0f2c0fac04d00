"""Size estimates for choosing a join strategy or task count before any data is read."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from tallyhouse.session import configured

_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_BYTES_PER_TASK = 2**25
# Data is a few times larger in a shuffle than in its source files.
_SOURCE_BYTES_PER_PARTITION = 2**23
# The planner's default size for a source without statistics is far above this threshold.
_MAX_KNOWN_BYTES = 2**50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the Spark planner's size estimate, based on the underlying files or cached data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a single file scan with only filters and projections on top."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and plan.metadataOutput().nonEmpty()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= broadcast_limit(df)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition fits within the broadcast threshold, assuming unique keys."""
    return estimate_size_bytes(df) <= broadcast_limit(df) * get_shuffle_partitions(df)


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes, which is negative if broadcast joins are disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so that the task count scales with the input.

    Use it around row-level sorts or aggregations of ``df``. Spark sizes tasks by compressed bytes, and a short line
    takes over ten times as much space in a sort or a hash table. Session settings that already specify smaller tasks
    or more partitions are preserved.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_conf = {
        key: str(min(parse_bytes(spark.conf.get(key)), _BYTES_PER_TASK))
        for key in _TASK_SIZE_CONFIG_KEYS
    }
    session_partitions = (
        spark._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    num_partitions = max(
        session_partitions,
        math.ceil(_estimate_source_bytes(df) / _SOURCE_BYTES_PER_PARTITION),
    )
    return configured(
        spark,
        size_conf
        | {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        },
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    # Plan a copy, because a DataFrame that has already been planned would ignore a cache created later.
    leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _MAX_KNOWN_BYTES)
