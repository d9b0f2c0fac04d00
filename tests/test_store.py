"""Tests for the table store and scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.published import replacing
from tallyhouse.sources.scratch import (
    cached,
    materialize,
    scratch_folder,
    new_scratch_path,
)
from tallyhouse.sources.store import Store, Table
from tests.datasets import frame

UNPARTITIONED_TABLE = Table("plain", "name string, part int, value bigint")
PARTITIONED_TABLE = Table(
    "partitioned", UNPARTITIONED_TABLE.schema, partition_by=("part",)
)


def write(store, mode, table, *rows, label="test"):
    with store.commit(label) as commit:
        getattr(commit, mode)(table, frame(store.spark, table.schema, rows))


def values(store, table):
    return sorted(row.value for row in store.read(table).collect())


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(UNPARTITIONED_TABLE).dtypes == list(
        UNPARTITIONED_TABLE.types.items()
    )
    assert values(store, UNPARTITIONED_TABLE) == []


def test_appends_accumulate_until_table_is_replaced(store):
    write(store, "append", UNPARTITIONED_TABLE, ("a", 1, 1))
    write(store, "append", UNPARTITIONED_TABLE, ("a", 1, 1), ("b", 1, 2))
    assert values(store, UNPARTITIONED_TABLE) == [1, 1, 2]
    write(store, "replace", UNPARTITIONED_TABLE, ("c", 1, 3))
    write(store, "append", UNPARTITIONED_TABLE, ("d", 1, 4))
    assert values(store, UNPARTITIONED_TABLE) == [3, 4]


def test_interrupted_commit_leaves_all_tables_unchanged(spark, store, stopped):
    write(store, "replace", UNPARTITIONED_TABLE, ("a", 1, 1))
    df = frame(spark, UNPARTITIONED_TABLE.schema, [("b", 2, 2)])
    with stopped(), store.commit("both") as commit:
        commit.replace(UNPARTITIONED_TABLE, df)
        commit.append(PARTITIONED_TABLE, df)
    write(store, "append", UNPARTITIONED_TABLE, ("c", 3, 3))
    assert (
        values(store, UNPARTITIONED_TABLE),
        values(store, PARTITIONED_TABLE),
        store.has("both"),
    ) == ([1, 3], [], False)


def test_commit_label_accepts_arbitrary_text(store):
    write(store, "append", UNPARTITIONED_TABLE, label="2024/01 für.txt")
    assert store.has("2024/01 für.txt") and not store.has("2024")


def test_concurrent_write_conflict_aborts_commit(spark, store):
    with pytest.raises(RuntimeError, match="another job"), store.commit(
        "slow"
    ) as commit:
        commit.append(
            UNPARTITIONED_TABLE, frame(spark, UNPARTITIONED_TABLE.schema, [("a", 1, 1)])
        )
        write(
            Store(spark, store.folder.path), "append", UNPARTITIONED_TABLE, ("b", 1, 2)
        )
    assert values(store, UNPARTITIONED_TABLE) == [2]


def test_direct_parquet_read_of_replaced_table_returns_only_current_rows(
    spark, store, stopped
):
    write(store, "replace", PARTITIONED_TABLE, ("a", 1, 1))
    with stopped():
        write(store, "replace", PARTITIONED_TABLE, ("a", 1, 2))
    write(store, "replace", PARTITIONED_TABLE, ("a", 1, 3))
    assert spark.read.parquet(f"{store.folder.path}/partitioned").select(
        "value"
    ).collect() == [(3,)]
    assert len(list(Path(store.folder.path).glob("_superseded/partitioned/*"))) == 2


def test_repeated_overwrites_keep_directory_count_within_partition_count(store):
    write(store, "replace", PARTITIONED_TABLE, ("a", 1, 0), ("b", 2, 100))
    for value in (1, 2, 3):
        write(store, "replace_partitions", PARTITIONED_TABLE, ("a", 1, value))
        assert (
            values(store, PARTITIONED_TABLE),
            len(store.live_writes(PARTITIONED_TABLE)),
        ) == ([value, 100], 2)


def test_published_directory_is_unchanged_unless_staging_completes(store):
    with replacing(store.folder, "current") as staging_dir:
        (staging_dir / "first").create()
    with pytest.raises(InterruptedError), replacing(
        store.folder, "current"
    ) as staging_dir:
        (staging_dir / "second").create()
        raise InterruptedError
    with pytest.raises(Exception, match="_staging"), replacing(store.folder, "current"):
        pass
    assert (store.folder / "current").names() == ["first"]


def test_replace_partitions_preserves_other_partitions(store):
    write(store, "replace", PARTITIONED_TABLE, ("a", 1, 10), ("a", 2, 20), ("b", 2, 21))
    write(store, "replace_partitions", PARTITIONED_TABLE, ("a", 2, 22), ("a", 3, 30))
    write(store, "append", PARTITIONED_TABLE, ("c", 1, 11), ("c", 2, 23))
    assert values(store, PARTITIONED_TABLE) == [10, 11, 22, 23, 30]


@pytest.mark.parametrize("writers", [1, 4])
def test_skewed_partition_is_split_across_writers(spark, store, many_tasks, writers):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "'a' AS name", "1 AS part", "1 AS value"
    )
    stored_df = store.publish(
        replace(PARTITIONED_TABLE, writers=writers), duplicates_df
    )
    assert stored_df.count() == 800
    assert writers / 2 < len(stored_df.inputFiles()) <= writers


def test_compaction_merges_writes_into_one_directory(store):
    write(store, "append", PARTITIONED_TABLE, ("a", 1, 10))
    write(store, "append", PARTITIONED_TABLE, ("b", 2, 20))
    store.compact(PARTITIONED_TABLE)
    assert (
        values(store, PARTITIONED_TABLE),
        len((store.folder / PARTITIONED_TABLE.name).names()),
    ) == ([10, 20], 1)


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_folder(spark) as scratch_dir:
        materialized_df = materialize(materialize(spark.range(3), inside=scratch_dir))
        assert Path(scratch_dir.path).parent == checkpoint_dir and scratch_dir.names()
    assert not scratch_dir.exists()
    assert materialized_df.count() == 3 and all(
        str(checkpoint_dir) in file for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(("keep_partitions", "files"), [(False, 1), (True, 4)])
def test_small_cached_df_is_coalesced_unless_partitions_are_preserved(
    spark, keep_partitions, files
):
    with cached(
        spark.range(200).groupBy(F.col("id") % 100).count().toDF("key", "rows"),
        keep_partitions,
    ) as df:
        assert len(materialize(df).inputFiles()) == files
    assert not df.is_cached


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=mock_spark_context), "rows"
        )
