import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.session import build_session, configured
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import Store
from tests.datasets import write_edge_case_tables, write_dense_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Test queries finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Use more shuffle partitions and disable coalescing so that small data spans many tasks and output files."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that injects a commit failure and expects the job to raise.

    ``with stopped(n):`` fails commit ``n`` after its files are written but before its marker is created.
    """

    @contextmanager
    def fail_at_commit(commit_number=1, after_marker=False):
        create_marker = Folder.create_marker
        commit_counter = count(1)

        def create_marker_or_fail(folder, name):
            should_fail = next(commit_counter) == commit_number
            if after_marker or not should_fail:
                create_marker(folder, name)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_marker", create_marker_or_fail)
            yield

    return fail_at_commit


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks.

    The loss is triggered before every write and whenever the returned function is called.
    """
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def with_executor_loss(write):
        def wrapper(*args):
            simulate_executor_loss()
            write(*args)

        return wrapper

    for method in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_executor_loss(getattr(DataFrameWriter, method)),
        )
    return simulate_executor_loss


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return write_dense_tables(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
