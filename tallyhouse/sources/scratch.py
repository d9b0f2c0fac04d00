"""Scratch storage and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configured
from tallyhouse.sources.files import Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = _get_local_temp_folder()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tallyhouse-")).as_uri()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a uniquely named scratch folder and delete it when the context exits."""
    folder = Folder(spark, new_scratch_path(spark, "work"))
    folder.create()
    try:
        yield folder
    finally:
        file_system, path = folder.resolve()
        file_system.delete(path, True)


def materialize(rows: DataFrame, inside: Folder | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back, truncating lineage and giving the planner their actual size.

    The table is deleted with the ``inside`` folder. If no folder is given it is kept, as a lazy result may read it.
    """
    path = (
        (inside / uuid.uuid4().hex).path
        if inside
        else new_scratch_path(rows.sparkSession, "rows")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed.

    Small partitions are coalesced to avoid small files. Set ``keep_partitions`` if joins should reuse the partitioning.
    """
    allow_coalesce = str(not keep_partitions).lower()
    with configured(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": allow_coalesce},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
