"""Single-pass partitioned writes for low-cardinality partition columns."""

from pyspark.sql import DataFrame

from tallyhouse.operators.sizes import limit_task_size
from tallyhouse.session import configured

_MAX_OPEN_FILES = 32
# Each open file buffers one row group. Small row groups also let many tasks read a few files in parallel.
_ROW_GROUP_BYTES = 2**21


def write_partitioned(
    df: DataFrame, partition_col: str, folder: str, file_format: str = "parquet"
) -> None:
    """Write a DataFrame partitioned by one column, to ``<folder>/<partition_col>=<value>``.

    Each task keeps one file open per value, avoiding Spark's default of buffering and sorting all its rows first.
    A task that exceeds the open file limit falls back to sorting its remaining rows.
    """
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    with limit_task_size(df), configured(df.sparkSession, writer_conf):
        df.write.partitionBy(partition_col).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).save(folder, format=file_format)
