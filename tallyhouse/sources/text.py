"""Readers and writers for folders of plain text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.running import with_window_columns
from tallyhouse.sources.files import Folder

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files into a ``line`` column. Unlike the CSV reader, this keeps blank lines and does not parse quotes."""
    return spark.read.text(folder).select(F.col("value").alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column to a new folder in no particular order. Nulls are written as blank lines."""
    lines.select(escape_leading_bom(is_first_row_in_task())).write.text(folder)


def is_first_row_in_task() -> Column:
    """Return a predicate that matches the first row of each task, and therefore of its output file."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0


def escape_leading_bom(is_first_line: Column) -> Column:
    """Double a leading byte-order mark on the first ``line`` of a file, because readers strip the first one."""
    line = F.col("line")
    escaped = F.concat(F.lit(_BYTE_ORDER_MARK), line)
    return F.when(is_first_line & line.startswith(_BYTE_ORDER_MARK), escaped).otherwise(
        line
    )


def write_sorted_lines(
    lines: DataFrame,
    folder: str,
    order_by: Sequence[Column | str],
    subfolder: str | None = None,
) -> None:
    """Write the ``line`` column to a new folder, sorted by ``order_by`` when the files are read in name order.

    If ``subfolder`` is given, the output is partitioned by that column. The sort is range-partitioned, so large
    outputs are spread across many files and tasks, even within a subfolder.
    """
    partition_cols = [subfolder] if subfolder else []
    lines.orderBy(*partition_cols, *order_by).select(
        *partition_cols, "line"
    ).write.partitionBy(*partition_cols).text(folder)


def read_subfolders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read each ``line`` under a folder, with the partition ``columns`` parsed from subfolder names as strings."""
    lines = spark.read.schema(
        ", ".join(f"{name} string" for name in ("line", *columns))
    ).text(folder)
    return lines if Folder(spark, folder).names() else lines.limit(0)


def read_numbered_lines(
    spark: SparkSession, folder: str, subfolder: str | None = None
) -> DataFrame:
    """Read a folder's lines with a 1-based ``line_no`` that continues across files in name order.

    If ``subfolder`` is given, it is read as a partition column and numbering restarts in each partition.
    """
    partition_cols = [subfolder] if subfolder else []
    lines = read_subfolders(spark, folder, *partition_cols).select(
        *partition_cols,
        "line",
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )
    numbered = with_window_columns(
        lines,
        partition_cols,
        slices=F.col("block"),
        order=["position"],
        totals={"line_no": F.lit(1)},
    )
    return numbered.select(*partition_cols, "line_no", "line")


def require_absent(spark: SparkSession, folder: str) -> None:
    """Fail fast if the output folder already exists."""
    if Folder(spark, folder).exists():
        raise FileExistsError(f"output folder already exists: {folder}")
