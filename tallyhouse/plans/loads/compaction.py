"""Compaction of small source files into compressed monthly archives, which the report reads like any sales folder.

``<target>/packed/archives/archive=YYYY-MM`` holds gzip text files. Reading them in name order yields the source files
concatenated in name order. ``<target>/packed/index`` records the line at which each source file starts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import utc_date
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.redelivery import content_hash
from tallyhouse.plans.audits.figures import OutOfBalance
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.published import replacing
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.text import (
    escape_leading_bom,
    is_first_row_in_task,
    read_numbered_lines,
    read_subfolders,
)

INDEX_SCHEMA = "file_name string, year int, month int, first_line bigint, line_count bigint, byte_count bigint"

_ARCHIVE_NAME_FORMAT = "%04d-%02d"


def compact_files(lines: DataFrame, target: Folder) -> None:
    """Replace the archives and their index together, after verifying each archive against its source lines.

    Each file is archived whole under the UTC month in which it was first received. Malformed and duplicate lines are
    preserved, and null lines become empty strings.
    """
    lines = lines.fillna("", "line")
    with replacing(target, "packed") as staging_dir:
        _build_index(lines).write.parquet((staging_dir / "index").path)
        archive_name = F.format_string(_ARCHIVE_NAME_FORMAT, "year", "month").alias(
            "archive"
        )
        file_index = target.spark.read.parquet((staging_dir / "index").path).select(
            "file_name", archive_name, "opening_id"
        )
        archive_lines = lookup(
            lines.select("file_name", "line_id", "line"), file_index, ["file_name"]
        )
        _write_archives(archive_lines, staging_dir / "archives")
        _verify_archives(
            archive_lines,
            read_subfolders(target.spark, (staging_dir / "archives").path, "archive"),
        )


def read_index(target: Folder) -> DataFrame:
    """Read the index of each file's archive, 1-based ``first_line``, line count and uncompressed size in bytes."""
    return target.spark.read.schema(INDEX_SCHEMA).parquet(
        (target / "packed" / "index").path
    )


def restore_file(target: Folder, file_name: str) -> DataFrame:
    """Return ``line_no`` and ``line`` for one source file, scanning only the archive that contains it."""
    entry = read_index(target).filter(F.col("file_name") == file_name).first()
    if entry is None:
        raise FileNotFoundError(f"{file_name} is in no archive of {target.path}")
    archive_dir = (
        target
        / "packed"
        / "archives"
        / f"archive={_ARCHIVE_NAME_FORMAT % (entry.year, entry.month)}"
    )
    line_no = F.col("line_no")
    lines = read_numbered_lines(target.spark, archive_dir.path).withColumn(
        "line_no", line_no - entry.first_line + 1
    )
    return lines.filter(line_no.between(1, entry.line_count))


def _build_index(lines: DataFrame) -> DataFrame:
    received_date = utc_date(F.min("received_at"))
    file_stats = lines.groupBy("file_name").agg(
        F.year(received_date).alias("year"),
        F.month(received_date).alias("month"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("byte_count"),
        F.min("line_id").alias("first_id"),
    )
    # Each monthly window partition holds one row per file, not per line.
    cumulative_lines = F.sum("line_count").over(
        Window.partitionBy("year", "month").orderBy("file_name")
    )
    file_index = file_stats.withColumn(
        "first_line", cumulative_lines - F.col("line_count") + 1
    )
    return file_index.withColumn(
        "opening_id", F.when(F.col("first_line") == 1, F.col("first_id"))
    ).drop("first_id")


def _write_archives(archive_lines: DataFrame, folder: Folder) -> None:
    """Write sorted gzip archives. Duplicate rows are collapsed for the sort to avoid skew, then expanded again."""
    sort_keys = ("archive", "file_name", "line_id")
    range_partitioned = (
        archive_lines.groupBy(*archive_lines.columns)
        .count()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    flagged = range_partitioned.withColumn(
        "opens",
        is_first_row_in_task() | F.col("line_id").eqNullSafe(F.col("opening_id")),
    )
    exploded = flagged.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    escaped = exploded.withColumn(
        "line", escape_leading_bom(F.col("opens") & (F.col("copy") == 1))
    )
    sorted_lines = escaped.sortWithinPartitions(*sort_keys, "copy").select(
        "archive", "line"
    )
    sorted_lines.write.partitionBy("archive").text(folder.path, compression="gzip")


def _verify_archives(source: DataFrame, written: DataFrame) -> None:
    # Safe to collect to the driver: there is only one archive per month.
    expected, actual = (
        set(lines.groupBy("archive").agg(content_hash("line")).collect())
        for lines in (source, written)
    )
    if mismatched := sorted({archive for archive, _ in expected ^ actual}):
        raise OutOfBalance(
            f"these archives do not hold the lines of their files: {mismatched}"
        )


@job
def sales_folder_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the source sales files into compressed monthly archives, and return the file index."""
    folder = Folder(spark, target or new_scratch_path(spark, "archives"))
    compact_files(Inputs(spark, data_dir).table("sales_text"), folder)
    return read_index(folder)
