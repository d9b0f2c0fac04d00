"""Integrity checks for published reports, and diffs between their editions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import LEVELS
from tallyhouse.functions.numbers import INT32_SPAN, sum_where
from tallyhouse.functions.report_lines import HEADER, is_total_line
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.parsing import parse_totals
from tallyhouse.operators.rollup import grain_name
from tallyhouse.operators.running import with_window_columns, with_range_slices
from tallyhouse.plans.archive.history import EDITION_KEY, get_deduplicated_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_folder


def check_layout(lines: DataFrame, scratch_dir: Folder | None = None) -> DataFrame:
    """Check that each edition starts with the header, and count lines that are malformed or not strictly sorted as text."""
    line, total = F.col("line"), F.col("total")
    classified = lines.select(
        *EDITION_KEY,
        "line_no",
        line.eqNullSafe(HEADER).alias("is_header"),
        F.when(is_total_line(line), line).alias("total")
    )
    sliced = with_range_slices(
        classified, [*EDITION_KEY, "line_no"], "slice", scratch_dir
    )
    lagged = with_window_columns(
        sliced,
        EDITION_KEY,
        slices=F.col("slice"),
        order=["line_no"],
        previous={"total_before": total},
    )
    header_first = F.min_by("is_header", "line_no")
    edition_stats = lagged.groupBy(*EDITION_KEY).agg(
        F.count("*").alias("line_count"),
        header_first.alias("header_first"),
        (F.count_if(total.isNull()) - header_first.cast("int")).alias("stray_lines"),
        F.count_if(total <= F.col("total_before")).alias("order_breaks"),
    )
    return edition_stats.withColumn(
        "intact", F.expr("header_first AND stray_lines = 0 AND order_breaks = 0")
    )


def check_totals(lines: DataFrame) -> DataFrame:
    """Return periods whose ``stated`` total differs from the sum of their child periods, classified by ``finding``.

    Each total is emitted once for its own period and once for its parent, which avoids a self-join.
    """
    levels = LEVELS[:-1]
    parent_cols = [
        F.when(F.col(child).isNotNull(), F.col(level)).alias(level)
        for level, child in zip(levels, LEVELS[1:])
    ]
    own_period = F.when(
        F.col("hour").isNull(), F.struct(*levels, F.lit(False).alias("is_child"))
    )
    parent_period = F.when(
        F.col("year").isNotNull(), F.struct(*parent_cols, F.lit(True).alias("is_child"))
    )
    periods = (
        get_deduplicated_totals(lines)
        .select(
            *EDITION_KEY, "state", "sales", F.inline(F.array(own_period, parent_period))
        )
        .filter(F.col("is_child").isNotNull())
        .groupBy(*EDITION_KEY, "state", *levels)
        .agg(
            sum_where(~F.col("is_child"), "sales").alias("stated"),
            sum_where(F.col("is_child"), "sales").alias("children_sum"),
        )
    )
    stated = F.col("stated")
    children_sum = F.col("children_sum")
    finding = (
        F.when(stated.isNull(), "missing_total")
        .when(children_sum.isNull(), "no_children")
        .when((stated - children_sum) % INT32_SPAN == 0, "wrapped")
        .otherwise("mismatch")
    )
    return periods.filter(~stated.eqNullSafe(children_sum)).select(
        *EDITION_KEY,
        grain_name(levels=levels).alias("grain"),
        "state",
        *levels,
        stated,
        children_sum,
        finding.alias("finding")
    )


def diff_editions(lines: DataFrame) -> DataFrame:
    """Return the totals added, removed or changed in each ``edition`` of a report relative to the previous one."""
    edition_window = Window.partitionBy("report_id").orderBy("edition")
    # Each edition is the new side of its own diff (unless it is the first) and the old side of the next edition's diff.
    diff_keys = {
        "new_in": F.when(
            F.lag("edition").over(edition_window).isNotNull(), F.col("edition")
        ),
        "old_in": F.lead("edition").over(edition_window),
    }
    editions = (
        lines.select(*EDITION_KEY)
        .distinct()
        .withColumns(diff_keys)
        .dropna(how="all", subset=list(diff_keys))
    )
    diff_sides = parse_totals(lookup(lines, editions, EDITION_KEY)).select(
        "report_id",
        "state",
        *LEVELS,
        "line_no",
        "sales",
        F.posexplode(F.array(*diff_keys)).alias("side", "edition")
    )
    periods = (
        diff_sides.filter(F.col("edition").isNotNull())
        .groupBy(*EDITION_KEY, "state", *LEVELS)
        .agg(
            _last_listed_sales(F.col("side") == 1).alias("old_sales"),
            _last_listed_sales(F.col("side") == 0).alias("new_sales"),
        )
    )
    old_sales = F.col("old_sales")
    new_sales = F.col("new_sales")
    change_type = (
        F.when(old_sales.isNull(), "added")
        .when(new_sales.isNull(), "removed")
        .otherwise("changed")
    )
    return periods.filter(~old_sales.eqNullSafe(new_sales)).select(
        *EDITION_KEY,
        grain_name().alias("grain"),
        "state",
        *LEVELS,
        old_sales,
        new_sales,
        change_type.alias("change")
    )


def _last_listed_sales(condition: Column) -> Column:
    return F.max_by("sales", F.when(condition, F.col("line_no"))).cast("bigint")


@job
def archive_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published report for a leading header, well-formed lines and strict lexicographic order."""
    with scratch_folder(spark) as scratch_dir:
        return materialize(
            check_layout(
                Inputs(spark, data_dir).table("report_archive_text"), scratch_dir
            )
        )


@job
def archive_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published totals that differ from the sum of their children, distinguishing int32 overflow from corruption."""
    return check_totals(Inputs(spark, data_dir).table("report_archive_text"))


@job
def archive_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the totals that changed between consecutive editions of each published report."""
    return diff_editions(Inputs(spark, data_dir).table("report_archive_text"))
