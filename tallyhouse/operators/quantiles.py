"""Compute exact quantiles without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

# Each bucket covers this many low-order bits, so it holds at most 4096 distinct values.
_BUCKET_BITS = 12


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    work_folder: Folder | None = None,
) -> DataFrame:
    """Return each group's row count ``n`` and, for each percentile p, the value at rank ``ceil(n * p / 100)``.

    ``value_col`` must contain non-null integers. Rows are counted per value, then bucketed. Only the buckets are
    sorted per group; individual values are sorted only within the few buckets that contain a percentile.
    """
    value_counts = materialize(
        df.groupBy(*group_cols, value_col).count(), work_folder
    ).withColumn("bucket", F.shiftright(value_col, _BUCKET_BITS))
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        value_counts.groupBy(*group_cols, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "through": F.sum("size").over(group_window.orderBy("bucket")),
                "n": F.sum("size").over(group_window),
            }
        )
        .withColumn("below", F.col("through") - F.col("size"))
    )
    target_ranks = {
        name: F.expr(f"(n * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }
    contains_percentile = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: (rank > F.col("below")) & (rank <= F.col("through")),
    )

    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(*group_cols, "bucket").orderBy(value_col)
    )
    candidates = value_counts.join(
        buckets.filter(contains_percentile), [*group_cols, "bucket"]
    ).withColumn("through", cumulative_count)
    percentile_cols = [
        F.min(F.when(F.col("through") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return candidates.groupBy(*group_cols).agg(F.max("n").alias("n"), *percentile_cols)
