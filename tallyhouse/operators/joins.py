"""Fact-to-dimension joins that handle skewed join keys.

A dimension has one row per key and can be any size. DataFrames are broadcast only after a size check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.sizes import is_file_scan, fits_broadcast, fits_hash_join
from tallyhouse.operators.skew import estimate_salt_buckets


def join_preaggregated(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    measures: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` ahead of an aggregation. Facts that differ only in their measures may be summed first.

    Facts read directly from files use :func:`lookup`, costing one scan and one shuffle. Derived facts would have to be
    computed twice to detect hot keys, so they are pre-aggregated instead, reducing each hot key to one row per group.
    """
    if fits_broadcast(dimension) or fits_broadcast(facts) or is_file_scan(facts):
        return lookup(facts, dimension, [key], how)
    preaggregated = facts.groupBy(
        *(name for name in facts.columns if name not in measures)
    ).agg(*sum_columns(*measures))
    return preaggregated.join(
        dimension.hint(_choose_join_strategy(dimension)), key, how
    )


def join_and_sum(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    measures: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` and sum the measures, grouping by all other columns from both sides."""
    group_cols = [
        name
        for name in dimension.columns + facts.columns
        if name != key and name not in measures
    ]
    return (
        join_preaggregated(facts, dimension, key, measures, how)
        .groupBy(*group_cols)
        .agg(*sum_columns(*measures))
    )


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without aggregating; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    When both sides are large, hot keys are salted and their dimension rows are replicated for each salt. Undetected
    hot keys are left to adaptive query execution (AQE), which splits skewed partitions.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    if fits_broadcast(facts):
        return facts.join(_prefilter_dimension(dimension, facts, keys), keys, how)

    strategy = _choose_join_strategy(dimension)
    salt_buckets = estimate_salt_buckets(facts, keys, may_miss=True)
    if salt_buckets is None:
        return facts.join(dimension.hint(strategy), keys, how)
    # The partition id spreads duplicate rows across salts and, unlike a random number, is stable across task retries.
    salted_facts = facts.withColumn(
        "salt", F.pmod(F.hash(*facts.columns, F.spark_partition_id()), salt_buckets)
    )
    replicated_dimension = dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_facts.join(
        replicated_dimension.hint(strategy), [*keys, "salt"], how
    ).drop("salt")


def _prefilter_dimension(
    dimension: DataFrame, small_facts: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter a large dimension to a small batch's keys, using a broadcast semi join to avoid shuffling it."""
    return dimension.join(
        F.broadcast(small_facts.select(*keys).distinct()), keys, "left_semi"
    )


def _choose_join_strategy(dimension: DataFrame) -> str:
    """Choose a join hint. A shuffle hash join avoids sorting the facts, but only a sort-merge join can spill."""
    return "shuffle_hash" if fits_hash_join(dimension) else "merge"
