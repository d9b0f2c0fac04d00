"""Sketch-based estimates. Each task shuffles one bounded-size sketch per group, regardless of its input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import LEVELS, date_parts
from tallyhouse.functions.numbers import sum_columns
from tallyhouse.operators.joins import join_preaggregated
from tallyhouse.operators.rollup import roll_up
from tallyhouse.operators.states import with_state
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.store import Store, Table

DAILY_SKETCHES = Table(
    "daily_sketches",
    "state string, year int, month int, day int, sale_count bigint, sketch binary",
)

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size takes about 50 KB and has a rank error of up to 0.14%.
_KLL_SIZE = 2048
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The frequent-items sketch overcounts by at most 3.5 / size of the rows, here under 0.1%.
_TRACKED_CUSTOMERS = 4096
# Every task emits a sketch for each year it reads, so pre-merge them in this many groups to limit the final fan-in.
_MERGE_BRANCHES = 256


def daily_sketches(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Return the exact ``sale_count`` and a HyperLogLog ``sketch`` of customer ids per state and day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("cust_id"), _REGISTER_BITS).alias("sketch")
    sale_counts = sales.select("cust_id", "sale_date", F.lit(1).alias("sale_count"))
    counts_with_state = join_preaggregated(
        sale_counts, states, "cust_id", ["sale_count"]
    )
    daily = counts_with_state.groupBy("state", "sale_date").agg(
        *sum_columns("sale_count"), sketch
    )
    return daily.withColumns(date_parts(F.col("sale_date"))).drop("sale_date")


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``customers`` at the state, year, month and day levels by merging the daily sketches."""
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    return roll_up(
        sketches, [*sum_columns("sale_count"), customer_count], levels=LEVELS[:3]
    )


def estimate_percentiles(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Estimate the ``p50``, ``p90`` and ``p99`` sale amounts at the state, year and month levels.

    The error bound applies to rank, not value. Each sale is added only to its monthly sketch; the year and state
    levels merge those sketches.
    """
    sales_with_state = with_state(
        sales.select("cust_id", "year", "month", "amount"), states
    )
    monthly_sketches = sales_with_state.groupBy("state", "year", "month").agg(
        F.count("*").alias("sale_count"),
        F.kll_sketch_agg_bigint("amount", _KLL_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(_QUANTILES.values()))
    ).alias("estimates")
    rolled_up = roll_up(
        monthly_sketches, [*sum_columns("sale_count"), estimates], levels=LEVELS[:2]
    )
    percentile_columns = {
        name: F.col("estimates")[index].cast("int")
        for index, name in enumerate(_QUANTILES)
    }
    return rolled_up.withColumns(percentile_columns).drop("estimates")


def estimate_heavy_hitters(sales: DataFrame) -> DataFrame:
    """Return customers with at least 1% of a year's sales lines. May include false positives just below 1%."""
    sketch = F.expr(f"approx_top_k_accumulate(cust_id, {_TRACKED_CUSTOMERS})").alias(
        "sketch"
    )
    # Counts are never underestimated, and fewer than 200 of them can reach 1%.
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_CUSTOMERS}), 200)"
    )
    return (
        sales.withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("year", "branch")
        .agg(F.count("*").alias("year_count"), sketch)
        .groupBy("year")
        .agg(*sum_columns("year_count"), frequent_items.alias("frequent"))
        .select(
            "year", "year_count", F.inline("frequent").alias("cust_id", "sale_count")
        )
        .filter(F.col("sale_count") * 100 >= F.col("year_count"))
        .select("year", "cust_id", "year_count", "sale_count")
    )


@job
def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish mergeable daily sketches and use them to estimate distinct customers per state and period."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    return estimate_customers(
        store.publish(DAILY_SKETCHES, daily_sketches(inputs.sales(), inputs.states()))
    )


@job
def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of sale amounts per state, year and month."""
    inputs = Inputs(spark, data_dir)
    return estimate_percentiles(inputs.sales(), inputs.states())


@job
def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that account for 1% or more of a year's sales lines, with approximate counts."""
    return estimate_heavy_hitters(Inputs(spark, data_dir).sales())
