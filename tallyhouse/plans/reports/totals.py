"""Report totals as typed rows, at all five grains or at a single grain."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import job
from tallyhouse.functions.calendar import LEVELS
from tallyhouse.operators.rollup import (
    GRAINS,
    PERIOD_COLUMNS,
    PERIOD_SCHEMA,
    roll_up_cascading,
    five_grain_totals,
    hourly_totals,
    roll_up_hours,
)
from tallyhouse.operators.states import state_totals
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.files import Folder
from tallyhouse.sources.published import replacing
from tallyhouse.sources.scratch import new_scratch_path

TOTALS = "totals"


def compute_totals_at_grain(
    sales: DataFrame, states: DataFrame, grain: str
) -> DataFrame:
    """Compute exact ``sales`` totals, grouped by state and the calendar columns down to ``grain``."""
    return state_totals(sales, states, *LEVELS[: GRAINS.index(grain)]).drop(
        "sale_count"
    )


def write_totals_table(hourly_sales: DataFrame, folder: Folder) -> None:
    """Write the five-grain totals as plain Parquet, partitioned by grain to allow partition pruning."""
    roll_up_hours(hourly_sales, ["sales"]).hint("rebalance", "grain").write.partitionBy(
        "grain"
    ).parquet(folder.path)


def publish_totals(target: Folder, hourly_sales: DataFrame) -> DataFrame:
    """Replace ``<target>/totals``, which any Parquet reader can use, and return the stored rows."""
    with replacing(target, TOTALS) as staging:
        write_totals_table(hourly_sales, staging)
    return read_totals(target)


def read_totals(target: Folder) -> DataFrame:
    """Read the totals published under ``target``."""
    totals = target.spark.read.schema(f"{PERIOD_SCHEMA}, sales bigint").parquet(
        (target / TOTALS).path
    )
    return totals.select(*PERIOD_COLUMNS, "sales")


def create_totals_view(target: Folder, name: str) -> None:
    """Create a catalog view over the published totals. The path is stable, so the view reflects later runs."""
    path = (target / TOTALS).path.replace("`", "``")
    target.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(PERIOD_COLUMNS)}, sales FROM parquet.`{path}`"
    )


@job
def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's exact sales overall and by year, month, day and hour, without storing them."""
    inputs = Inputs(spark, data_dir)
    return five_grain_totals(inputs.sales(), inputs.states())


@job
def sales_rollup_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-grain totals as a union of grains, each aggregated from the next finer grain."""
    inputs = Inputs(spark, data_dir)
    return roll_up_cascading(hourly_totals(inputs.sales(), inputs.states()), ["sales"])


@job
def sales_rollup_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the five-grain totals as a typed table for SQL users and dashboards."""
    inputs = Inputs(spark, data_dir)
    folder = Folder(spark, target or new_scratch_path(spark, "totals"))
    return publish_totals(folder, hourly_totals(inputs.sales(), inputs.states()))


@job
def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time sales per state."""
    return _compute_totals_from_tables(spark, data_dir, "state")


@job
def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sales per state."""
    return _compute_totals_from_tables(spark, data_dir, "year")


@job
def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per state."""
    return _compute_totals_from_tables(spark, data_dir, "month")


@job
def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per state."""
    return _compute_totals_from_tables(spark, data_dir, "day")


@job
def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sales per state."""
    return _compute_totals_from_tables(spark, data_dir, "hour")


def _compute_totals_from_tables(
    spark: SparkSession, data_dir: str, grain: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return compute_totals_at_grain(inputs.sales(), inputs.states(), grain)
