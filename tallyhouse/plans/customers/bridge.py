"""Year-over-year sales bridge per state: customer acquisition, churn, expansion and contraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import coalesce_zero, sum_where, sum_columns
from tallyhouse.plans.inputs import Inputs


def compute_yearly_sales_bridge(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Split the year-over-year change from ``prior_sales`` to ``sales`` into four components per state and year.

    ``gained`` comes from customers with no sales in the prior year, ``lost`` from those with none in the current year,
    and ``grown`` and ``shrunk`` from those with sales in both. The year after a year with sales always has a row.
    """
    yearly_sales = (
        sales.groupBy("cust_id", "year")
        .agg(F.sum("amount").alias("spent"))
        .join(states, "cust_id")
    )
    # Emit each total for both its own year and the next, so the aggregation can reuse the join's shuffle.
    stack_expr = F.expr(
        "stack(2, year, NULL, spent, year + 1, spent, NULL) AS (year, prior_sales, sales)"
    )
    by_customer_year = yearly_sales.select("cust_id", "state", stack_expr).groupBy(
        "cust_id", "state", "year"
    )
    prior = F.col("prior_sales")
    current = F.col("sales")
    changes = by_customer_year.agg(*sum_columns("prior_sales", "sales")).withColumn(
        "change", coalesce_zero(current) - coalesce_zero(prior)
    )
    conditions = {
        "gained": prior.isNull(),
        "lost": current.isNull(),
        "grown": current > prior,
        "shrunk": current < prior,
    }
    return changes.groupBy("state", "year").agg(
        coalesce_zero(F.sum(prior)).alias("prior_sales"),
        *(
            coalesce_zero(sum_where(condition, "change")).alias(name)
            for name, condition in conditions.items()
        ),
        coalesce_zero(F.sum(current)).alias("sales"),
    )


@job
def yearly_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each state's yearly sales by gained, lost, grown and shrunk customers."""
    inputs = Inputs(spark, data_dir)
    return compute_yearly_sales_bridge(inputs.sales(), inputs.states())
