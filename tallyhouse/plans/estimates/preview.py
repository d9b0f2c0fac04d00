"""Preview of sales totals estimated from a deterministic sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.parsing import parse_sales
from tallyhouse.operators.states import with_state
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.store import Store, Table

SAMPLED_SALES = Table(
    "drawn_sales",
    "line_id bigint, cust_id string, state string, epoch bigint, year int, amount int",
)


def estimate_totals_from_sample(
    store: Store,
    lines: DataFrame,
    states: DataFrame,
    sampling_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Publish a 1-in-``sampling_factor`` sample of the sales and use it to estimate each state's yearly sales.

    Sampling uses a hash of ``line_id``, so it is independent of row order, partitioning and task retries. Lines
    are sampled before they are parsed.
    """
    is_sampled = F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(sampling_factor)) == 0
    sales = parse_sales(lines.filter(is_sampled)).select(
        "line_id", "cust_id", "epoch", "year", "amount"
    )
    sample = store.publish(SAMPLED_SALES, with_state(sales, states))
    return sample.groupBy("state", "year").agg(
        F.count("*").alias("sampled"),
        (F.sum("amount") * sampling_factor).alias("estimated_sales"),
    )


@job
def sampled_sales_preview(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate yearly state totals from a deterministic 10% sample of the sales."""
    inputs = Inputs(spark, data_dir)
    return estimate_totals_from_sample(
        Store(spark, target), inputs.table("sales_text"), inputs.states()
    )
