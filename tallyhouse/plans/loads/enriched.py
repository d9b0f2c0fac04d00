"""Tables built by joining sales with customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.states import buyers, with_state
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.store import Store, Table

TRANSACTING_CUSTOMERS = Table("transacting_customers", "cust_id string, state string")
ENRICHED_SALES = Table(
    "enriched_sales",
    "line_id bigint, cust_id string, state string, sale_date date, hour int, amount int, "
    "customer string, year int, month int",
    partition_by=("customer", "year", "month"),
    writers=4,
)


def get_transacting_customer_states(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Filter the customer-to-state lookup to customers with at least one sale of any amount."""
    return states.join(buyers(sales), "cust_id", "left_semi")


def publish_enriched_sales(
    store: Store, sales: DataFrame, states: DataFrame
) -> DataFrame:
    """Publish sales with their customer's state under ``customer=known``, partitioned by year and month.

    The same write routes sales with no matching customer to the ``customer=unknown`` partition, so the join
    runs only once.
    """
    facts = sales.select("line_id", "cust_id", "sale_date", "hour", "amount")
    partition_columns = {
        "customer": F.when(F.col("state").isNull(), "unknown").otherwise("known"),
        "year": F.year("sale_date"),
        "month": F.month("sale_date"),
    }
    return store.publish(
        ENRICHED_SALES, with_state(facts, states, "left").withColumns(partition_columns)
    )


@job
def transacting_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer ids with a sale, known or not, for requesting a filtered extract of the customer master."""
    return buyers(Inputs(spark, data_dir).sales())


@job
def transacting_customer_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the customer-to-state lookup, filtered to customers with sales."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    return store.publish(
        TRANSACTING_CUSTOMERS,
        get_transacting_customer_states(inputs.sales(), inputs.states()),
    )


@job
def enriched_sales_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every sale with its customer's state, for drilling down from totals to individual sales."""
    inputs = Inputs(spark, data_dir)
    enriched_sales = publish_enriched_sales(
        Store(spark, target), inputs.sales(), inputs.states()
    )
    return enriched_sales.filter(F.col("customer") == "known").drop(
        *ENRICHED_SALES.partition_by
    )
