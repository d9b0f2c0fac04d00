"""Ingestion of sales and customers into typed tables, with a quarantine for malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.lines import (
    customer_fault,
    is_valid_customer_line,
    is_sale,
    sale_fault,
)
from tallyhouse.operators.parsing import parse_customers, parse_sales
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import SCHEMAS

SALES = Table(
    "sales",
    "line_id bigint, cust_id string, epoch bigint, year int, month int, day int, hour int, amount int",
    partition_by=("year", "month"),
    writers=4,
)
MALFORMED_SALES = Table("malformed_sales", f"{SCHEMAS['sales_text']}, reason string")
CUSTOMERS = Table(
    "customers",
    "line_id bigint, cust_id string, name string, address string, rest string, state string",
)
MALFORMED_CUSTOMERS = Table(
    "malformed_customers", f"{SCHEMAS['customer_text']}, reason string"
)
QUARANTINE = Table(
    "quarantine",
    "source string, line_id bigint, line string, reason string, copies bigint",
)


def malformed_sales(lines: DataFrame) -> DataFrame:
    """Return the raw sales rows that fail validation, with the rejection ``reason``."""
    return _get_rejected_lines(lines, is_sale(F.col("line")), sale_fault(F.col("line")))


def malformed_customers(lines: DataFrame) -> DataFrame:
    """Return the raw customer rows that fail validation, with the rejection ``reason``."""
    return _get_rejected_lines(
        lines, is_valid_customer_line(F.col("line")), customer_fault(F.col("line"))
    )


def _get_rejected_lines(
    lines: DataFrame, is_valid: Column, reason: Column
) -> DataFrame:
    return lines.filter(~is_valid).withColumn("reason", reason)


def load_sales(store: Store, lines: DataFrame) -> None:
    """Overwrite the sales table and its quarantine table in one commit. Duplicate rows are preserved."""
    with store.commit("sales") as commit:
        commit.replace(SALES, parse_sales(lines))
        commit.replace(MALFORMED_SALES, malformed_sales(lines))


def load_customers(store: Store, lines: DataFrame) -> None:
    """Overwrite the customers table and its quarantine table in one commit. Rows are not deduplicated by id."""
    with store.commit("customers") as commit:
        commit.replace(CUSTOMERS, parse_customers(lines))
        commit.replace(MALFORMED_CUSTOMERS, malformed_customers(lines))


def list_malformed(sales_lines: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Return the distinct malformed lines per ``source``, with their ``reason`` and occurrence count (``copies``)."""
    sales = malformed_sales(sales_lines.select("line_id", "line")).withColumn(
        "source", F.lit("sales")
    )
    customers = malformed_customers(
        customer_lines.select("line_id", "line")
    ).withColumn("source", F.lit("customer"))
    return (
        sales.unionByName(customers)
        .groupBy("source", "line_id", "line", "reason")
        .agg(F.count("*").alias("copies"))
    )


@job
def ingest_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load raw sales text into a typed table partitioned by year and month."""
    store = Store(spark, target)
    load_sales(store, Inputs(spark, data_dir).table("sales_text"))
    return store.read(SALES)


@job
def ingest_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load raw customer text into a typed table, extracting the state from the end of each address."""
    store = Store(spark, target)
    load_customers(store, Inputs(spark, data_dir).table("customer_text"))
    return store.read(CUSTOMERS)


@job
def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every line that would fail a strict run, with the reason, so that it can be fixed upstream."""
    inputs = Inputs(spark, data_dir)
    malformed = list_malformed(
        inputs.table("sales_text"), inputs.table("customer_text")
    )
    return Store(spark, target).publish(QUARANTINE, malformed)
