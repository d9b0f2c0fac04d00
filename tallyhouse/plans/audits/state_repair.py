"""State inference for customers whose address does not end in a valid state code."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sales_aggregates
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.states import MEASURES
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize, scratch_folder

_POSTCODE_PATTERN = r"(?:\A|#)([0-9]{5})(?:#|\z)"


def repair_states(
    customers: DataFrame, sales: DataFrame, state_zones: DataFrame
) -> DataFrame:
    """Return each customer with an invalid ``old_state``, along with the inferred ``state`` and sales totals.

    ``evidence`` is ``address`` if a word in the address is a valid state code (case-insensitive). Failing that, it is
    ``postcode`` if more than half of the postcode's lines with a valid state agree, and ``none`` otherwise.
    """
    # Safe to collect: the reference table has at most one row per two-letter code.
    valid_states = [code for (code,) in state_zones.select("state_code").collect()]
    lines = customers.withColumn(
        "postcode", F.nullif(F.regexp_extract("rest", _POSTCODE_PATTERN, 1), F.lit(""))
    )
    tokens = F.split(F.translate("address", ascii_lowercase, ascii_uppercase), " ")
    address_state = F.try_element_at(
        F.filter(tokens, lambda token: token.isin(valid_states)), F.lit(-1)
    ).alias("by_address")

    # Select the line that determines each customer's state: the maximum state, with ties broken by lowest line_id.
    selected_line = F.max(
        F.struct("state", F.bitwise_not("line_id"), "address", "postcode")
    ).alias("line")
    deduped = (
        lines.groupBy("cust_id")
        .agg(selected_line)
        .select("cust_id", "line.*")
        .withColumnRenamed("state", "old_state")
    )
    invalid_customers = deduped.filter(~F.col("old_state").isin(valid_states)).select(
        "cust_id", "old_state", "postcode", address_state
    )

    evidence = F.when(F.col("by_address").isNotNull(), "address").when(
        F.col("by_postcode").isNotNull(), "postcode"
    )
    inferred_cols = (
        F.coalesce("by_address", "by_postcode").alias("state"),
        evidence.otherwise("none").alias("evidence"),
    )
    with scratch_folder(customers.sparkSession) as scratch_dir:
        majority_states = materialize(
            _find_majority_states(lines.filter(F.col("state").isin(valid_states))),
            scratch_dir,
        )
        repaired = lookup(
            materialize(invalid_customers, scratch_dir),
            majority_states,
            ["postcode"],
            "left",
        )
        customer_totals = sales.groupBy("cust_id").agg(*sales_aggregates())
        with_sales = repaired.select("cust_id", "old_state", *inferred_cols).join(
            customer_totals, "cust_id", "left"
        )
        return materialize(with_sales.fillna(0, list(MEASURES)))


def _find_majority_states(lines: DataFrame) -> DataFrame:
    state_counts = (
        lines.dropna(subset="postcode")
        .groupBy("postcode", "state")
        .count()
        .groupBy("postcode")
    )
    top_states = state_counts.agg(
        F.max_by("state", "count").alias("by_postcode"),
        F.expr("2 * max(count) > sum(count) AS wins"),
    )
    return top_states.filter("wins").drop("wins")


@job
def customer_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely state of customers with an invalid state code, with the sales that would be reattributed."""
    inputs = Inputs(spark, data_dir)
    return repair_states(
        inputs.customers(), inputs.sales(), inputs.table("state_zones")
    )
