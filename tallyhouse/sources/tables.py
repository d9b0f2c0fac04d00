"""Schemas and a reader for the Parquet input tables, covering the columns that the jobs use."""

from pyspark.sql import DataFrame, SparkSession

_DELIVERED_LINES_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp, line string"
)

SCHEMAS = {
    "sales_text": _DELIVERED_LINES_SCHEMA,
    "sales_delta_text": _DELIVERED_LINES_SCHEMA,
    "customer_text": "line_id bigint, line string",
    "customer_update_text": "line_id bigint, changed_at timestamp, received_at timestamp, line string",
    "report_archive_text": "report_id bigint, edition int, line_no bigint, line string",
    "state_zones": "state_code string, sales_region string, time_zone string",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_suppkey bigint, l_extendedprice double, l_shipdate timestamp_ntz",
    "events": "user_id bigint, value double, ts timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "nation": "n_nationkey int, n_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
