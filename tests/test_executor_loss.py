"""Test that multi-step jobs tolerate losing all executor state between any two steps."""

import pytest

from tallyhouse.catalog import get_all_jobs, load_expected_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "customer_concentration",
        "linked_customer_accounts",
        "refund_matching",
        "sales_report",
        "stream_hourly_close",
    ],
)
def test_result_survives_executor_loss_before_every_write(
    spark, awkward_dir, without_broadcasts, lose_executors, name
):
    job = get_all_jobs()[name]
    result_df = job(spark, awkward_dir)
    lose_executors()
    assert_matches_sql(result_df, load_expected_sql(job), awkward_dir)
