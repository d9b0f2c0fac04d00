"""Compare approximate aggregations with exact results computed by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.parsing import with_sale_calendar
from tallyhouse.plans.estimates.preview import (
    SAMPLED_SALES,
    estimate_totals_from_sample,
    sampled_sales_preview,
)
from tallyhouse.plans.estimates.sketches import (
    DAILY_SKETCHES,
    approx_active_customers,
    approx_amount_percentiles,
    approx_heavy_customers,
    daily_sketches,
    estimate_customers,
    estimate_heavy_hitters,
    estimate_percentiles,
)
from tallyhouse.plans.inputs import Inputs
from tests.comparison import exact, collect_rows
from tests.datasets import make_states_df

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def generate_sales_df(spark, num_rows, epoch, cust_id, amount):
    """Generate sales from SQL expressions evaluated over a sequential ``id`` column."""
    exprs = (
        f"{epoch} AS epoch",
        f"string({cust_id}) AS cust_id",
        f"int({amount}) AS amount",
    )
    return with_sale_calendar(spark.range(num_rows).selectExpr(*exprs))


def test_distinct_customer_estimates_are_within_five_percent(spark, store, data_dir):
    estimates = (
        approx_active_customers(spark, data_dir, store.folder.path)
        .toArrow()
        .to_pandas()
    )
    expected = exact(
        """SELECT state, year, month, day, count(*) AS sale_count, count(DISTINCT cust_id) AS truth
           FROM booked_sales GROUP BY state, ROLLUP (year, month, day)""",
        data_dir,
    )
    joined = estimates.merge(expected)
    assert len(joined) == len(estimates) == len(expected)
    assert (
        abs(joined.customers - joined.truth) <= np.maximum(0.05 * joined.truth, 2)
    ).all()
    assert joined.customers.min() == 1
    assert store.read(DAILY_SKETCHES).count() == (joined.grain == "day").sum()


def test_daily_sketches_stay_small_and_merge_without_double_counting(spark):
    sales_df = generate_sales_df(
        spark, 400_000, epoch="id div 200000 * 86400", cust_id="id % 300000", amount="1"
    )
    states_df = spark.range(300_000).selectExpr(
        "string(id) AS cust_id", "'CA' AS state"
    )
    sketches_df = daily_sketches(sales_df, states_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    for row in estimate_customers(sketches_df).collect():
        assert row.customers == pytest.approx(
            200_000 if row.grain == "day" else 300_000, rel=0.05
        )


def test_estimated_percentiles_are_observed_amounts_within_rank_error(spark, data_dir):
    estimates = approx_amount_percentiles(spark, data_dir).toArrow().to_pandas()
    expected = exact(
        """SELECT state, year, month, count(*) AS sale_count, list(amount ORDER BY amount) AS amounts
           FROM booked_sales GROUP BY state, ROLLUP (year, month)""",
        data_dir,
    )
    joined = estimates.merge(expected)
    assert len(joined) == len(estimates) == len(expected)
    for row in joined.itertuples():
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(row.amounts == getattr(row, name)) + 1
            assert (
                abs(ranks - quantile * row.sale_count).min()
                <= 0.005 * row.sale_count + 1
            )


def test_estimated_percentiles_stay_accurate_at_sketch_capacity(spark):
    num_rows = 1_000_000
    sales_df = generate_sales_df(
        spark,
        num_rows,
        epoch="id % 24 * 2700000",
        cust_id="'a'",
        amount=f"id * 7919 % {num_rows}",
    )
    (state_row,) = (
        estimate_percentiles(sales_df, make_states_df(spark, a="CA"))
        .where("grain = 'state'")
        .collect()
    )
    for name, quantile in QUANTILES.items():
        assert state_row[name] == pytest.approx(
            quantile * num_rows, abs=0.005 * num_rows
        )


def test_heavy_hitters_include_all_frequent_and_no_infrequent_customers(
    spark, data_dir
):
    estimates = approx_heavy_customers(spark, data_dir).toArrow().to_pandas()
    expected = exact(
        """SELECT year, cust_id, count(*) AS truth, CAST(sum(count(*)) OVER (PARTITION BY year) AS BIGINT) AS year_count
           FROM valid_sales GROUP BY year, cust_id""",
        data_dir,
    )
    joined = expected.merge(estimates, how="left")
    share = joined.truth / joined.year_count
    is_reported = joined.sale_count.notna()
    assert is_reported.sum() == len(estimates)
    assert is_reported[share >= 0.01].all() and not is_reported[share < 0.005].any()
    assert (abs(joined.sale_count - joined.truth) <= 0.005 * joined.year_count)[
        is_reported
    ].all()


def test_detects_heavy_hitter_at_exactly_one_percent_with_high_cardinality(spark):
    cust_id = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    (heavy_hitter,) = estimate_heavy_hitters(
        generate_sales_df(spark, 500_000, epoch="id", cust_id=cust_id, amount="1")
    ).collect()
    assert (heavy_hitter.cust_id, heavy_hitter.year_count) == ("", 500_000)
    assert heavy_hitter.sale_count == pytest.approx(5000, abs=2500)


def test_preview_is_within_sampling_error(spark, store, data_dir):
    preview = (
        sampled_sales_preview(spark, data_dir, store.folder.path).toArrow().to_pandas()
    )
    expected = exact(
        """SELECT state, year, count(*) AS n, CAST(sum(amount) AS BIGINT) AS sales, sum(pow(amount, 2)) AS squares
           FROM booked_sales GROUP BY ALL""",
        data_dir,
    )
    joined = expected.merge(preview)
    assert (
        len(joined) == len(preview)
        and (joined.n >= 200).sum() == (expected.n >= 200).sum()
    )
    assert (abs(joined.sampled - joined.n / 10) <= 2 * np.sqrt(joined.n) + 2).all()
    assert (
        abs(joined.estimated_sales - joined.sales) <= 20 * np.sqrt(joined.squares)
    ).all()
    assert (
        store.read(SAMPLED_SALES).count()
        == preview.sampled.sum()
        == pytest.approx(expected.n.sum() / 10, rel=0.2)
    )


def test_preview_sample_is_independent_of_row_order(spark, store, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    lines_df = inputs.table("sales_text")
    expected = collect_rows(
        estimate_totals_from_sample(store, lines_df, inputs.states())
    )
    assert (
        collect_rows(
            estimate_totals_from_sample(
                store, lines_df.repartition(5, "line"), inputs.states()
            )
        )
        == expected
    )
