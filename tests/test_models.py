"""Model tests: the defining properties of each fit, and accuracy on held-out sales."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import with_input_relations
from tallyhouse.functions.calendar import DAY
from tallyhouse.plans.inputs import Inputs
from tallyhouse.plans.models.forecast import daily_sales_forecast, forecast_daily_sales
from tallyhouse.plans.models.lapse import customer_lapse_prediction, predict_lapses
from tallyhouse.plans.models.seasons import seasonal_baseline
from tallyhouse.plans.models.segments import customer_segments, segment_customers
from tests.comparison import assert_same_rows, exact, collect_rows, run_sql
from tests.datasets import NEW_YEAR_2024, make_sales_df, make_states_df


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def checked(result_df, prediction_col, reference_sql, data_dir):
    """Assert that all columns except the prediction match the reference SQL, and return the result as pandas."""
    table = result_df.toArrow()
    assert_same_rows(
        table.drop_columns(prediction_col),
        run_sql(with_input_relations(reference_sql), data_dir),
    )
    return table.to_pandas()


def forecasts(spark, data_dir):
    reference_sql = """WITH states AS (SELECT DISTINCT state FROM booked_sales WHERE sale_date < DATE '2024-12-01'),
              grid AS (SELECT state, DATE '2024-12-01' + CAST(unnest(range(31)) AS INTEGER) AS sale_date FROM states)
              SELECT state, sale_date, CAST(coalesce(sum(amount), 0) AS BIGINT) AS actual
              FROM grid LEFT JOIN booked_sales USING (state, sale_date) GROUP BY ALL"""
    return checked(
        daily_sales_forecast(spark, data_dir), "forecast", reference_sql, data_dir
    )


def risks(spark, data_dir):
    reference_sql = """SELECT cust_id, count(*) FILTER (sale_date < DATE '2024-07-01') AS prior_count,
                          NOT bool_or(sale_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31') AS lapsed
                   FROM valid_sales GROUP BY cust_id HAVING prior_count > 0"""
    return checked(
        customer_lapse_prediction(spark, data_dir), "risk", reference_sql, data_dir
    )


def segments(spark, data_dir):
    reference_sql = """SELECT cust_id, count(*) AS sale_count, CAST(sum(greatest(amount, 0)) AS BIGINT) AS gross,
                       CAST(max(sale_date) - min(sale_date) AS INTEGER) AS span_days
                FROM valid_sales GROUP BY cust_id"""
    return checked(
        customer_segments(spark, data_dir), "segment", reference_sql, data_dir
    )


def test_baseline_matches_iterative_proportional_fitting(spark, data_dir):
    reference_sql = """WITH months AS (SELECT DISTINCT state, make_date(year, month, 1) AS first FROM booked_sales),
              grid AS (SELECT state, first + CAST(unnest(range(day(last_day(first)))) AS INT) AS sale_date FROM months)
              SELECT state, sale_date, count(amount) AS sale_count
              FROM grid LEFT JOIN booked_sales USING (state, sale_date) GROUP BY ALL"""
    baseline_pdf = checked(
        seasonal_baseline(spark, data_dir), "expected", reference_sql, data_dir
    )
    labels = zip(
        *(
            (f"{state}{day.year}", day.month, day.weekday())
            for state, day in zip(baseline_pdf.state, baseline_pdf.sale_date)
        )
    )
    margins = [np.unique(label, return_inverse=True)[1] for label in labels]
    fitted = np.ones(len(baseline_pdf))
    for margin in margins * 500:
        fitted *= (
            np.bincount(margin, baseline_pdf.sale_count)
            / np.maximum(np.bincount(margin, fitted), 1e-300)
        )[margin]
    np.testing.assert_allclose(baseline_pdf.expected, fitted, rtol=1e-6)


def test_forecast_outperforms_zero_and_seasonal_naive_baselines(spark, medium_dir):
    forecast_pdf = forecasts(spark, medium_dir)
    last_week_pdf = exact(
        """SELECT state, isodow(sale_date) AS weekday, CAST(sum(amount) AS BIGINT) AS repeated FROM booked_sales
           WHERE sale_date BETWEEN DATE '2024-11-24' AND DATE '2024-11-30' GROUP BY ALL""",
        medium_dir,
    )
    forecast_pdf = (
        forecast_pdf.assign(weekday=forecast_pdf.sale_date.map(date.isoweekday))
        .merge(last_week_pdf, how="left")
        .fillna(0)
    )
    abs_error = abs(forecast_pdf.actual - forecast_pdf.forecast).sum()
    assert (
        abs_error < abs(forecast_pdf.actual).sum()
        and abs_error < abs(forecast_pdf.actual - forecast_pdf.repeated).sum()
    )


def test_forecast_is_finite_on_edge_case_data(spark, awkward_dir):
    assert np.isfinite(forecasts(spark, awkward_dir).forecast).all()


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    # 2024 begins on a Monday. Mondays have three sales, the other days one.
    sales = [
        (NEW_YEAR_2024 + day * DAY, "a", 10)
        for day in range(366)
        for _ in range(1 if day % 7 else 3)
    ]
    for row in forecast_daily_sales(
        make_sales_df(spark, *sales),
        make_states_df(spark, a="CA"),
        date(2024, 12, 1),
        31,
    ).collect():
        assert row.forecast == pytest.approx(row.actual)


def test_forecast_has_no_future_data_leakage(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    cutoff = date(2024, 12, 1)
    with_future, without_future = (
        collect_rows(
            forecast_daily_sales(sales_df, inputs.states(), cutoff, 31).drop("actual")
        )
        for sales_df in (
            inputs.sales(),
            inputs.sales().where(F.col("sale_date") < cutoff),
        )
    )
    assert with_future == without_future


def test_lapse_risk_meets_auc_threshold(spark, medium_dir):
    risk_pdf = risks(spark, medium_dir)
    lapsed_scores = risk_pdf.risk[risk_pdf.lapsed].to_numpy()
    retained_scores = risk_pdf.risk[~risk_pdf.lapsed].to_numpy()
    assert (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.85


def test_lapse_risk_is_valid_probability_on_edge_case_data(spark, awkward_dir):
    assert risks(spark, awkward_dir).risk.between(0, 1).all()


def test_customers_with_identical_history_get_same_risk(spark):
    # All four customers have identical training features, and half of them lapse.
    sales = [
        (day * DAY, cust_id, 1)
        for day, buyers in [(0, "abcd"), (15, "ab"), (25, "a")]
        for cust_id in buyers
    ]
    a, b, c, d = sorted(
        predict_lapses(
            make_sales_df(spark, *sales), date(1970, 1, 21), horizon_days=10
        ).collect()
    )
    assert [row.lapsed for row in (a, b, c, d)] == [False, True, True, True]
    assert 0 <= a.risk == b.risk <= 1 and 0 <= c.risk == d.risk <= 1


def test_lapse_risk_has_no_future_data_leakage(spark, small_dir):
    all_sales_df = Inputs(spark, small_dir).sales()
    cutoff = date(2024, 7, 1)
    with_future, without_future = (
        collect_rows(predict_lapses(sales_df, cutoff, 184).drop("lapsed"))
        for sales_df in (
            all_sales_df,
            all_sales_df.where(F.col("sale_date") < cutoff).repartition(3),
        )
    )
    assert with_future == without_future


def test_five_segments_are_compact_and_match_nearest_centroid(spark, medium_dir):
    segments_pdf = segments(spark, medium_dir)
    log_features = np.log1p(
        segments_pdf[["sale_count", "gross", "span_days"]].to_numpy(float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            scaled_features[segments_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((scaled_features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.25 * (
        scaled_features**2
    ).sum()


def test_every_customer_is_segmented_on_edge_case_data(spark, awkward_dir):
    assert segments(spark, awkward_dir).segment.between(0, 4).all()


@pytest.mark.parametrize(
    "amounts", [[5], [-5, -5, 0], [5, 500], [5, 5, 500], [1, 20, 20, 300]]
)
def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(spark, amounts):
    sales_df = make_sales_df(
        spark, *((0, f"c{i}", amount) for i, amount in enumerate(amounts))
    )
    customers = segment_customers(sales_df).collect()
    assignments = {(row.gross, row.segment) for row in customers}
    assert len(customers) == len(amounts)
    assert (
        len(assignments)
        == len({gross for gross, _ in assignments})
        == len({segment for _, segment in assignments})
    )
