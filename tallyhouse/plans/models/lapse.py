"""Lapse (churn) prediction: the probability that a customer makes no purchase in the coming months.

To avoid leakage, the model is trained only on data before the cutoff. Training features are computed as of one
horizon earlier, and the label is whether the customer then made no purchase until the cutoff. Customers are scored
on the same features computed as of the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.functions.numbers import sum_where
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)
# Round the weights so that they do not depend on the floating-point summation order across tasks.
_WEIGHT_DIGITS = 5


def predict_lapses(sales: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return the ``risk`` of no sale within the horizon, and the outcome, per customer with a pre-cutoff sale."""
    daily_counts = sales.groupBy("cust_id", "sale_date").agg(
        F.count("*").alias("sale_count")
    )
    feature_snapshots = daily_counts.groupBy("cust_id").agg(
        _build_features_and_label(cutoff - timedelta(horizon_days), horizon_days).alias(
            "earlier"
        ),
        _build_features_and_label(cutoff, horizon_days).alias("now"),
    )
    customers = materialize(feature_snapshots.filter("now.prior_count > 0"))
    risk = _fit_risk_model(customers.select("earlier.*").filter("prior_count > 0"))
    return customers.select("cust_id", "now.*").select(
        "cust_id", "prior_count", "lapsed", risk.alias("risk")
    )


def _build_features_and_label(as_of: date, horizon_days: int) -> Column:
    """Build ``features`` from purchase days before ``as_of``, and the ``lapsed`` label (no sale within the horizon)."""
    days_ago = F.datediff(F.lit(as_of), "sale_date")
    prior_days_ago = F.when(days_ago > 0, days_ago)
    recency = F.min(prior_days_ago)
    tenure = F.max(prior_days_ago)
    frequency = F.count(prior_days_ago)
    # Expected number of purchase days since the last purchase, at the customer's historical rate.
    missed_purchase_days = recency * frequency / (tenure - recency + _LOOKBACK_DAYS[0])
    lookback_counts = [
        F.count_if(days_ago.between(1, lookback)) for lookback in _LOOKBACK_DAYS
    ]
    return F.struct(
        sum_where(days_ago > 0, "sale_count").alias("prior_count"),
        (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        F.array(
            *(
                F.log1p(value)
                for value in (
                    recency,
                    tenure,
                    frequency,
                    missed_purchase_days,
                    *lookback_counts,
                )
            )
        ).alias("features"),
    )


def _fit_risk_model(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return the lapse probability as an expression over ``features``."""
    total_count, lapsed_count = training_data.agg(
        F.count("*"), F.count_if("lapsed")
    ).first()
    if lapsed_count in (0, total_count):
        # A classifier needs both classes, so fall back to a constant Laplace-smoothed lapse rate.
        return F.lit((lapsed_count + 1) / (total_count + 2))
    # With so few features, iteratively reweighted least squares needs a fifth of the passes of a gradient-based solver.
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-2, tol=1e-2)
    model = regression.fit(
        training_data.select(
            array_to_vector("features").alias("features"), F.expr("int(lapsed) label")
        )
    )
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


@job
def customer_lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    horizon_days: int = 184,
) -> DataFrame:
    """Predict each buyer's risk of lapsing within the horizon (half a year by default), alongside the outcome."""
    return predict_lapses(Inputs(spark, data_dir).sales(), cutoff, horizon_days)
