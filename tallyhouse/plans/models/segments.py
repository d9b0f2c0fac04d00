"""Customer segmentation by purchase frequency, gross spend and activity span."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.plans.inputs import Inputs
from tallyhouse.sources.scratch import materialize

_FEATURE_COLUMNS = ("sale_count", "gross", "span_days")


def build_customer_features(sales: DataFrame) -> DataFrame:
    """Return each customer's sale count, sum of positive amounts and days between first and last sale."""
    return sales.groupBy("cust_id").agg(
        F.count("*").alias("sale_count"),
        F.sum(F.greatest("amount", F.lit(0))).alias("gross"),
        F.datediff(F.max("sale_date"), F.min("sale_date")).alias("span_days"),
    )


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's features and ``segment``, assigned by k-means on the standardised log features."""
    features = materialize(build_customer_features(sales))
    scaled_columns = _standardise_log_features(features)
    if not scaled_columns:
        return features.withColumn("segment", F.lit(0))
    feature_vectors = features.withColumn(
        "point", array_to_vector(F.array(*scaled_columns))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-2,
        featuresCol="point",
        predictionCol="segment",
    )
    return k_means.fit(feature_vectors).transform(feature_vectors).drop("point")


def _standardise_log_features(features: DataFrame) -> list[Column]:
    """Return a z-score expression for each log-transformed feature with non-zero variance."""
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    stats = features.agg(
        *(F.struct(F.avg(column), F.stddev_pop(column)) for column in log_features)
    ).first()
    return [
        (column - mean) / stddev
        for column, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]


@job
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, gross spend and activity span."""
    return segment_customers(Inputs(spark, data_dir).sales())
