"""Customer segmentation by payment frequency, tenure and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime import materialize
from starloom.star import Star

_FEATURE_COLUMNS = ("payment_count", "tenure_days", "recency_days")


def segment_customers(star: Star, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's features and `segment`, using k-means on standardized log features."""
    activity_df = materialize(
        star.dated_payments()
        .where("token_customer IS NOT NULL")
        .groupBy("token_customer")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("min(payment_date) AS first_day"),
            F.expr("max(payment_date) AS last_day"),
        )
    )
    (latest_day,) = activity_df.selectExpr("unix_date(max(last_day))").first()
    customers = activity_df.selectExpr(
        "token_customer",
        "payment_count",
        "bigint(datediff(last_day, first_day)) AS tenure_days",
        f"bigint({latest_day or 0} - unix_date(last_day)) AS recency_days",
    )
    feature_stats = customers.selectExpr(
        *(
            f"struct(avg(ln(1 + {c})), stddev_pop(ln(1 + {c})))"
            for c in _FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.selectExpr("*", "0L AS segment")
    standardized = [
        (F.log1p(column) - mean) / (stddev or 1.0)
        for column, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    return model.transform(features_df).selectExpr(
        *customers.columns, "bigint(prediction) AS segment"
    )
