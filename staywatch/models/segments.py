"""Cluster predicted churners by usage, so that each segment can get its own retention offer."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.functions.outcomes import is_churn
from staywatch.models.classifiers import checkpoint_for_training
from staywatch.operators.customers import get_latest_predictions
from staywatch.operators.scaling import FeatureScale
from staywatch.operators.splitting import SEED
from staywatch.sources.workspace import materialize_to_parquet

USAGE_COLUMNS = (
    "total_day_minutes",
    "total_eve_minutes",
    "total_night_minutes",
    "total_intl_minutes",
    "customer_service_calls",
)


def leaver_segments(predictions: DataFrame, segments: int = 5) -> DataFrame:
    """Assign a k-means ``segment``, based on scaled usage, to each customer whose latest prediction is churn.

    ``distance`` is the Euclidean distance from the customer to the segment's centroid.
    """
    latest_df = get_latest_predictions(predictions, *USAGE_COLUMNS).where(
        is_churn() & all_finite(USAGE_COLUMNS)
    )
    churners_df = materialize_to_parquet(
        latest_df.select("customer_id", "doc_id", *USAGE_COLUMNS)
    )
    scale = FeatureScale.fit(churners_df, USAGE_COLUMNS)
    if not any(scale.deviations):
        # K-means needs at least two distinct points.
        return churners_df.selectExpr(
            "customer_id", "doc_id", "0 AS segment", "0D AS distance"
        )
    points_df = scale.apply(churners_df).withColumn(
        "point", array_to_vector("features")
    )
    kmeans = KMeans(
        k=segments,
        maxIter=50,
        tol=0.001,
        seed=SEED,
        featuresCol="point",
        predictionCol="segment",
    )
    clustered_df = kmeans.fit(
        checkpoint_for_training(points_df.select("point"), churners_df.count())
    ).transform(points_df)
    feature_cols = [F.col("features")[i] for i in range(len(USAGE_COLUMNS))]
    centroids_df = clustered_df.groupBy("segment").agg(
        F.array(*map(F.avg, feature_cols)).alias("mean")
    )
    squared_diffs = [
        (value - F.col("mean")[i]) ** 2 for i, value in enumerate(feature_cols)
    ]
    # Safe to broadcast: one row per segment.
    joined_df = clustered_df.join(F.broadcast(centroids_df), "segment")
    return joined_df.select(
        "customer_id", "doc_id", "segment", F.sqrt(sum(squared_diffs)).alias("distance")
    )
