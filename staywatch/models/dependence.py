"""Partial dependence of a model's scores on each feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import double_literal
from staywatch.functions.outcomes import is_churn
from staywatch.functions.vectors import feature_name_at
from staywatch.models.base import Model
from staywatch.operators.profiling import exact_quantiles
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.session import create_small_df
from staywatch.sources.workspace import materialize_to_parquet


def partial_dependence(model: Model, scorable_df: DataFrame) -> DataFrame:
    """For each feature and each of its nine deciles, aggregate the scores of all rows with the feature set to that value.

    Rows are expanded and scored within their partition, so each task shuffles only one partial aggregate per grid
    point. Duplicate decile values of a feature share a grid point.
    """
    features_df = materialize_to_parquet(scorable_df.select(*FEATURE_COLUMNS))
    quantiles = exact_quantiles(features_df, 10)
    # Key grid points by quantile index rather than value, because round doubles collide in Spark's hash map.
    deciles = [
        (name, decile, float(value), values.index(value))
        for name, values in quantiles.items()
        for decile, value in enumerate(values, 1)
    ]
    grid = sorted(
        {
            (FEATURE_COLUMNS.index(name), quantile_index, value)
            for name, _, value, quantile_index in deciles
        }
    ) or [(0, 0, 0.0)]
    grid_sql = ", ".join(
        f"struct({feature_index} AS slot, {quantile_index} AS place, {double_literal(value)} AS value)"
        for feature_index, quantile_index, value in grid
    )
    feature_exprs = (
        f"IF(slot = {feature_index}, value, {name}) AS {name}"
        for feature_index, name in enumerate(FEATURE_COLUMNS)
    )
    expanded_df = features_df.selectExpr("*", f"inline(array({grid_sql}))").selectExpr(
        "slot", "place", *feature_exprs
    )
    aggregated_df = (
        model.score(expanded_df)
        .groupBy("slot", "place")
        .agg(
            F.count("*").alias("total"),
            F.avg("p_leave").alias("mean_p_leave"),
            F.count_if(is_churn()).alias("leavers"),
        )
    )
    # Only nine rows per feature, so this is small enough to broadcast.
    deciles_df = create_small_df(
        features_df.sparkSession,
        deciles,
        "feature string, decile int, feature_value double, place int",
    )
    joined_df = aggregated_df.withColumn("feature", feature_name_at()).join(
        F.broadcast(deciles_df), ["feature", "place"]
    )
    return joined_df.select(
        "feature", "decile", "feature_value", "total", "mean_p_leave", "leavers"
    )
