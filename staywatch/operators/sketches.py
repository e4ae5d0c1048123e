"""Approximate aggregations using sketches.

Each task builds fixed-size sketches, and only those are shuffled. They are merged in two stages, so that no task
has to merge a sketch from every other task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.functions.outcomes import is_probability, is_churn, stored_p_leave
from staywatch.functions.vectors import feature_name_at, unpivot_features
from staywatch.schemas import FEATURE_COLUMNS

_NUM_SHARDS = 256


def approx_feature_quantiles(
    df: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    num_bins: int = 10,
    size: int = 12_000,
) -> DataFrame:
    """Estimate evenly spaced quantiles of each feature's finite values. The default rank error is well within 0.1%."""
    values_df = df.select(unpivot_features(columns)).where(all_finite(["value"]))
    quantiles_df = _sketch_quantiles(
        values_df,
        "slot",
        "value",
        [cut_no / num_bins for cut_no in range(1, num_bins)],
        size,
    )
    exploded_df = quantiles_df.select(
        "slot", "total", F.posexplode("quantiles").alias("position", "cut_value")
    )
    cut_no = (F.col("position") + 1).alias("cut_no")
    return exploded_df.select(
        feature_name_at("slot", columns).alias("feature"), cut_no, "total", "cut_value"
    )


def risk_quantiles(predictions: DataFrame, size: int = 2500) -> DataFrame:
    """Estimate the p50, p90 and p99 churn probability by state. The default rank error is well within 0.5%."""
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    scores_df = predictions.select("state", stored_p_leave()).where(is_probability())
    quantiles_df = _sketch_quantiles(
        scores_df, "state", "p_leave", list(ranks.values()), size
    )
    return quantiles_df.select(
        "state",
        "total",
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(ranks)),
    )


def customers_by_state(predictions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct customers, and those ever predicted to churn, by state and ``overall``.

    Uses HyperLogLog sketches with 2**precision buckets, typically with under 1% error at the default. The
    per-state sketches are merged for the overall row, so the store is scanned once.
    """
    id_cols = {
        "customers": F.col("customer_id"),
        "leaver_customers": F.when(is_churn(), F.col("customer_id")),
    }
    shards_df = _group_by_shard(
        predictions.select("state", "customer_id", "prediction"), "state"
    ).agg(
        F.count("*").alias("total"),
        *(
            F.hll_sketch_agg(ids, precision).alias(name)
            for name, ids in id_cols.items()
        ),
    )
    merge_aggs = [F.coalesce(F.sum("total"), F.lit(0)).alias("total")]
    merge_aggs += [F.hll_union_agg(name).alias(name) for name in id_cols]
    states_df = shards_df.groupBy("state").agg(
        F.lit(False).alias("overall"), *merge_aggs
    )
    sketches_df = states_df.unionByName(
        states_df.agg(F.lit(True).alias("overall"), *merge_aggs),
        allowMissingColumns=True,
    )
    return sketches_df.select(
        "overall",
        "state",
        "total",
        *(F.hll_sketch_estimate(name).alias(name) for name in id_cols),
    )


def _sketch_quantiles(
    df: DataFrame, group_col: str, value_col: str, ranks: list[float], size: int
) -> DataFrame:
    """Return each group's exact ``total`` and its KLL sketch ``quantiles``, which are always observed values."""
    sketch = F.kll_sketch_agg_double(F.col(value_col).cast("double"), size)
    shards_df = _group_by_shard(df, group_col).agg(
        F.count("*").alias("total"), sketch.alias("sketch")
    )
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", size), F.lit(ranks)
    )
    return shards_df.groupBy(group_col).agg(
        F.sum("total").alias("total"), quantiles.alias("quantiles")
    )


def _group_by_shard(df: DataFrame, group_col: str) -> GroupedData:
    return df.withColumn("_shard", F.spark_partition_id() % _NUM_SHARDS).groupBy(
        group_col, "_shard"
    )
