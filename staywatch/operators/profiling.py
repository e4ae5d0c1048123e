"""Feature profiling: missing values, summary statistics, quantiles, correlations and drift."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import (
    all_finite,
    finite_or_null,
    sample_deviation,
    integer_divide,
)
from staywatch.functions.vectors import unpivot_features
from staywatch.operators.ordering import with_preceding_sum
from staywatch.operators.scaling import FeatureScale
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.session import create_small_df
from staywatch.sources.workspace import materialize_to_parquet

# Lower bound on a bin's proportion, which keeps the PSI finite when a bin is empty.
_MIN_BIN_PROPORTION = 0.0001


def _fill_missing_features(
    summary_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add feature names to a per-slot summary. Features absent from it get a row with ``count_cols`` set to 0."""
    features_df = create_small_df(
        summary_df.sparkSession, enumerate(columns), "slot int, feature string"
    )
    joined_df = features_df.join(summary_df, "slot", "left").fillna(0, list(count_cols))
    return joined_df.select("feature", *summary_df.columns)


def profile_fields(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return each feature's null, non-finite and finite counts, and the min, max, mean and stddev of finite values."""
    values_df = df.select(unpivot_features(columns)).withColumn(
        "finite", finite_or_null("value").cast("double")
    )
    profile_df = values_df.groupBy("slot").agg(
        (F.count("*") - F.count("value")).alias("null_rows"),
        (F.count("value") - F.count("finite")).alias("non_finite_rows"),
        F.count("finite").alias("finite_rows"),
        F.min("finite").alias("minimum"),
        F.max("finite").alias("maximum"),
        F.avg("finite").alias("mean"),
        sample_deviation("finite").alias("std_dev"),
    )
    return _fill_missing_features(
        profile_df, columns, ["null_rows", "non_finite_rows", "finite_rows"]
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise Pearson correlations of finite-valued columns; null where either column is constant.

    The columns are scaled first, because Spark treats a column with very small variance as constant.
    """
    materialized_df = materialize_to_parquet(df.select(*columns))
    scale = FeatureScale.fit(materialized_df, columns)
    pairs = list(combinations(range(len(columns)), 2))
    correlations = {}
    if any(scale.deviations):
        vectors_df = materialized_df.select(
            array_to_vector(scale.scaled()).alias("values")
        )
        matrix = Correlation.corr(vectors_df, "values").first()[0]
        correlations = {
            pair: float(matrix[pair]) for pair in pairs if not math.isnan(matrix[pair])
        }
    return create_small_df(
        df.sparkSession,
        ((columns[a], columns[b], correlations.get((a, b))) for a, b in pairs),
        "variable_a string, variable_b string, correlation double",
    )


def compute_psi_drift(
    base_df: DataFrame,
    topic_df: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index ``psi``, binned by exact baseline quantiles (default: deciles).

    The bin edges are never computed. Given N baseline values, a value greater than b of them lies above
    exactly ``floor(num_bins * b / N)`` edges, and b is a cumulative sum over a single histogram.
    """
    datasets = ("base", "topic")
    combined_df = base_df.select(*columns, F.lit(True).alias("in_base")).union(
        topic_df.select(*columns, F.lit(False))
    )
    values_df = combined_df.select(unpivot_features(columns), "in_base").where(
        all_finite(["value"])
    )
    counts_df = values_df.groupBy("slot", "value").agg(
        F.count_if("in_base").alias("base"),
        F.count_if(~F.col("in_base")).alias("topic"),
    )
    ranked_df = with_preceding_sum(
        counts_df, ["slot"], ["value"], F.col("base"), "base_below"
    )
    # One row per feature, so it can be broadcast.
    totals_df = ranked_df.groupBy("slot").agg(
        *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in datasets)
    )
    bin_index = integer_divide(
        F.col("base_below") * num_bins, F.greatest("base_rows", F.lit(1))
    )
    binned_df = (
        ranked_df.join(F.broadcast(totals_df), "slot")
        .groupBy(*totals_df.columns, F.least(bin_index, F.lit(num_bins - 1)))
        .agg(*(F.sum(dataset).alias(dataset) for dataset in datasets))
    )
    expected, actual = (
        F.greatest(F.try_divide(dataset, f"{dataset}_rows"), F.lit(_MIN_BIN_PROPORTION))
        for dataset in datasets
    )
    psi = F.when(
        F.least("base_rows", "topic_rows") > 0,
        F.sum((actual - expected) * F.log(actual / expected)),
    )
    psi_df = binned_df.groupBy(*totals_df.columns).agg(psi.alias("psi"))
    return _fill_missing_features(psi_df, columns, ["base_rows", "topic_rows"]).drop(
        "slot"
    )


def exact_quantiles(
    df: DataFrame, num_bins: int, columns: Sequence[str] = FEATURE_COLUMNS
) -> dict[str, list[float]]:
    """Return the quantiles that split each feature's finite values into ``num_bins``, omitting features with none.

    Quantile k of N ascending values is the one at position ``ceil(k * N / num_bins)``. Positions come from cumulative
    sums over a single histogram of all features, and only the quantiles are collected to the driver.
    """
    # Keep bigint values alongside their double casts, which lose precision for very large integers.
    dtypes = dict(df.dtypes)
    bigint_values = F.array(
        *(
            F.col(name) if dtypes[name] == "bigint" else F.lit(None).cast("bigint")
            for name in columns
        )
    )
    values_df = df.select(
        unpivot_features(columns), bigint_values.alias("wholes")
    ).where(all_finite(["value"]))
    counts_df = values_df.groupBy(
        "slot", "value", F.get("wholes", "slot").alias("whole")
    ).count()
    ranked_df = with_preceding_sum(
        counts_df, ["slot"], ["value", "whole"], F.col("count"), "below"
    )
    # One row per feature, so it can be broadcast.
    totals_df = F.broadcast(
        ranked_df.groupBy("slot").agg(F.sum("count").alias("total"))
    )
    below, total = F.col("below"), F.col("total")
    first = integer_divide(below * num_bins, total) + 1
    last = integer_divide((below + F.col("count")) * num_bins, total)
    quantiles_df = (
        ranked_df.join(totals_df, "slot")
        .where(first <= last)
        .withColumn("cut", F.explode(F.sequence(first, last)))
    )
    quantiles = defaultdict(list)
    for row in sorted(
        quantiles_df.where(F.col("cut") < num_bins)
        .select("slot", "cut", "value", "whole")
        .collect()
    ):
        quantiles[columns[row.slot]].append(
            row.value if row.whole is None else row.whole
        )
    return dict(quantiles)
