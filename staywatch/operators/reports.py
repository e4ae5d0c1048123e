"""Reports on typed predictions: predicted churn, overall and by group.

Every stored row is counted, including duplicates. Strings are compared exactly and null forms its own group. Rates
are percentages of the *predicted* class; a row whose prediction is neither class counts only toward the totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.numbers import finite_or_null, percent
from staywatch.functions.outcomes import (
    LEAVE,
    STAY,
    is_churn,
    is_retained,
    stored_p_leave,
    stored_p_stay,
)
from staywatch.functions.text import range_label
from staywatch.functions.times import utc_day
from staywatch.functions.vectors import feature_name_at
from staywatch.operators.buckets import NUM_BUCKETS, equal_frequency_buckets, histogram
from staywatch.schemas import CATEGORICAL_COLUMNS, FEATURE_COLUMNS

PROFILE_COLUMNS = (
    "state",
    "account_length",
    "area_code",
    "international_plan",
    "voice_mail_plan",
)


def churn_count_aggregates() -> list[Column]:
    """Return aggregates for the row count (``total``) and the predicted churn count (``leavers``)."""
    return [F.count("*").alias("total"), F.count_if(is_churn()).alias("leavers")]


def with_churn_rate(counts_df: DataFrame) -> DataFrame:
    """Add ``leave_rate``, which is ``leavers`` as a percentage of ``total``."""
    return counts_df.withColumn("leave_rate", percent("leavers", "total"))


def _filter_by_prediction(predictions: DataFrame, predicted_class: float) -> DataFrame:
    return predictions.where(F.col("prediction") == predicted_class)


def leaver_profiles(predictions: DataFrame) -> DataFrame:
    """Return the region, account length and plans of each row predicted to churn."""
    return _filter_by_prediction(predictions, LEAVE).select(*PROFILE_COLUMNS)


def stayer_profiles(predictions: DataFrame) -> DataFrame:
    """Return the region, account length and plans of each row predicted to be retained."""
    return _filter_by_prediction(predictions, STAY).select(*PROFILE_COLUMNS)


def leaver_scores(predictions: DataFrame) -> DataFrame:
    """Return the predicted class and both class probabilities of each row predicted to churn."""
    return _filter_by_prediction(predictions, LEAVE).select(
        "prediction", stored_p_stay(), stored_p_leave()
    )


def stayer_scores(predictions: DataFrame) -> DataFrame:
    """Return the predicted class and both class probabilities of each row predicted to be retained."""
    return _filter_by_prediction(predictions, STAY).select(
        "prediction", stored_p_stay(), stored_p_leave()
    )


def leave_probabilities(predictions: DataFrame) -> DataFrame:
    """Return the churn probability of every stored row."""
    return predictions.select(stored_p_leave())


def most_recent(predictions: DataFrame, rows: int = 20) -> DataFrame:
    """Preview the most recently stored rows. Each task keeps only its top N, which avoids a global sort."""
    preview_df = predictions.select(
        "doc_id", "stored_at", "customer_id", "state", "prediction", stored_p_leave()
    )
    return preview_df.orderBy(F.desc("stored_at"), F.desc("doc_id")).limit(rows)


def distinct_states(predictions: DataFrame) -> DataFrame:
    """Return the distinct states."""
    return predictions.select("state").distinct()


def headline_figures(predictions: DataFrame) -> DataFrame:
    """Return one row with the total count and the predicted retention and churn counts and rates, in a single scan."""
    counts_df = predictions.agg(
        F.count("*").alias("total_clients"),
        F.count_if(is_retained()).alias("prediction_0"),
        F.count_if(is_churn()).alias("prediction_1"),
    )
    return counts_df.select(
        "*",
        percent("prediction_0", "total_clients").alias("subscribing_rate"),
        percent("prediction_1", "total_clients").alias("unsubscribing_rate"),
    )


def leavers_by_state(predictions: DataFrame) -> DataFrame:
    """Count the rows predicted to churn by state, omitting states with none."""
    return (
        _filter_by_prediction(predictions, LEAVE)
        .groupBy("state")
        .agg(F.count("*").alias("leavers"))
    )


def stayers_by_state(predictions: DataFrame) -> DataFrame:
    """Count the rows predicted to be retained by state, omitting states with none."""
    return (
        _filter_by_prediction(predictions, STAY)
        .groupBy("state")
        .agg(F.count("*").alias("stayers"))
    )


def churn_rate_by(predictions: DataFrame, *groups: Column | str) -> DataFrame:
    """Compute ``total``, ``leavers`` and ``leave_rate`` for each group."""
    return with_churn_rate(predictions.groupBy(*groups).agg(*churn_count_aggregates()))


def rate_by_state(predictions: DataFrame) -> DataFrame:
    """Compute the predicted churn rate by state."""
    return churn_rate_by(predictions, "state")


def rate_by_intl_plan(predictions: DataFrame) -> DataFrame:
    """Compute the predicted churn rate with and without an international plan."""
    return churn_rate_by(predictions, "international_plan")


def rate_by_service_calls(predictions: DataFrame) -> DataFrame:
    """Compute the predicted churn rate by number of service calls. Null and non-finite values share one group."""
    return churn_rate_by(
        predictions,
        finite_or_null("customer_service_calls").alias("customer_service_calls"),
    )


def state_overview(predictions: DataFrame) -> DataFrame:
    """Compute each state's row count, predicted churn and retention counts, and churn rate."""
    counts_df = predictions.groupBy("state").agg(
        *churn_count_aggregates(), F.count_if(is_retained()).alias("stayers")
    )
    return with_churn_rate(counts_df)


def rate_by_account_length(
    predictions: DataFrame, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute the predicted churn rate by equal-frequency bucket of account length."""
    buckets_df = equal_frequency_buckets(
        histogram(predictions, ["account_length"]), buckets
    )
    label = range_label("lo", "hi").alias("range_label")
    return with_churn_rate(
        buckets_df.select("bucket", "lo", "hi", label, "total", "leavers")
    )


def rate_by_feature_ranges(
    predictions: DataFrame,
    names: Sequence[str] = FEATURE_COLUMNS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute the predicted churn rate by equal-frequency bucket of every feature, in a single scan."""
    buckets_df = equal_frequency_buckets(histogram(predictions, names), buckets)
    return with_churn_rate(
        buckets_df.select(feature_name_at("slot", names).alias("feature"), "*").drop(
            "slot"
        )
    )


def rate_subtotals(
    predictions: DataFrame, groups: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute the predicted churn rate for every subset of ``groups``; ``rolled_up`` is a bitmask of omitted columns.

    The cube replicates its input once per grouping set, so the rows are pre-aggregated to the finest grain.
    """
    counts_df = predictions.groupBy(*groups).agg(*churn_count_aggregates())
    cube_df = counts_df.cube(*groups).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("total").alias("total"),
        F.sum("leavers").alias("leavers"),
    )
    return with_churn_rate(cube_df.select("rolled_up", *groups, "total", "leavers"))


def daily_trend(predictions: DataFrame) -> DataFrame:
    """Compute each state's predicted churn rate by UTC day and over a trailing window of seven calendar days."""
    daily_df = churn_rate_by(
        predictions, "state", utc_day("stored_at").alias("stored_day")
    )
    week_window = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("stored_day"))
        .rangeBetween(-6, 0)
    )
    rolling_df = daily_df.withColumns(
        {f"week_{name}": F.sum(name).over(week_window) for name in ("total", "leavers")}
    )
    return rolling_df.withColumn(
        "week_leave_rate", percent("week_leavers", "week_total")
    ).drop("week_leavers")
