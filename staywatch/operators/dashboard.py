"""Aggregations for the web dashboard: bar charts, and grouped reports served as JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import finite_or_null, percent
from staywatch.functions.outcomes import is_retained
from staywatch.functions.text import format_plain_decimal, range_label
from staywatch.operators.buckets import equal_frequency_buckets
from staywatch.operators.reports import churn_count_aggregates, with_churn_rate
from staywatch.sources.workspace import checkpoint_df

REPORT_MAPS = ("leavers_by_state", "stayers_by_state", "rate_by_intl_plan")

CHART_MAPS = {
    "rate_by_state": "state",
    "rate_by_service_calls": "customer_service_calls",
    "rate_by_account_length": "account_length",
}

_BAR_KEY_TYPES = {"category": "string", "calls": "double", "length": "bigint"}


def _explode_chart_bars(
    predictions: DataFrame, chart_keys: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per chart, with its ``prediction`` and its bar's grouping keys."""

    def build_bar_struct(chart: str, bar_keys: Mapping[str, Column]) -> Column:
        fields = (
            bar_keys.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _BAR_KEY_TYPES.items()
        )
        return F.struct(F.lit(chart).alias("chart"), *fields)

    return predictions.select(
        F.inline(F.array(*map(build_bar_struct, chart_keys, chart_keys.values()))),
        "prediction",
    )


def _categorical_chart_keys() -> dict[str, dict[str, Column]]:
    return {name: {"category": F.col(name)} for name in ("state", "international_plan")}


def _discrete_chart_keys() -> dict[str, dict[str, Column]]:
    return _categorical_chart_keys() | {
        "customer_service_calls": {"calls": finite_or_null("customer_service_calls")}
    }


def build_incremental_charts(predictions: DataFrame) -> DataFrame:
    """Build the state, international plan and service call charts, whose counts are additive across batches."""
    bars_df = _explode_chart_bars(predictions, _discrete_chart_keys())
    return with_churn_rate(
        bars_df.groupBy("chart", "category", "calls").agg(*churn_count_aggregates())
    )


def build_charts(predictions: DataFrame) -> DataFrame:
    """Build all four charts, one row per bar, in a single scan so that they reflect the same snapshot.

    Categorical bars are identified by ``category``, and numeric bars span ``lo`` to ``hi``.
    """
    bounds = (
        F.coalesce("calls", F.col(name).cast("double")).alias(name)
        for name in ("lo", "hi")
    )
    return with_churn_rate(
        _count_chart_bars(predictions).select(
            "chart", "category", *bounds, "total", "leavers"
        )
    )


def _count_chart_bars(predictions: DataFrame) -> DataFrame:
    bars_df = _explode_chart_bars(
        predictions,
        _discrete_chart_keys()
        | {"account_length": {"length": F.col("account_length")}},
    )
    counts_df = checkpoint_df(
        bars_df.groupBy("chart", *_BAR_KEY_TYPES).agg(*churn_count_aggregates())
    )
    lengths_df = counts_df.where("length IS NOT NULL").selectExpr(
        "0 AS slot", "length AS value", "total", "leavers"
    )
    buckets_df = equal_frequency_buckets(lengths_df).selectExpr(
        "'account_length' AS chart", "lo", "hi", "total", "leavers"
    )
    return counts_df.where("chart != 'account_length'").unionByName(
        buckets_df, allowMissingColumns=True
    )


def build_report_entries(predictions: DataFrame) -> DataFrame:
    """Build the key-value reports as ``report``, ``entry_key`` and ``entry_value`` rows in a single scan.

    JSON keys can't be null, so nulls become the string ``null`` and are grouped with that literal value.
    """
    entry_key = F.coalesce("category", F.lit("null")).alias("entry_key")
    counts = _explode_chart_bars(predictions, _categorical_chart_keys()).groupBy(
        "chart", entry_key
    )
    counts = counts.agg(
        *churn_count_aggregates(), F.count_if(is_retained()).alias("stayers")
    )
    is_state_chart = F.col("chart") == "state"
    report_values = [
        F.when(is_state_chart & (F.col("leavers") > 0), F.col("leavers")),
        F.when(is_state_chart & (F.col("stayers") > 0), F.col("stayers")),
        F.when(~is_state_chart, percent("leavers", "total")),
    ]
    reports_df = counts.withColumns(dict(zip(REPORT_MAPS, report_values)))
    entries_df = reports_df.unpivot(
        "entry_key", list(REPORT_MAPS), "report", "entry_value"
    )
    return entries_df.where(F.col("entry_value").isNotNull()).select(
        "report", "entry_key", "entry_value"
    )


def build_chart_entries(predictions: DataFrame) -> DataFrame:
    """Build the dashboard's churn rates as ``report``, ``entry_key`` and ``entry_value`` rows in a single scan.

    Service calls are keyed by count and account lengths by range. Nulls are handled as in ``build_report_entries``.
    """
    key_by_chart = {
        "state": F.col("category"),
        "customer_service_calls": format_plain_decimal(F.col("calls")),
        "account_length": range_label("lo", "hi"),
    }
    report = F.coalesce(
        *(F.when(F.col("chart") == chart, name) for name, chart in CHART_MAPS.items())
    )
    entry_key = F.coalesce(
        *(F.when(F.col("chart") == chart, key) for chart, key in key_by_chart.items()),
        F.lit("null")
    )
    grouped = (
        _count_chart_bars(predictions)
        .where(report.isNotNull())
        .groupBy(report.alias("report"), entry_key.alias("entry_key"))
    )
    totals_df = grouped.agg(*(F.sum(name).alias(name) for name in ("total", "leavers")))
    return totals_df.select(
        "report", "entry_key", percent("leavers", "total").alias("entry_value")
    )
