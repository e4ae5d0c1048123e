"""Running aggregates over the scored topic, written to a table after every micro-batch.

As in the scoring job, each batch is scored by the currently deployed model. Its counts are merged into the table, which
holds one small row per chart category or hour, so late records always count towards the correct row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.numbers import percent
from staywatch.functions.outcomes import is_valid_class, is_churn
from staywatch.functions.times import utc_hour
from staywatch.models.base import Model
from staywatch.models.registry import make_model_loader
from staywatch.operators import messages
from staywatch.operators.dashboard import build_incremental_charts
from staywatch.operators.reports import with_churn_rate
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.streaming.batches import for_each_batch


def chart_rates(records: DataFrame, model: Model) -> DataFrame:
    """Compute predicted churn rates of the scorable records by state, international plan and service calls."""
    fields = ["state", "international_plan", "customer_service_calls", "features"]
    return build_incremental_charts(
        model.score_features(messages.get_scorable_messages(records, fields))
    )


def hourly_health(records: DataFrame, model: Model) -> DataFrame:
    """Compute record and reject counts, predicted churn rate and live accuracy per UTC hour of ``sent_at``."""
    decoded_df = messages.decode(records, ["features", "label_index"])
    valid_features = F.when(
        messages.feature_rejection_reason().isNull(), F.col("features")
    )
    scored_df = model.score_features(decoded_df.withColumn("features", valid_features))
    hourly_counts_df = scored_df.groupBy(utc_hour("sent_at").alias("hour_start")).agg(
        F.count("*").alias("records"),
        F.count("prediction").alias("scored"),
        F.count_if(is_churn()).alias("leavers"),
        F.count_if(is_valid_class() & is_valid_class("label_index")).alias("labelled"),
        F.count_if(F.col("prediction") == F.col("label_index")).alias("correct"),
    )
    return _compute_health_metrics(hourly_counts_df)


def _compute_health_metrics(hourly_counts_df: DataFrame) -> DataFrame:
    return hourly_counts_df.select(
        "hour_start",
        "records",
        "scored",
        (F.col("records") - F.col("scored")).alias("rejected"),
        "leavers",
        percent("leavers", "scored").alias("leave_rate"),
        "labelled",
        F.try_divide("correct", "labelled").alias("accuracy"),
    )


def _aggregate_rates(rates: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("total", "leavers"))
    return with_churn_rate(rates.groupBy("chart", "category", "calls").agg(*sum_exprs))


def _aggregate_health(health: DataFrame) -> DataFrame:
    counts_df = health.withColumn(
        "correct", F.rint(F.col("accuracy") * F.col("labelled"))
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("records", "scored", "leavers", "labelled", "correct")
    )
    return _compute_health_metrics(counts_df.groupBy("hour_start").agg(*sum_exprs))


def track_rates(
    spark: SparkSession,
    topic: str,
    model: str,
    report: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the dashboard's churn rates by state, plan and service calls."""
    records = open_topic(spark, topic).stream()
    return for_each_batch(
        records,
        _make_running_totals_handler(
            records, chart_rates, _aggregate_rates, model, report
        ),
        checkpoint,
        every,
    )


def track_hours(
    spark: SparkSession,
    topic: str,
    model: str,
    report: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the hourly scoring health metrics, including past hours that receive late records."""
    records = open_topic(spark, topic).stream()
    return for_each_batch(
        records,
        _make_running_totals_handler(
            records, hourly_health, _aggregate_health, model, report
        ),
        checkpoint,
        every,
    )


def _make_running_totals_handler(
    records: DataFrame,
    compute_metrics: Callable[[DataFrame, Model], DataFrame],
    merge_totals: Callable[[DataFrame], DataFrame],
    model: str,
    report: str,
) -> Callable[[DataFrame, str], None]:
    load_model = make_model_loader(records.sparkSession, model)
    table = Table(records.sparkSession, report)
    table.create(compute_metrics(records, load_model()).schema)
    return lambda batch_df, commit_id: table.replace(
        merge_totals(compute_metrics(batch_df, load_model()).unionByName(table.read())),
        commit_id,
    )
