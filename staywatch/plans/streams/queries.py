"""Queries that inspect messages and run the streaming jobs on the recorded topic.

The topic is replayed in two phases, and the job is stopped and resumed between them.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.outcomes import stored_p_leave, stored_p_stay
from staywatch.functions.vectors import feature_array_to_columns
from staywatch.jobs.scoring import publish_files
from staywatch.jobs.store import consolidate, load_documents
from staywatch.models.registry import ModelRegistry
from staywatch.operators import auditing, messages
from staywatch.operators.reports import state_overview
from staywatch.plans import inputs
from staywatch.plans.inputs import Replay, forest_address
from staywatch.schemas import ATTRIBUTE_COLUMNS
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.sources.warehouse import table_path
from staywatch.sources.workspace import Workspace
from staywatch.streaming import customers, intake, monitoring, retraining, scoring
from staywatch.streaming.batches import drain, running

# Cutover time from the live model to the candidate model.
ROLLOVER_AT = datetime(2025, 4, 4, tzinfo=timezone.utc)

_POLL_INTERVAL = "100 milliseconds"


def decode_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decode each recorded payload into typed columns, flagging malformed payloads."""
    decoded_df = messages.decode(inputs.read_topic_records(spark, warehouse))
    feature_count = F.array_size("features").alias("feature_count")
    return decoded_df.select(
        "record_id",
        "malformed",
        *ATTRIBUTE_COLUMNS,
        "label_index",
        feature_count,
        *feature_array_to_columns()
    )


def topic_delivery_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise missing and late records in each partition of the recorded topic."""
    return auditing.summarize_delivery(inputs.read_topic_records(spark, warehouse))


def publish_feature_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish the scoring files to a topic and read the messages back."""
    topic_path = Workspace(spark) / "topic"
    publish_files(
        spark, inputs.unpack_csv_files(spark, warehouse, "scoring_csv"), topic_path
    )
    return messages.decode(open_topic(spark, topic_path).read()).select(
        *ATTRIBUTE_COLUMNS, *feature_array_to_columns(), "label_index"
    )


def files_to_live_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the pipeline end to end: publish the scoring files, score the topic into the store, and report by state."""
    workspace = Workspace(spark)
    topic_path = workspace / "topic"
    store_path = workspace / "store"
    publish_files(
        spark, inputs.unpack_csv_files(spark, warehouse, "scoring_csv"), topic_path
    )
    model_uri = forest_address(warehouse)
    scoring.score_topic(
        spark,
        topic_path,
        model_uri,
        store_path,
        workspace / "rejects",
        workspace / "checkpoint",
    ).awaitTermination()
    return state_overview(Table(spark, store_path).read())


def archive_topic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive the topic and summarise the archive by partition and day."""
    archive_path = Workspace(spark) / "archive"
    Replay.of_topic(spark, warehouse).through(
        intake.archive_topic, archive=archive_path
    )
    return intake.archive_summary(spark, archive_path)


def reject_bad_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate the topic and return the quarantined records with their rejection reasons."""
    workspace = Workspace(spark)
    Replay.of_topic(spark, warehouse).through(
        intake.validate_topic, valid=workspace / "valid", rejects=workspace / "rejects"
    )
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return (
        Table(spark, workspace / "rejects")
        .read()
        .select("record_id", "reason", payload_bytes)
    )


def _score_topic(
    spark: SparkSession, warehouse: str, from_attributes: bool
) -> DataFrame:
    workspace = Workspace(spark)
    job_kwargs = {
        "model": forest_address(warehouse),
        "store": workspace / "store",
        "rejects": workspace / "rejects",
    }
    Replay.of_topic(spark, warehouse).through(
        scoring.score_topic, **job_kwargs, from_attributes=from_attributes
    )
    return Table(spark, workspace / "store").read()


def score_message_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each message's feature vector with the live model and return the stored predictions."""
    return _score_topic(spark, warehouse, from_attributes=False).select(
        "record_id",
        "customer_id",
        *ATTRIBUTE_COLUMNS,
        "label_index",
        "prediction",
        stored_p_stay(),
        stored_p_leave()
    )


def score_stream_from_attributes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each message's attributes with the live model and its saved scaler, and return the stored predictions."""
    predictions_df = _score_topic(spark, warehouse, from_attributes=True)
    return predictions_df.select(
        "record_id",
        "customer_id",
        "state",
        "label_index",
        stored_p_leave(),
        "prediction",
    )


def consolidate_prediction_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Combine historical predictions and the live model's topic scores in one store, tagging each row's source.

    Between replay phases, the store's small files are compacted and the history is loaded a second time.
    """
    workspace = Workspace(spark)
    replay = Replay.of_topic(spark, warehouse)
    history_path = table_path(warehouse, "prediction_docs")
    store_path = workspace / "store"

    def compact_and_reload() -> None:
        consolidate(spark, store_path)
        load_documents(spark, history_path, store_path)

    load_documents(spark, history_path, store_path)
    job_kwargs = {
        "model": forest_address(warehouse),
        "store": store_path,
        "rejects": workspace / "rejects",
    }
    replay.through(scoring.score_topic, between_waves=compact_and_reload, **job_kwargs)
    source = (
        F.when(F.col("record_id").isNull(), "history")
        .otherwise("topic")
        .alias("source")
    )
    source_id = F.coalesce("record_id", "doc_id").alias("source_id")
    return (
        Table(spark, store_path)
        .read()
        .select(
            source, source_id, "doc_id", "customer_id", "prediction", stored_p_leave()
        )
    )


def stream_deduplicate_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate messages, score them with the live model and return the stored predictions."""
    store_path = Workspace(spark) / "store"
    Replay.of_topic(spark, warehouse).through(
        scoring.score_distinct_messages,
        model=forest_address(warehouse),
        store=store_path,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    predictions_df = Table(spark, store_path).read()
    return predictions_df.select(
        "customer_id", "state", "label_index", stored_p_leave(), "prediction"
    )


def stream_score_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score files with the live model as they arrive in a directory and return the stored predictions."""
    store_path = Workspace(spark) / "store"
    replay = Replay.of_files(spark, warehouse, "scoring_csv")
    replay.through(
        scoring.score_folder, model=forest_address(warehouse), store=store_path
    )
    predictions_df = Table(spark, store_path).read()
    return predictions_df.select(
        "file_name", "state", "account_length", "label_index", "p_leave", "prediction"
    )


def stream_model_rollover(
    spark: SparkSession, warehouse: str, at: datetime = ROLLOVER_AT
) -> DataFrame:
    """Hot-swap the live model for the candidate while scoring the topic, and return the stored predictions."""
    workspace = Workspace(spark)
    replay = Replay.of_topic(spark, warehouse, split_at=at)
    registry = ModelRegistry(spark, workspace / "registry")
    scoring_args = (
        replay.source,
        registry.folder,
        workspace / "store",
        workspace / "rejects",
        workspace / "checkpoint",
    )
    with running(
        scoring.score_topic(spark, *scoring_args, every=_POLL_INTERVAL)
    ) as scoring_query:
        for phase, model_name in enumerate(["live", "candidate"]):
            registry.deploy(forest_address(warehouse, model_name))
            replay.deliver(phase)
            drain(scoring_query)
    predictions_df = Table(spark, workspace / "store").read()
    return predictions_df.select(
        "record_id", "model_name", stored_p_leave(), "prediction"
    )


def stream_upsert_customer_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert scores from the topic and return each customer's latest score, from the store or a newer message."""
    scores_path = Workspace(spark) / "scores"
    job_kwargs = {
        "model": forest_address(warehouse),
        "store": table_path(warehouse, "prediction_docs"),
    }
    Replay.of_topic(spark, warehouse).through(
        customers.track_customer_scores, **job_kwargs, scores=scores_path
    )
    return customers.CurrentScores(spark, scores_path).read()


def stream_new_leaver_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the alerts raised for customers stored as non-churners who are now predicted to churn."""
    alerts_path = Workspace(spark) / "alerts"
    job_kwargs = {
        "model": forest_address(warehouse),
        "store": table_path(warehouse, "prediction_docs"),
    }
    Replay.of_topic(spark, warehouse).through(
        customers.alert_on_new_leavers, **job_kwargs, alerts=alerts_path
    )
    return Table(spark, alerts_path).read()


def stream_dashboard_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the running churn rates by state, plan and service calls after the topic is fully consumed."""
    report_path = Workspace(spark) / "report"
    Replay.of_topic(spark, warehouse).through(
        monitoring.track_rates, model=forest_address(warehouse), report=report_path
    )
    return Table(spark, report_path).read()


def stream_hourly_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return hourly message volume, rejects, churn rate and accuracy after the topic is fully consumed."""
    report_path = Workspace(spark) / "report"
    Replay.of_topic(spark, warehouse).through(
        monitoring.track_hours, model=forest_address(warehouse), report=report_path
    )
    return Table(spark, report_path).read()


def stream_retrain_and_promote(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each model promotion decision and the number of messages its challenger subsequently scored.

    The scoring query runs throughout, starting with the live model. A challenger is trained after each replay phase.
    """
    workspace = Workspace(spark)
    replay = Replay.of_topic(spark, warehouse)
    registry = ModelRegistry(spark, workspace / "registry")
    registry.deploy(forest_address(warehouse))
    scoring_args = (
        replay.source,
        registry.folder,
        workspace / "store",
        workspace / "rejects",
        workspace / "scorer",
    )
    subscribers_path = table_path(warehouse, "subscribers")
    retraining_args = (
        replay.source,
        subscribers_path,
        registry.folder,
        workspace / "training",
        workspace / "trainer",
    )
    with running(
        scoring.score_topic(
            spark, *scoring_args, every=_POLL_INTERVAL, from_attributes=True
        )
    ) as scoring_query:
        for phase in range(replay.waves):
            replay.deliver(phase)
            drain(scoring_query)
            retraining.retrain_and_promote(
                spark, *retraining_args, least_new=1, least_growth=0.0
            ).awaitTermination()
    predictions_by_model = (
        Table(spark, workspace / "store")
        .read()
        .groupBy(F.col("model_name").alias("challenger"))
    )
    decisions_df = (
        retraining.open_decision_table(spark, workspace / "training")
        .read()
        .drop("address")
    )
    joined_df = decisions_df.join(
        predictions_by_model.agg(F.count("*").alias("messages_scored")),
        "challenger",
        "left",
    )
    return joined_df.select(*decisions_df.columns, "messages_scored").fillna(
        {"messages_scored": 0}
    )
