"""Streaming jobs that combine new messages with each customer's history in the prediction store."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.outcomes import is_churn, is_retained, stored_p_leave
from staywatch.models.registry import make_model_loader
from staywatch.operators.customers import (
    get_prediction_history,
    with_baseline_prediction,
)
from staywatch.operators.messages import get_scorable_messages
from staywatch.operators.ordering import get_latest_per_key
from staywatch.schemas import BIGINT, DOUBLE, TIMESTAMP, build_schema
from staywatch.sources.predictions import read_predictions
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.sources.workspace import checkpoint_df
from staywatch.streaming.batches import cached, for_each_batch
from staywatch.streaming.history import CustomerHistory

ALERT_SCHEMA = build_schema(
    record_id=BIGINT,
    customer_id=BIGINT,
    sent_at=TIMESTAMP,
    p_leave=DOUBLE,
    baseline_doc_id=BIGINT,
)

# Broadcast the customer ids of up to this many records. Larger batches use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


class CurrentScores:
    """A merge-on-read table with the latest score for each customer.

    An upsert appends only the deduplicated batch, so its cost doesn't grow with the table. Reads select each
    customer's latest score across all commits, and the table is periodically compacted to just those rows. The
    result is independent of arrival order, so late and replayed batches can't overwrite newer scores.
    """

    # Keep the latest score. Ties prefer "topic", which sorts after "store", and then the higher id.
    _ORDER = ("scored_at", "source", "source_id")

    def __init__(self, spark: SparkSession, location: str, most_commits: int = 32):
        self.table = Table(spark, location)
        self.most_commits = most_commits

    def read(self) -> DataFrame:
        """Return the latest score for each customer."""
        return self._winners(self.table.read())

    def upsert(self, scores_df: DataFrame, commit_id: str) -> None:
        """Upsert scores by ``customer_id``. An older score never replaces a newer one."""
        self.table.append(self._winners(scores_df), commit_id)
        if self.table.commit_count() > self.most_commits:
            self.table.replace(self.read())

    def _winners(self, scores_df: DataFrame) -> DataFrame:
        return get_latest_per_key(scores_df, ["customer_id"], self._ORDER)


def _entries(
    scored_df: DataFrame, source: str, id_col: str, timestamp_col: str
) -> DataFrame:
    return scored_df.select(
        "customer_id",
        F.lit(source).alias("source"),
        F.col(id_col).alias("source_id"),
        F.col(timestamp_col).alias("scored_at"),
        "prediction",
        "p_leave",
    )


def _read_keyed_messages(spark: SparkSession, topic: str) -> DataFrame:
    records_df = (
        open_topic(spark, topic).stream().where(F.col("customer_id").isNotNull())
    )
    return get_scorable_messages(records_df, ["features"]).select(
        "record_id", "customer_id", "sent_at", "features"
    )


def track_customer_scores(
    spark: SparkSession,
    topic: str,
    model: str,
    store: str,
    scores: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's latest score: bootstrap from the store, then score and upsert each micro-batch."""
    get_model = make_model_loader(spark, model)
    current_scores = CurrentScores(spark, scores)
    if not current_scores.table.is_written():
        history_df = get_prediction_history(
            read_predictions(spark, store), stored_p_leave()
        )
        current_scores.upsert(
            _entries(history_df, "store", "doc_id", "stored_at"), "store"
        )

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        current_scores.upsert(
            _entries(
                get_model().score_features(batch_df), "topic", "record_id", "sent_at"
            ),
            commit_id,
        )

    return for_each_batch(
        _read_keyed_messages(spark, topic), process_batch, checkpoint, every
    )


def build_new_leaver_alerts(
    churners_df: DataFrame,
    predictions_df: DataFrame,
    broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Build alerts for predicted churners whose latest stored prediction as of ``sent_at`` was retention.

    A batch is small relative to the store, so a broadcast semi-join first filters the store without shuffling it.
    """
    if churners_df.count() <= broadcast_ids:
        customer_ids_df = F.broadcast(churners_df.select("customer_id"))
        predictions_df = checkpoint_df(
            get_prediction_history(predictions_df).join(
                customer_ids_df, "customer_id", "left_semi"
            )
        )
    new_churners_df = with_baseline_prediction(churners_df, predictions_df).where(
        is_retained("baseline.prediction")
    )
    return new_churners_df.withColumn(
        "baseline_doc_id", F.col("baseline.doc_id")
    ).select(*ALERT_SCHEMA.names)


def alert_on_new_leavers(
    spark: SparkSession,
    topic: str,
    model: str,
    store: str,
    alerts: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write an alert when a message is scored as churn and the customer's latest stored prediction was retention.

    A narrow, bucketed copy of the store is kept under the checkpoint. Each batch reads only its customers' buckets.
    """
    get_model = make_model_loader(spark, model)
    history = CustomerHistory(spark, store, posixpath.join(checkpoint, "history"))
    alerts_table = Table(spark, alerts)
    alerts_table.create(ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        scored_df = get_model().score_features(batch_df).where(is_churn())
        with cached(
            scored_df.select("record_id", "customer_id", "sent_at", "p_leave")
        ) as churners_df:
            alerts_table.append(
                build_new_leaver_alerts(churners_df, history.of(churners_df)), commit_id
            )

    return for_each_batch(
        _read_keyed_messages(spark, topic), process_batch, checkpoint, every
    )
