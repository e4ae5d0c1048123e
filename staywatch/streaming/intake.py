"""Streaming jobs that archive and validate incoming topic records without scoring them."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import utc_day
from staywatch.operators import messages
from staywatch.schemas import RECORD_SCHEMA, REJECT_SCHEMA
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.streaming.batches import append_to_files, cached, for_each_batch

_log = logging.getLogger(__name__)

# Rejected records are rare and spread across all tasks. Repartition them to avoid many small files per batch.
_REJECTS_PER_FILE = 50_000


def archive_topic(
    spark: SparkSession,
    topic: str,
    archive: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Copy every record, byte for byte, to an archive partitioned by UTC day. The archive can be read as a topic."""
    records_df = (
        open_topic(spark, topic).stream().withColumn("sent_day", utc_day("sent_at"))
    )
    return append_to_files(records_df, archive, checkpoint, every, "sent_day")


def validate_topic(
    spark: SparkSession,
    topic: str,
    valid: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write scorable records to ``valid`` and quarantine the rest in ``rejects`` with a rejection reason."""
    valid_table = Table(spark, valid)
    valid_table.create(RECORD_SCHEMA)
    decoded_df = messages.decode(open_topic(spark, topic).stream(), ["features"])
    validated_df = decoded_df.select(
        *RECORD_SCHEMA.names, messages.feature_rejection_reason().alias("reason")
    )
    return for_each_batch(
        validated_df,
        make_quarantine_handler(spark, rejects, valid_table.append),
        checkpoint,
        every,
    )


def make_quarantine_handler(
    spark: SparkSession, rejects: str, on_accepted: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, str], None]:
    """Return a batch handler that quarantines records with a ``reason`` and passes the rest to ``on_accepted``.

    This keeps an invalid message from failing the whole batch. Empty outputs aren't written.
    """
    quarantine_table = Table(spark, rejects)
    quarantine_table.create(REJECT_SCHEMA)
    is_rejected = F.col("reason").isNotNull()

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(batch_df):
            accepted_count, rejected_count = batch_df.agg(
                F.count_if(~is_rejected), F.count_if(is_rejected)
            ).first()
            if accepted_count:
                on_accepted(batch_df.where(~is_rejected).drop("reason"), commit_id)
            if rejected_count:
                rejected_df = batch_df.where(is_rejected).select(*REJECT_SCHEMA.names)
                quarantine_table.append(
                    rejected_df.repartition(
                        math.ceil(rejected_count / _REJECTS_PER_FILE)
                    ),
                    commit_id,
                )
        _log.info(
            "batch %s: %d records accepted, %d rejected",
            commit_id,
            accepted_count,
            rejected_count,
        )

    return process_batch


def archive_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize an archive by topic partition and day, for reconciliation against the brokers."""
    archived_df = (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(archive)
        .withColumn("sent_day", utc_day("sent_at"))
    )
    return archived_df.groupBy("topic_partition", "sent_day").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("payload_bytes"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )
