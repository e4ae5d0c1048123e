"""Streaming jobs that score messages and files as they arrive.

If ``model`` is a registry, each batch is scored by the currently deployed model, without a restart.
A prediction made from a topic record keeps its ``record_id``, from which its ``doc_id`` is derived.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.numbers import all_finite
from staywatch.models.registry import make_model_loader
from staywatch.operators import messages
from staywatch.operators.cleaning import with_label_index
from staywatch.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTE_COLUMNS,
    DOUBLE,
    FEATURE_COLUMNS,
    PREDICTION_SCHEMA,
    STRING,
    build_schema,
)
from staywatch.session import clone_session
from staywatch.sources.csv_files import data_rows, read_csv_stream
from staywatch.sources.predictions import (
    STREAM_ID_RANGE,
    from_scored,
    to_doc_id,
    open_store,
)
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.streaming.batches import for_each_batch
from staywatch.streaming.intake import make_quarantine_handler

SCORED_FILE_ROW_SCHEMA = build_schema(
    file_name=STRING,
    **ATTRIBUTE_TYPES,
    label_index=DOUBLE,
    p_leave=DOUBLE,
    prediction=DOUBLE,
    model_name=STRING
)

# State grows with the stream, so keep it on executor disk with RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DEDUP_SALT_BUCKETS = 256


def score_topic(
    spark: SparkSession,
    topic: str,
    model: str,
    store: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
    from_attributes: bool = False,
) -> StreamingQuery:
    """Score each message and append it to the prediction store; quarantine those that can't be scored.

    By default a message is scored on the ``features`` scaled by its producer. With ``from_attributes``, its raw
    attributes are scaled with the model's own scaler instead, and ``features`` may be missing.
    """
    records_df = open_topic(spark, topic).stream()
    if from_attributes:
        decoded_df = messages.decode(records_df, [*ATTRIBUTE_COLUMNS, "label_index"])
        rejection_reason = messages.attribute_rejection_reason()
    else:
        decoded_df = messages.decode(records_df)
        rejection_reason = messages.feature_rejection_reason()
    # Keep the payload only for rejected records, since it accounts for most of a record's size.
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    validated_df = decoded_df.withColumn("reason", rejection_reason).withColumn(
        "payload", rejected_payload
    )
    process_batch = make_quarantine_handler(
        spark, rejects, _make_scoring_handler(spark, model, store, from_attributes)
    )
    return for_each_batch(validated_df, process_batch, checkpoint, every)


def score_distinct_messages(
    spark: SparkSession,
    topic: str,
    model: str,
    store: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = 0,
) -> StreamingQuery:
    """Deduplicate messages, however late a duplicate arrives, and score each once. Unscorable ones are skipped.

    Records are duplicates if their keys and payload bytes are equal. A SHA-256 digest of each message is kept in
    state. A salted deduplication runs first, so that a heavily repeated message doesn't skew a single task.
    The state's partition count is fixed on first start: ``state_partitions``, or else the session's setting.
    """
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    scorable_df = messages.get_scorable_messages(
        open_topic(
            clone_session(spark, _ROCKSDB_STATE_CONF | partition_conf), topic
        ).stream()
    )
    dedup_columns = {
        "digest": F.unhex(F.sha2("payload", 256)),
        "salt": F.pmod("record_id", F.lit(_DEDUP_SALT_BUCKETS)),
    }
    salted_df = scorable_df.withColumns(dedup_columns).drop("payload")
    deduplicated_df = salted_df.dropDuplicates(
        ["customer_id", "digest", "salt"]
    ).dropDuplicates(["customer_id", "digest"])
    score_and_store = _make_scoring_handler(spark, model, store)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        if open_store(spark, store).has(commit_id):
            # A replayed batch is already stored, but it must still be consumed to add its digests to the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            score_and_store(batch_df, commit_id)

    return for_each_batch(deduplicated_df, process_batch, checkpoint, every)


def _make_scoring_handler(
    spark: SparkSession, model: str, store: str, from_attributes: bool = False
) -> Callable[[DataFrame, str], None]:
    load_model = make_model_loader(spark, model)
    table = open_store(spark, store)
    table.create(PREDICTION_SCHEMA)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        live_model = load_model()
        scored_df = (
            live_model.score(batch_df)
            if from_attributes
            else live_model.score_features(batch_df)
        )
        table.append(
            from_scored(
                scored_df,
                to_doc_id(STREAM_ID_RANGE, F.col("record_id")),
                live_model.name,
            ),
            commit_id,
        )

    return process_batch


def score_folder(
    spark: SparkSession,
    source: str,
    model: str,
    store: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each CSV file that lands under ``source`` exactly once, using the model's saved scaler."""
    load_model = make_model_loader(spark, model)
    table = Table(spark, store)
    table.create(SCORED_FILE_ROW_SCHEMA)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        live_model = load_model()
        valid_df = with_label_index(
            data_rows(batch_df, "file_name").where(all_finite(FEATURE_COLUMNS))
        )
        scored_df = live_model.score(valid_df).withColumn(
            "model_name", F.lit(live_model.name)
        )
        table.append(scored_df.select(*SCORED_FILE_ROW_SCHEMA.names), commit_id)

    return for_each_batch(
        read_csv_stream(spark, source), process_batch, checkpoint, every
    )
