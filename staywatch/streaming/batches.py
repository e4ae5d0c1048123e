"""Helpers for running streaming queries with exactly-once writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, commit_id)`` for each micro-batch. An error stops the query; a restart replays the batch.

    ``commit_id`` is stable across replays and differs between checkpoints, so tables can use it as an
    idempotency key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return (
        _build_stream_writer(stream_df, checkpoint, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def append_to_files(
    stream_df: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None,
    *partition_by: str,
) -> StreamingQuery:
    """Append a stream to Parquet files with Spark's built-in file sink. Best for jobs with a single output."""
    return _build_stream_writer(stream_df, checkpoint, trigger_interval).start(
        folder, "parquet", partitionBy=list(partition_by)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it when the block exits."""
    try:
        yield query
    finally:
        query.stop()


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # Wait twice: the first call can return early if a source poll started just before the data arrived.
    query.processAllAvailable()
    query.processAllAvailable()
