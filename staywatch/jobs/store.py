"""Maintenance jobs for the prediction store. Every job is safe to interrupt and rerun."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.models.registry import load_model
from staywatch.operators.cleaning import scorable_rows
from staywatch.operators.customers import (
    get_customer_outcomes,
    get_unscored_subscribers,
    with_outcomes,
)
from staywatch.operators.ordering import earliest_id
from staywatch.schemas import FEATURE_COLUMNS, PREDICTION_SCHEMA
from staywatch.sources import predictions
from staywatch.sources.predictions import (
    CATCH_UP_ID_RANGE,
    STREAM_ID_RANGE,
    open_store,
    open_store_table,
)
from staywatch.sources.subscribers import read_subscribers
from staywatch.sources.tables import Table
from staywatch.sources.workspace import materialize_to_parquet

# These columns record write time rather than content, so they can differ between duplicates.
_WRITE_TIME_COLUMNS = ("stored_at", "stored_day", "stored_month")


def load_documents(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Load prediction documents with string-encoded numbers into a typed store, skipping known ``doc_id``s.

    An id stays known after compaction removes its row. An id that collides with a scorer's row raises an error.
    """
    documents_df = open_store(spark, source).read()
    table = open_store_table(spark, store)
    if table.is_written():
        # Read full documents only within the range of new ids, so a repeated load reads none.
        new_ids_df = _ids_to_load(documents_df, table)
        min_id, max_id, has_null_id = new_ids_df.agg(
            F.min("doc_id"), F.max("doc_id"), F.bool_or(F.isnull("doc_id"))
        ).first()
        in_bounds = F.col("doc_id").between(F.lit(min_id), F.lit(max_id))
        documents_df = documents_df.where(
            (in_bounds | F.isnull("doc_id")) if has_null_id else in_bounds
        )
        if min_id is not None and min_id < STREAM_ID_RANGE.stop:
            scored_df = table.read().where(in_bounds & F.col("unreadable").isNull())
            if not scored_df.join(documents_df, "doc_id", "left_semi").isEmpty():
                raise ValueError(
                    f"{source} has ids below {STREAM_ID_RANGE.stop}, which the scorers of {store} use"
                )
        known_ids_df = _read_known_ids(table).where(in_bounds)
        if not known_ids_df.isEmpty():
            documents_df = documents_df.join(known_ids_df, "doc_id", "left_anti")
    table.append(predictions.from_documents(documents_df))
    return table.read()


def _ids_to_load(documents_df: DataFrame, store: Table) -> DataFrame:
    """Return the document ids new to the store, plus those in the scorers' ranges, which need a collision check."""
    ids_df = documents_df.select("doc_id")
    known_ids_df = _read_known_ids(store).where(F.col("doc_id") >= STREAM_ID_RANGE.stop)
    # The id bounds are pushed down to the Parquet scans, so a small load reads little of a large store. Computing
    # them takes an extra pass over the input, which isn't worth it once its files reach half the store's size.
    if not documents_df.inputFiles() or 2 * _estimate_size_bytes(
        documents_df
    ) < _estimate_size_bytes(store.read()):
        min_id, max_id = ids_df.agg(F.min("doc_id"), F.max("doc_id")).first()
        known_ids_df = known_ids_df.where(
            F.col("doc_id").between(F.lit(min_id), F.lit(max_id))
        )
    return ids_df.join(known_ids_df, "doc_id", "left_anti")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and needs no scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _compacted_ids_table(store: Table) -> Table:
    return Table(store.spark, posixpath.join(store.location, "_compacted"))


def _read_known_ids(store: Table) -> DataFrame:
    """Return the ids of the store's current rows and of rows removed by compaction."""
    current_ids_df = store.read().select("doc_id")
    compacted_ids_table = _compacted_ids_table(store)
    return (
        current_ids_df.union(compacted_ids_table.read())
        if compacted_ids_table.is_written()
        else current_ids_df
    )


def catch_up(
    spark: SparkSession, subscribers: str, model: str, store: str
) -> DataFrame:
    """Score the customers missing from the store and append them to it. Returns the appended rows."""
    scorer = load_model(spark, model)
    table = open_store_table(spark, store)
    scored_df = scorer.score(
        scorable_rows(
            get_unscored_subscribers(read_subscribers(spark, subscribers), table.read())
        )
    )
    is_catch_up_id = F.col("doc_id") < CATCH_UP_ID_RANGE.stop
    last_id = (
        _read_known_ids(table).where(is_catch_up_id).agg(F.max("doc_id")).first()[0]
    )
    first_id = CATCH_UP_ID_RANGE.start if last_id is None else last_id + 1
    table.append(
        predictions.from_scored(
            scored_df, F.monotonically_increasing_id() + first_id, scorer.name
        )
    )
    return table.read().where(is_catch_up_id & (F.col("doc_id") >= first_id))


def rescore(spark: SparkSession, model: str, store: str) -> DataFrame:
    """Rescore every stored row with finite features using a new model; other rows keep their scores.

    Rows keep their ``doc_id`` and are updated in place, without a join. Each month is committed separately,
    and a rerun skips months already scored by a model of the same name. Returns the updated store.
    """
    scorer = load_model(spark, model)
    is_new_model = ~F.col("model_name").eqNullSafe(scorer.name)

    def rescore_month(month_df: DataFrame) -> DataFrame | None:
        if month_df.where(is_new_model & all_finite(FEATURE_COLUMNS)).isEmpty():
            return None
        is_rescored = F.col("prediction").isNotNull()
        old_prediction = F.col("stored_prediction")
        updates = {
            "prediction": F.coalesce("prediction", old_prediction),
            "probability": F.when(
                is_rescored, predictions.build_probability_array()
            ).otherwise(F.col("probability")),
            "model_name": F.when(is_rescored, scorer.name).otherwise(
                F.col("model_name")
            ),
            "replaced_prediction": F.when(
                is_rescored & is_new_model, old_prediction
            ).otherwise(F.col("replaced_prediction")),
        }
        return scorer.score(
            month_df.withColumnRenamed("prediction", "stored_prediction")
        ).withColumns(updates)

    return _update_by_month(open_store_table(spark, store), rescore_month)


def backfill_outcomes(spark: SparkSession, subscribers: str, store: str) -> DataFrame:
    """Backfill missing labels in the stored predictions with known outcomes from the subscriber table.

    Existing labels are never overwritten; ``label_status`` records whether a row's label was kept, conflicts with
    the outcome, was filled or is still unknown. Each month is committed separately, and a rerun skips months with
    no changes. Returns the updated store.
    """
    outcomes_df = materialize_to_parquet(
        get_customer_outcomes(read_subscribers(spark, subscribers)).where(
            "outcome IS NOT NULL"
        )
    )

    def backfill_month(month_df: DataFrame) -> DataFrame | None:
        updated_df = with_outcomes(
            month_df.withColumn("earlier_status", F.col("label_status")), outcomes_df
        )
        is_processed = month_df.where("label_status IS NULL").isEmpty()
        return (
            None
            if is_processed
            and updated_df.where("label_status != earlier_status").isEmpty()
            else updated_df
        )

    return _update_by_month(open_store_table(spark, store), backfill_month)


def _update_by_month(
    store: Table, update_fn: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Overwrite each month partition, oldest first, with the result of ``update_fn``; skip it if that is None."""
    stored_df = store.read()
    # This call rejects plain Parquet files, which have no month partitions to update.
    store.create(PREDICTION_SCHEMA)
    for partition_dirs in store.partitions().values():
        updated_df = update_fn(store.read(partition_dirs))
        if updated_df is not None:
            store.replace(updated_df.select(*stored_df.columns), folders=partition_dirs)
    return store.read()


def consolidate(spark: SparkSession, store: str) -> DataFrame:
    """Merge the small files that batches write to a store, without changing rows or rewriting large files.

    The record of committed batches is preserved, so replaying a batch is still a no-op. Returns the store.
    """
    table = open_store_table(spark, store)
    table.merge_small_files()
    return table.read()


def compact(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Deduplicate a store, removing the duplicate rows written by replayed batches.

    Rows are duplicates if their stored values match exactly, ignoring ids and write times. The earliest row
    is kept with all its columns, plus the group's row count in ``copies`` and latest write time in
    ``last_stored_at``. The output may be the store itself.
    """
    source = open_store(spark, store)
    stored_df = source.read()
    if "copies" not in stored_df.columns:
        stored_df = stored_df.withColumns(
            {"copies": F.lit(1), "last_stored_at": F.col("stored_at")}
        )
    time_columns = [name for name in _WRITE_TIME_COLUMNS if name in stored_df.columns]
    id_columns = [name for name in ("doc_id", "record_id") if name in stored_df.columns]
    dedup_columns = stored_df.drop(
        *id_columns, *time_columns, "copies", "last_stored_at"
    ).columns
    deduplicated_df = stored_df.groupBy(*dedup_columns).agg(
        *(earliest_id("stored_at", "doc_id", name).alias(name) for name in id_columns),
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
        F.max(F.coalesce("last_stored_at", "stored_at")).alias("last_stored_at"),
        *(F.min(name).alias(name) for name in time_columns),
    )
    table = (
        open_store_table(spark, output)
        if "stored_month" in time_columns
        else Table(spark, output)
    )
    if "stored_month" in time_columns and isinstance(source, Table):
        # Write the known ids first, so a failure between the two writes can't lose track of loaded documents.
        table.create(stored_df.schema)
        _compacted_ids_table(table).replace(_read_known_ids(source).distinct())
    table.replace(deduplicated_df.select(*stored_df.columns))
    return table.read()
