"""Batch scoring with the saved random forest models, and prediction store maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.outcomes import stored_p_leave, stored_p_stay
from staywatch.jobs import scoring, store
from staywatch.models.explanation import explain_churn_predictions
from staywatch.models.forest import Forest
from staywatch.operators import customers
from staywatch.operators.cleaning import scorable_rows
from staywatch.plans import inputs
from staywatch.schemas import ATTRIBUTE_COLUMNS, FEATURE_COLUMNS
from staywatch.sources.warehouse import table_path
from staywatch.sources.workspace import Workspace


def score_subscriber_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the cleaned rows of the scoring files with the live model, fitting the scaler on those rows."""
    source_path = inputs.unpack_csv_files(spark, warehouse, "scoring_csv")
    model_uri = inputs.forest_address(warehouse)
    scored_df = scoring.score_files(
        spark, source_path, model_uri, Workspace(spark) / "scored", own_scale=True
    )
    return scored_df.select(
        *ATTRIBUTE_COLUMNS, "label", "label_index", "p_stay", "p_leave", "prediction"
    )


def score_batch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the distinct rows of the scoring files, labelled or not, with the live model and its saved scaler."""
    source_path = inputs.unpack_csv_files(spark, warehouse, "scoring_csv")
    model_uri = inputs.forest_address(warehouse)
    scored_df = scoring.score_files(
        spark, source_path, model_uri, Workspace(spark) / "scored"
    )
    return scored_df.select(
        *ATTRIBUTE_COLUMNS, "label", "label_index", "p_stay", "p_leave", "prediction"
    )


def score_with_saved_scale(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the subscribers table with the live model and the scaler saved at training time."""
    subscribers_path = table_path(warehouse, "subscribers")
    model_uri = inputs.forest_address(warehouse)
    scored_df = scoring.score_subscribers(
        spark, subscribers_path, model_uri, Workspace(spark) / "scored"
    )
    return scored_df.select(
        "customer_id", "state", "label_index", "p_leave", "prediction"
    )


def impute_and_score(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute incomplete subscriber rows with the training files' medians and score them with the live model."""
    workspace = Workspace(spark)
    scoring.learn_fills(
        spark,
        inputs.unpack_csv_files(spark, warehouse, "training_csv"),
        workspace / "fills",
    )
    subscribers_path = table_path(warehouse, "subscribers")
    model_uri = inputs.forest_address(warehouse)
    scored_df = scoring.score_incomplete(
        spark, subscribers_path, workspace / "fills", model_uri, workspace / "scored"
    )
    return scored_df.select(
        "customer_id", *FEATURE_COLUMNS, "filled", "p_leave", "prediction"
    )


def explain_leaver_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top contributing feature for each subscriber the live model predicts will churn."""
    scorable_df = scorable_rows(inputs.subscribers(spark, warehouse))
    explained_df = explain_churn_predictions(
        Forest(spark, warehouse, "live"), scorable_df
    )
    return explained_df.select("customer_id", "p_leave", "top_feature", "contribution")


def attach_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join subscribers to the latest stored score with the same features and label."""
    joined_df = customers.attach_scores(
        inputs.subscribers(spark, warehouse), inputs.read_predictions(spark, warehouse)
    )
    return joined_df.select(
        "customer_id", "label_index", "doc_id", "prediction", "p_leave"
    )


def load_prediction_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the prediction documents into a typed store and return its rows."""
    loaded_df = store.load_documents(
        spark, table_path(warehouse, "prediction_docs"), Workspace(spark) / "store"
    )
    return loaded_df.select(
        "doc_id",
        "stored_day",
        "customer_id",
        *ATTRIBUTE_COLUMNS,
        "label_index",
        "prediction",
        stored_p_stay(),
        stored_p_leave(),
        "unreadable",
    )


def score_unscored_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score unscored customers with the live model and return the rows added to a copy of the store."""
    subscribers_path = table_path(warehouse, "subscribers")
    model_uri = inputs.forest_address(warehouse)
    added_df = store.catch_up(
        spark, subscribers_path, model_uri, inputs.create_store_copy(spark, warehouse)
    )
    return added_df.select("customer_id", "state", stored_p_leave(), "prediction")


def rescore_prediction_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rescore a copy of the store with the candidate model and return each row's old and new predictions."""
    model_uri = inputs.forest_address(warehouse, "candidate")
    updated_df = store.rescore(
        spark, model_uri, inputs.create_store_copy(spark, warehouse)
    )
    is_rescored = F.col("model_name").isNotNull()
    old_prediction = F.when(is_rescored, F.col("replaced_prediction")).otherwise(
        F.col("prediction")
    )
    return updated_df.select(
        "doc_id",
        old_prediction.alias("old_prediction"),
        is_rescored.alias("rescored"),
        "prediction",
        stored_p_leave(),
    )


def backfill_outcomes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill missing labels in a copy of the store from the subscribers table and return each label's status."""
    updated_df = store.backfill_outcomes(
        spark,
        table_path(warehouse, "subscribers"),
        inputs.create_store_copy(spark, warehouse),
    )
    return updated_df.select(
        "doc_id",
        "customer_id",
        "prediction",
        "label_index",
        F.col("label_status").alias("status"),
    )


def compact_prediction_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate replayed predictions in the store and return each remaining row with its occurrence count."""
    deduplicated_df = store.compact(
        spark, table_path(warehouse, "prediction_docs"), Workspace(spark) / "store"
    )
    return deduplicated_df.select(
        "doc_id", "stored_at", "customer_id", "prediction", "copies", "last_stored_at"
    )
