"""Queries that fit and compare classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.outcomes import is_churn
from staywatch.jobs import scoring, training
from staywatch.models.export import write_forest_tables
from staywatch.models.registry import load_model
from staywatch.operators.reports import churn_count_aggregates, with_churn_rate
from staywatch.plans import inputs
from staywatch.schemas import ATTRIBUTE_COLUMNS
from staywatch.sources.warehouse import table_path
from staywatch.sources.workspace import Workspace


def train_and_save_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit three classifiers on the training files, save the random forest and return each hold-out accuracy."""
    return training.train(
        spark,
        inputs.unpack_csv_files(spark, warehouse, "training_csv"),
        Workspace(spark) / "model",
    )


def select_best_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit three classifiers on the subscribers, save and reload the best, and return each hold-out accuracy."""
    return training.select_best(
        spark, table_path(warehouse, "subscribers"), Workspace(spark) / "model"
    )


def tune_forest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the validation accuracy of six random forest hyperparameter sets, saving and testing the best model."""
    return training.tune(
        spark, table_path(warehouse, "subscribers"), Workspace(spark) / "model"
    )


def train_reload_and_score(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit a random forest on the training files, save and reload it, and apply it to the scoring files."""
    workspace = Workspace(spark)
    training.train(
        spark,
        inputs.unpack_csv_files(spark, warehouse, "training_csv"),
        workspace / "model",
        forest_only=True,
    )
    scoring_path = inputs.unpack_csv_files(spark, warehouse, "scoring_csv")
    scored_df = scoring.score_files(
        spark, scoring_path, workspace / "model", workspace / "scored"
    )
    return scored_df.select(*ATTRIBUTE_COLUMNS, "label", "p_leave", "prediction")
