"""Queries that evaluate the saved random forests and stored scores, and measure feature drift."""

from pyspark.sql import DataFrame, SparkSession

from staywatch.models import calibration, dependence
from staywatch.models.forest import Forest
from staywatch.operators import customers, evaluation, messages, profiling
from staywatch.operators.cleaning import scorable_rows
from staywatch.plans import inputs
from staywatch.schemas import FEATURE_COLUMNS


def stored_accuracy(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the accuracy, precision and recall of the stored predictions."""
    return evaluation.confusion(inputs.read_predictions(spark, warehouse))


def accuracy_by_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the accuracy, precision and recall of the stored predictions by state, to show where the model fails."""
    return evaluation.confusion(inputs.read_predictions(spark, warehouse), "state")


def stored_score_auc(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the ROC AUC of the stored scores, by state and overall."""
    return evaluation.auc_by_state(inputs.read_predictions(spark, warehouse))


def threshold_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute precision, recall and accuracy at each alert threshold."""
    return evaluation.threshold_sweep(inputs.read_predictions(spark, warehouse))


def lift_by_decile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute lift by score decile: the actual churners a campaign reaches by contacting the highest risk first."""
    return evaluation.lift_by_decile(inputs.read_predictions(spark, warehouse))


def probability_calibration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the stored probabilities with observed churn rates in ten bins."""
    return evaluation.calibration(inputs.read_predictions(spark, warehouse))


def recalibrate_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit the two-parameter correction that calibrates the stored probabilities."""
    return calibration.recalibration(inputs.read_predictions(spark, warehouse))


def predicted_versus_actual(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count customers by latest prediction and actual outcome."""
    predictions_df = inputs.read_predictions(spark, warehouse)
    return customers.predicted_versus_actual(
        predictions_df, inputs.subscribers(spark, warehouse)
    )


def partial_dependence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the live model's partial dependence over the subscribers, at each feature's deciles."""
    scorable_df = scorable_rows(inputs.subscribers(spark, warehouse))
    return dependence.partial_dependence(Forest(spark, warehouse, "live"), scorable_df)


def feature_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each feature's drift (PSI) between the subscriber base and the topic messages."""
    messages_df = messages.decode(
        inputs.read_topic_records(spark, warehouse), FEATURE_COLUMNS
    )
    return profiling.compute_psi_drift(
        inputs.subscribers(spark, warehouse), messages_df
    )
