"""Batch jobs that score subscribers and publish them to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.models.explanation import explain_churn_predictions
from staywatch.models.forest import Forest
from staywatch.models.registry import load_model
from staywatch.operators import messages
from staywatch.operators.cleaning import scorable_rows, sound_rows
from staywatch.operators.imputation import FillValues, get_imputable_rows
from staywatch.operators.scaling import fit_and_scale_features
from staywatch.sources.csv_files import read_csv
from staywatch.sources.subscribers import read_subscribers
from staywatch.sources.tables import publish
from staywatch.sources.topics import open_topic


def score_files(
    spark: SparkSession, source: str, model: str, output: str, own_scale: bool = False
) -> DataFrame:
    """Score the distinct rows of CSV files with a saved model and write them to a table.

    By default the model's saved scaler is used, and rows only need finite features. With ``own_scale``
    the files are prepared as for publishing: only complete rows are kept, and the scaler is fitted on
    those rows, so the scores match those from the streaming job.
    """
    scorer = load_model(spark, model)
    if own_scale:
        scored_df = scorer.score_features(_prepare_features(spark, source)).drop(
            "features"
        )
    else:
        scored_df = scorer.score(scorable_rows(read_csv(spark, source)))
    return publish(_with_p_stay(scored_df), output)


def score_subscribers(
    spark: SparkSession, subscribers: str, model: str, output: str
) -> DataFrame:
    """Score every distinct subscriber row with finite features, using the model's saved scaler."""
    scorable_df = scorable_rows(read_subscribers(spark, subscribers))
    return publish(_with_p_stay(load_model(spark, model).score(scorable_df)), output)


def learn_fills(spark: SparkSession, source: str, fills: str) -> None:
    """Save the median of each feature in the CSV files under ``source`` for imputing missing values."""
    FillValues.fit(read_csv(spark, source)).save(spark, fills)


def score_incomplete(
    spark: SparkSession, subscribers: str, fills: str, model: str, output: str
) -> DataFrame:
    """Impute and score the subscribers with missing features, which regular scoring skips."""
    imputed_df = FillValues.load(spark, fills).apply(
        get_imputable_rows(read_subscribers(spark, subscribers))
    )
    return publish(_with_p_stay(load_model(spark, model).score(imputed_df)), output)


def explain_subscribers(
    spark: SparkSession, subscribers: str, model: str, output: str
) -> DataFrame:
    """Write the subscribers predicted to churn, with each feature's contribution to their score."""
    forest = load_model(spark, model)
    if not isinstance(forest, Forest):
        raise ValueError(f"only forest tables can be explained; export {model} first")
    return publish(
        explain_churn_predictions(
            forest, scorable_rows(read_subscribers(spark, subscribers))
        ),
        output,
    )


def publish_files(spark: SparkSession, source: str, topic: str) -> None:
    """Clean CSV files, scale them by their own standard deviations and publish one JSON message per row to a topic."""
    open_topic(spark, topic).publish(messages.encode(_prepare_features(spark, source)))


def _prepare_features(spark: SparkSession, source: str) -> DataFrame:
    scaled_df, _ = fit_and_scale_features(sound_rows(read_csv(spark, source)))
    return scaled_df


def _with_p_stay(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("p_stay", 1 - F.col("p_leave"))
