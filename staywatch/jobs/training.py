"""Jobs that train and save models. Scalers and models are fitted on a random 70% split; no job overwrites a model."""

from pyspark.sql import DataFrame, SparkSession

from staywatch.models import experiments
from staywatch.models.classifiers import TrainedModel, build_classifiers
from staywatch.models.comparison import judge
from staywatch.models.export import write_forest_tables
from staywatch.models.registry import ModelRegistry
from staywatch.operators.cleaning import usable_rows
from staywatch.operators.splitting import TEST
from staywatch.session import create_small_df
from staywatch.sources.csv_files import read_csv
from staywatch.sources.files import require_path_absent
from staywatch.sources.subscribers import read_subscribers


def train(
    spark: SparkSession, source: str, model: str, forest_only: bool = False
) -> DataFrame:
    """Fit the three classifiers on labelled CSV files, report their hold-out accuracy and save the random forest."""
    require_path_absent(spark, model)
    split = experiments.Split(usable_rows(read_csv(spark, source)))
    classifiers = {
        name: clf
        for name, clf in build_classifiers().items()
        if name == "forest" or not forest_only
    }
    models = split.fit(classifiers)
    metrics = judge(models, split[TEST])
    models["forest"].save(spark, model)
    total = split.total
    return create_small_df(
        spark,
        (
            (
                name,
                total,
                total - metrics.rows,
                metrics.rows,
                metrics.accuracy(name),
                metrics.majority_accuracy,
                name == "forest",
            )
            for name in models
        ),
        "model string, usable_rows bigint, train_rows bigint, test_rows bigint, accuracy double, "
        "majority_accuracy double, saved boolean",
    )


def select_best(spark: SparkSession, subscribers: str, model: str) -> DataFrame:
    """Fit the three classifiers on the subscriber table and save the one with the best hold-out accuracy.

    Ties go to the random forest, then the boosted trees. The saved model is reloaded and re-evaluated as a check.
    """
    require_path_absent(spark, model)
    split = experiments.Split(usable_rows(read_subscribers(spark, subscribers)))
    models = split.fit(build_classifiers())
    metrics = judge(models, split[TEST])
    best_name = metrics.best
    models[best_name].save(spark, model)
    reloaded_accuracy = judge(
        {best_name: TrainedModel.load(model)}, split[TEST]
    ).accuracy(best_name)
    total = split.total
    return create_small_df(
        spark,
        (
            (
                name,
                total,
                metrics.accuracy(name),
                name == best_name,
                reloaded_accuracy if name == best_name else None,
            )
            for name in models
        ),
        "model string, usable_rows bigint, accuracy double, chosen boolean, reloaded_accuracy double",
    )


def tune(spark: SparkSession, subscribers: str, model: str) -> DataFrame:
    """Tune the forest's tree count and depth on a validation split of the subscriber table and save the best model."""
    require_path_absent(spark, model)
    results_df, best_model = experiments.tune_forest(
        usable_rows(read_subscribers(spark, subscribers))
    )
    best_model.save(spark, model)
    return results_df


def export_forest(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Write a trained forest as forest tables in a new folder, and show the address under which it loads."""
    return create_small_df(
        spark, [(write_forest_tables(spark, model, output),)], "address string"
    )


def deploy(spark: SparkSession, model: str, registry: str) -> None:
    """Deploy a saved model. Scorers that read from the registry pick it up on their next batch."""
    ModelRegistry(spark, registry).deploy(model)
