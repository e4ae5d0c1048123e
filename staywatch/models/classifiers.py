"""Random forest, GBT and SVM classifiers, trained with Spark ML and saved as pipelines that include their scaler."""

import math
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.functions.outcomes import predicted_class
from staywatch.functions.projection import with_column_evaluated_once
from staywatch.models.base import Model
from staywatch.models.depths import fit_sharing_levels
from staywatch.operators.splitting import SEED
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.sources import files
from staywatch.sources.workspace import checkpoint_df

# Training makes hundreds of passes over cached rows. Below this partition size range, scheduling overhead exceeds
# compute time; above it, partitions are hard to keep in memory.
_LEAST_PARTITION_ROWS = 25_000
_MOST_PARTITION_ROWS = 1_000_000

_RAW = "_raw"
VECTOR = "_vector"
_MARGINS = "_margins"
_PROBABILITIES = "_probabilities"
_COLUMN_PARAMS = {"featuresCol": VECTOR, "labelCol": "label_index", "predictionCol": ""}


def svm() -> LinearSVC:
    """Create an unregularized linear support vector classifier. It outputs a margin but no probability."""
    return LinearSVC(
        maxIter=100, regParam=0.0, tol=1e-6, rawPredictionCol=_MARGINS, **_COLUMN_PARAMS
    )


def forest(
    num_trees: int = 20, max_depth: int = 5, bins: int = 32
) -> RandomForestClassifier:
    """A random forest on bootstrap samples, trying the square root of the features at each split."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=SEED,
        rawPredictionCol="",
        probabilityCol=_PROBABILITIES,
        **_COLUMN_PARAMS,
    )


def gbt() -> GBTClassifier:
    """Create a gradient-boosted trees classifier with logistic loss."""
    classifier = GBTClassifier(
        maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, seed=SEED, **_COLUMN_PARAMS
    )
    return classifier.setRawPredictionCol("").setProbabilityCol(_PROBABILITIES)


def build_classifiers() -> dict[str, Estimator]:
    """Return the three classifiers by name, in order of preference for breaking accuracy ties."""
    return {"forest": forest(), "gbt": gbt(), "svm": svm()}


class TrainedModel(Model):
    """A fitted Spark ML pipeline with assembler, scaler and classifier stages.

    A classifier that does not output probabilities adds a ``margin`` column and leaves ``p_leave`` null.
    """

    def __init__(self, name: str, pipeline: PipelineModel):
        self.name = name
        self.pipeline = pipeline
        self.assembler, self.scaler, self.classifier = pipeline.stages

    @classmethod
    def load(cls, location: str) -> "TrainedModel":
        """Load a saved pipeline of any classifier type."""
        return cls(model_name_from_path(location), PipelineModel.load(location))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model atomically, never overwriting an existing one."""
        with files.staged(spark, location) as staging_path:
            self.pipeline.save(staging_path)

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the scaled feature vector that the classifier takes as input."""
        return self.scaler.transform(self.assembler.transform(df)).drop(_RAW)

    def score(self, df: DataFrame) -> DataFrame:
        return apply_classifier(
            self.classifier, self.vectors(df), all_finite(self.assembler.getInputCols())
        )

    def score_features(self, df: DataFrame, features: str = "features") -> DataFrame:
        return _classify_arrays(self.classifier, df, features)


class StandaloneForest(Model):
    """A Spark ML random forest that was saved on its own. Without a scale it can score only scaled features."""

    def __init__(self, location: str):
        self.name = model_name_from_path(location)
        model = RandomForestClassificationModel.load(location).setFeaturesCol(VECTOR)
        self.classifier = (
            model.setPredictionCol("")
            .setRawPredictionCol("")
            .setProbabilityCol(_PROBABILITIES)
        )

    def score(self, df: DataFrame) -> DataFrame:
        raise LookupError(
            f"the forest {self.name!r} was saved without its scale, so it can't score raw features"
        )

    def score_features(self, df: DataFrame, features: str = "features") -> DataFrame:
        return _classify_arrays(self.classifier, df, features)


def model_name_from_path(location: str) -> str:
    """Return a saved model's name, which is the name of its directory."""
    return posixpath.basename(location.rstrip("/"))


def _classify_arrays(
    classifier: Transformer, df: DataFrame, features: str
) -> DataFrame:
    placeholder = F.array_repeat(F.lit(0.0), classifier.numFeatures)
    vectors_df = df.withColumn(
        VECTOR, array_to_vector(F.coalesce(features, placeholder))
    )
    return apply_classifier(classifier, vectors_df, F.col(features).isNotNull())


def apply_classifier(
    classifier: Transformer, vectors_df: DataFrame, is_scorable: Column | bool = True
) -> DataFrame:
    """Apply a fitted classifier, replacing its input and output vector columns with scalar result columns."""
    output_df = classifier.transform(vectors_df)
    has_probability = _PROBABILITIES in output_df.columns
    source_column, score_column = (
        (_PROBABILITIES, "p_leave") if has_probability else (_MARGINS, "margin")
    )
    churn_score = F.when(F.lit(is_scorable), vector_to_array(source_column)[1])
    scored_df = with_column_evaluated_once(output_df, score_column, churn_score).drop(
        VECTOR, source_column
    )
    if has_probability:
        return scored_df.withColumn("prediction", predicted_class())
    return scored_df.withColumns(
        {
            "p_leave": F.lit(None).cast("double"),
            "prediction": (F.col("margin") > 0).cast("double"),
        }
    )


def checkpoint_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Checkpoint the DataFrame for iterative training, sizing its partitions based on ``row_count``.

    Checkpointing truncates the lineage sent to tasks on every pass. It also ensures that a lost partition is
    recovered with the same rows in the same order, which keeps bootstrap samples deterministic.
    """
    min_partitions = math.ceil(row_count / _MOST_PARTITION_ROWS)
    max_partitions = math.ceil(row_count / _LEAST_PARTITION_ROWS)
    if min_partitions > 1 and df.rdd.getNumPartitions() < min_partitions:
        return checkpoint_df(df.repartition(min_partitions))
    return checkpoint_df(df.coalesce(max_partitions))


def nominal(num_values: int) -> dict:
    """Return column metadata that tells Spark ML to treat the codes 0 to ``num_values - 1`` as unordered categories."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def binary_label_column() -> Column:
    """Return ``label_index`` with metadata declaring two classes, even if the data contains only one."""
    return F.col("label_index").alias("label_index", metadata=nominal(2))


def fit_models(
    train: DataFrame,
    classifiers: Mapping[str, Estimator],
    features: Sequence[str] = FEATURE_COLUMNS,
    row_count: int | None = None,
) -> dict[str, TrainedModel]:
    """Fit a shared scaler, then fit the classifiers concurrently on the same scaled vectors.

    ``train`` is scanned several times, so it should be read directly from storage. Pass ``row_count`` if it is known.
    """
    row_count = train.count() if row_count is None else row_count
    if not row_count:
        raise ValueError("there are no usable rows to learn from")
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=_RAW, handleInvalid="keep"
    )
    assembled_df = assembler.transform(train)
    scaler = StandardScaler(
        withMean=False, withStd=True, inputCol=_RAW, outputCol=VECTOR
    ).fit(assembled_df)
    vectors_df = checkpoint_for_training(
        scaler.transform(assembled_df).select(VECTOR, binary_label_column()), row_count
    )
    return {
        name: TrainedModel(name, PipelineModel([assembler, scaler, classifier]))
        for name, classifier in fit_sharing_levels(vectors_df, classifiers).items()
    }


def fit_model(train: DataFrame, name: str = "forest") -> TrainedModel:
    """Fit the named classifier together with its scaler."""
    return fit_models(train, {name: build_classifiers()[name]})[name]
