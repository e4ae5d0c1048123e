"""Turning a saved Spark ML forest into forest tables, which SQL can read and whose scores can be explained."""

import posixpath

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staywatch.models.classifiers import TrainedModel
from staywatch.schemas import FOREST_MODEL_SCHEMA, FOREST_TREE_SCHEMA
from staywatch.session import create_small_df
from staywatch.sources import files
from staywatch.sources.warehouse import table_path

# Spark ML multiplies by the inverse standard deviation while table-based scoring divides, so the last digit can differ.
# Raising each threshold by this relative amount sends values on the threshold to the left child regardless of rounding.
_EPSILON = 1e-14


def write_forest_tables(spark: SparkSession, model_path: str, output_dir: str) -> str:
    """Export the forest pipeline at ``model_path`` as tables in a new directory, and return the exported model's URI."""
    model = TrainedModel.load(model_path)
    if not isinstance(model.classifier, RandomForestClassificationModel):
        raise ValueError(f"{model_path} doesn't hold a random forest")
    nodes_df = spark.read.parquet(
        posixpath.join(model_path, "stages", f"*_{model.classifier.uid}", "data")
    )
    threshold = F.coalesce(
        F.get("nodeData.split.leftCategoriesOrThreshold", 0), F.lit(0.0)
    )
    node = F.struct(
        F.col("nodeData.split.featureIndex").alias("slot"),
        (threshold + F.abs(threshold) * _EPSILON).alias("threshold"),
        F.col("nodeData.leftChild").alias("left_child"),
        F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.impurityStats")[0].alias("stay_count"),
        F.col("nodeData.impurityStats")[1].alias("leave_count"),
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("nodeData.id", node.alias("node")))
    )
    trees_df = nodes_df.groupBy(F.col("treeID").alias("tree_id")).agg(
        F.lit(model.name).alias("model_name"), sorted_nodes["node"].alias("nodes")
    )
    scaler_df = create_small_df(
        spark, [(model.name, model.scaler.std.toArray().tolist())], FOREST_MODEL_SCHEMA
    )
    with files.staged(spark, output_dir) as staging_path:
        trees_df.to(FOREST_TREE_SCHEMA).write.parquet(
            table_path(staging_path, "forest_trees")
        )
        scaler_df.write.parquet(table_path(staging_path, "forest_models"))
    return f"{output_dir}#{model.name}"
