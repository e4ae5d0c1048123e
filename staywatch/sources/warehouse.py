"""The warehouse: a directory with one ``<name>.parquet`` dataset for each of the operator's tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from staywatch import schemas

TABLE_SCHEMAS = {
    "subscribers": schemas.SUBSCRIBER_SCHEMA,
    "training_csv": schemas.CSV_LINE_SCHEMA,
    "scoring_csv": schemas.CSV_LINE_SCHEMA,
    "topic_records": schemas.RECORD_SCHEMA,
    "prediction_docs": schemas.PREDICTION_DOCUMENT_SCHEMA,
    "forest_models": schemas.FOREST_MODEL_SCHEMA,
    "forest_trees": schemas.FOREST_TREE_SCHEMA,
}


def table_path(warehouse: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return posixpath.join(warehouse, f"{name}.parquet")


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(warehouse, name))
