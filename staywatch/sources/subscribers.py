"""The subscriber table: ``customer_id`` and the 20 subscriber fields."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.tables import Table


def read_subscribers(spark: SparkSession, location: str) -> DataFrame:
    """Read a subscriber table, normalizing header-style column names such as ``Total day minutes``."""
    return normalize_column_names(Table(spark, location).read())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)
