"""Clean raw subscriber rows for training and scoring.

Columns beyond the 20 subscriber fields, such as ``customer_id``, pass through and are included in null
checks and deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.functions.outcomes import CHURNED_LABEL, RETAINED_LABEL, label_index
from staywatch.schemas import FEATURE_COLUMNS


def rename_label(rows: DataFrame) -> DataFrame:
    """Rename ``churn`` to ``label``."""
    return rows.withColumnRenamed("churn", "label")


def with_label_index(rows: DataFrame) -> DataFrame:
    """Rename ``churn`` to ``label`` and add its numeric class as ``label_index``."""
    return rename_label(rows).withColumn("label_index", label_index())


def is_complete(rows: DataFrame) -> Column:
    """Return a condition that is true when no column is null or NaN.

    Unlike ``dropna``, per-column predicates are pushed down to the Parquet scan and stay cheap to optimize.
    """
    predicates = [f"`{name}` IS NOT NULL" for name in rows.columns]
    predicates += [
        f"NOT isnan(`{name}`)"
        for name, dtype in rows.dtypes
        if dtype in ("double", "float")
    ]
    return F.expr(" AND ".join(predicates))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows containing a null or NaN. Infinite values are kept."""
    return rows.where(is_complete(rows))


def clean(rows: DataFrame) -> DataFrame:
    """Drop incomplete rows, deduplicate, and rename ``churn`` to ``label``."""
    return rename_label(drop_incomplete(rows).distinct())


def scorable_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with finite features. Other columns may be null."""
    return with_label_index(rows.where(all_finite(FEATURE_COLUMNS)).distinct())


def sound_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct complete rows with finite features. An invalid label gives a null ``label_index``."""
    return scorable_rows(drop_incomplete(rows.drop("label_index")))


def usable_rows(rows: DataFrame) -> DataFrame:
    """Return the rows usable for training: the ``sound_rows`` labeled as churned or retained."""
    return sound_rows(rows).where(F.col("label").isin(CHURNED_LABEL, RETAINED_LABEL))
