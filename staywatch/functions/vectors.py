"""Conversions between feature columns, feature arrays and long format (one row per feature)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywatch.schemas import FEATURE_COLUMNS


def feature_array_to_columns(features_col: str = "features") -> list[Column]:
    """Expand a feature array into the columns ``f0`` to ``f15``, with null for missing elements."""
    return [
        F.expr(f"get(`{features_col}`, {index}) AS f{index}")
        for index in range(len(FEATURE_COLUMNS))
    ]


def unpivot_features(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Return a generator expression that emits one (``slot``, ``value``) row per column."""
    return F.posexplode(F.array(*columns)).alias("slot", "value")


def feature_name_at(
    index: Column | str = "slot", feature_names: Sequence[str] = FEATURE_COLUMNS
) -> Column:
    """Return the name of the feature at the given index."""
    return F.get(F.lit(list(feature_names)), index)
