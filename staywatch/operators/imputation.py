"""Impute missing feature values so that subscribers with incomplete data can be scored."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import finite_or_null
from staywatch.operators.profiling import exact_quantiles
from staywatch.schemas import ATTRIBUTE_TYPES, FEATURE_COLUMNS, build_schema
from staywatch.session import create_small_df
from staywatch.sources.tables import Table

_FEATURE_SCHEMA = build_schema(
    **{name: ATTRIBUTE_TYPES[name] for name in FEATURE_COLUMNS}
)


def missing_feature_count() -> Column:
    """Return the number of features in a row that are null, NaN or infinite."""
    return sum(finite_or_null(name).isNull().cast("int") for name in FEATURE_COLUMNS)


def get_imputable_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows in which some, but not all, features are finite."""
    return df.where(
        missing_feature_count().between(1, len(FEATURE_COLUMNS) - 1)
    ).distinct()


@dataclass(frozen=True)
class FillValues:
    """Per-feature values used to impute nulls, NaNs and infinities."""

    values: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame) -> "FillValues":
        """Compute each feature's exact lower median, defaulting to 0 if it has no finite values."""
        medians = exact_quantiles(df, 2)
        return cls({name: medians.get(name, [0])[0] for name in FEATURE_COLUMNS})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillValues":
        """Load the fill values written by ``save``."""
        return cls(Table(spark, path).read().first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fill values as a single-row table."""
        Table(spark, path).replace(
            create_small_df(
                spark, [map(self.values.get, FEATURE_COLUMNS)], _FEATURE_SCHEMA
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing features and add their count as ``filled``. Finite values are unchanged."""
        imputed_cols = {
            name: F.coalesce(finite_or_null(name), F.lit(value))
            for name, value in self.values.items()
        }
        return df.withColumns(imputed_cols | {"filled": missing_feature_count()})
