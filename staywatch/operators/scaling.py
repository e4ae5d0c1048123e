"""Scale features to unit standard deviation. Features are not mean-centred, so zeros are preserved."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import double_literal, sample_deviation
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.session import create_small_df
from staywatch.sources.tables import Table
from staywatch.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class FeatureScale:
    """Per-feature standard deviations to divide by. A feature with a standard deviation of 0 is scaled to 0."""

    deviations: tuple[float, ...]
    names: tuple[str, ...] = FEATURE_COLUMNS

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
    ) -> "FeatureScale":
        """Compute the sample standard deviations in one pass. Undefined values default to 0."""
        stddevs = df.agg(*map(sample_deviation, columns)).first()
        return cls(
            tuple(
                value if value and math.isfinite(value) else 0.0 for value in stddevs
            ),
            tuple(columns),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureScale":
        """Load the scale written by ``save``."""
        rows = sorted(
            Table(spark, path).read().select("slot", "feature", "deviation").collect()
        )
        return cls(
            tuple(row.deviation for row in rows), tuple(row.feature for row in rows)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scale as a table with one row per feature."""
        rows = zip(range(len(self.names)), self.names, self.deviations)
        Table(spark, path).replace(
            create_small_df(
                spark, rows, "slot int, feature string, deviation double"
            ).coalesce(1)
        )

    def scaled(self) -> Column:
        """Return the scaled features as an array column in slot order."""
        scaled_exprs = (
            f"`{name}` / {double_literal(stddev)}" if stddev else "0D"
            for name, stddev in zip(self.names, self.deviations, strict=True)
        )
        return F.expr(f"array({', '.join(scaled_exprs)})")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled features as the array column ``features``."""
        return df.withColumn("features", self.scaled())


def fit_and_scale_features(df: DataFrame) -> tuple[DataFrame, FeatureScale]:
    """Fit a scale on ``df`` and return the rows with scaled ``features``, along with the scale.

    The input is read twice, so it is materialized first to avoid parsing and shuffling it again.
    """
    materialized_df = materialize_to_parquet(df)
    scale = FeatureScale.fit(materialized_df)
    return scale.apply(materialized_df), scale
