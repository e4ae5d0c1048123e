"""Index the values of categorical columns by frequency."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staywatch.operators.ordering import with_preceding_sum
from staywatch.operators.skew import lookup_join
from staywatch.schemas import CATEGORICAL_COLUMNS
from staywatch.sources.tables import Table
from staywatch.sources.workspace import checkpoint_df

# A field's codes are broadcast up to this size; larger ones use a salted shuffle join.
BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_CODE = 64


def count_categories(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count ``total`` rows per ``field`` and ``category``, including nulls, in a single scan."""
    return (
        df.unpivot([], list(fields), "field", "category")
        .groupBy("field", "category")
        .agg(F.count("*").alias("total"))
    )


class CategoryCodes:
    """A lookup table of ``field``, ``category`` and ``category_index``.

    A field's most frequent category gets 0, with ties broken in code point order. Unseen categories and nulls
    get the next unused code. The codes stay in a DataFrame because dirty data has unbounded cardinality.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(
        cls, df: DataFrame, fields: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> "CategoryCodes":
        """Fit category codes for ``fields`` on ``df``."""
        counts_df = count_categories(df, fields).where(F.col("category").isNotNull())
        ranked_df = with_preceding_sum(
            counts_df, ["field"], [F.desc("total"), "category"], F.lit(1), "rank"
        )
        codes_df = ranked_df.select(
            "field", "category", F.col("rank").cast("double").alias("category_index")
        )
        return cls(checkpoint_df(codes_df))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CategoryCodes":
        """Load the codes written by ``save``."""
        return cls(Table(spark, location).read())

    def save(self, location: str) -> None:
        """Write the codes as a table."""
        Table(self.table.sparkSession, location).replace(self.table)

    def known(self, field: str) -> int:
        """Return the number of fitted categories for ``field``, which is also the code for unseen values."""
        return self._sizes[field].texts if field in self._sizes else 0

    def apply(
        self,
        df: DataFrame,
        fields: Sequence[str] = CATEGORICAL_COLUMNS,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Add a ``<field>_index`` column for each field."""
        encoded_df = df
        for field in fields:
            index_col = f"{field}_index"
            codes_df = self.table.where(F.col("field") == field).select(
                F.col("category").alias(field), F.col("category_index").alias(index_col)
            )
            if field not in self._sizes or self._sizes[field].bytes <= broadcast_bytes:
                encoded_df = encoded_df.join(F.broadcast(codes_df), field, "left")
            else:
                encoded_df = lookup_join(encoded_df, codes_df, [field], "left")
            encoded_df = encoded_df.withColumn(
                index_col, F.coalesce(index_col, F.lit(float(self.known(field))))
            )
        return encoded_df.select(*df.columns, *(f"{field}_index" for field in fields))

    def coverage(
        self, df: DataFrame, fields: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> DataFrame:
        """Return each category in ``df`` with its row count, whether it was ``seen`` in fitting, and its code."""
        joined_df = count_categories(df, fields).join(
            self.table, ["field", "category"], "left"
        )
        return joined_df.select(
            "field",
            "category",
            "total",
            F.col("category_index").isNotNull().alias("seen"),
            F.coalesce("category_index", self._unseen_code(fields)).alias(
                "category_index"
            ),
        )

    def _unseen_code(self, fields: Sequence[str]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("field") == field, float(self.known(field)))
                for field in fields
            )
        )

    @cached_property
    def _sizes(self) -> dict[str, Row]:
        sizes_df = self.table.groupBy("field").agg(
            F.count("*").alias("texts"),
            F.sum(F.octet_length("category") + _BYTES_PER_CODE).alias("bytes"),
        )
        return {row.field: row for row in sizes_df.collect()}
