"""Joins against lookup tables whose size is known only after materialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.projection import unique_column_name
from staywatch.operators.skew import lookup_join
from staywatch.sources.workspace import materialize_to_parquet

BROADCAST_BYTES = 16 * 2**20

_ROW_OVERHEAD = 32


class LookupTable:
    """A materialized table with an estimated size, joined on its ``key`` column. Null keys never match.

    Tables up to ``BROADCAST_BYTES`` are broadcast. Larger tables use a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.table = materialize_to_parquet(table.where(F.col(key).isNotNull()))
        self.bytes = (
            self.table.agg(
                F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD)
            ).first()[0]
            or 0
        )

    def join(self, df: DataFrame, on: Column, how: str = "left") -> DataFrame:
        """Join ``df`` to the table where ``on`` equals the key. Non-key table columns replace any of the same name."""
        join_key = unique_column_name("lookup_key", df, self.table)
        right = self.table.withColumnRenamed(self.key, join_key)
        left = df.withColumn(join_key, on).drop(*right.drop(join_key).columns)
        if self.bytes <= BROADCAST_BYTES:
            return left.join(F.broadcast(right), join_key, how).drop(join_key)
        return lookup_join(left, right, [join_key], how).drop(join_key)
