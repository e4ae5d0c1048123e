"""Helpers for evaluating expensive column expressions only once per row.

Predicate pushdown inlines a projected expression into every filter that references it, so a parsed value would be
parsed again for each condition. Spark does not inline the output of a generator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate the expression once per row however often it is referenced."""
    return df.withColumn(name, F.explode(F.array(expr)))


def evaluate_once(*columns: Column | str) -> Column:
    """Wrap columns for ``select`` so that each is evaluated exactly once per row, even if it is never referenced."""
    return F.inline(F.array(F.struct(*columns)))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
