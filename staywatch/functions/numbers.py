"""Numeric parsing, validation and division that give the same results with ANSI mode on or off."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywatch.schemas import NUMERIC_TYPES


def parse_numeric_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts each numeric field to its type, or null if the cast fails."""
    return {
        name: F.expr(f"try_cast({name} AS {NUMERIC_TYPES[name].simpleString()})")
        for name in columns
        if name in NUMERIC_TYPES
    }


def all_finite(columns: Iterable[str]) -> Column:
    """Check that none of the numeric columns is null, NaN or infinite. Spark sorts NaN above infinity."""
    conditions = (
        f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('Infinity')"
        for name in columns
    )
    return F.expr(" AND ".join(conditions) or "true")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.when(all_finite([name]), F.col(name))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without losing precision on large values."""
    return F.call_function("div", dividend, divisor)


def percent(part_col: str, total_col: str) -> Column:
    """Return ``part_col`` as a percentage of ``total_col``, rounded half up to two decimals; 0 if the total is 0.

    Rounding uses integer arithmetic because a double can't distinguish an exact tie from a near tie.
    """
    hundredths = integer_divide(
        F.col(part_col) * 20000 + F.col(total_col), F.col(total_col) * 2
    )
    return F.when(F.col(total_col) > 0, hundredths / 100).otherwise(0.0)


def sample_deviation(name: str) -> Column:
    """Compute the sample standard deviation: exactly 0 for a constant column, null for fewer than two values.

    Merging partial aggregates introduces floating-point error, and scaling a constant column by that tiny
    deviation would produce huge values.
    """
    return F.expr(f"stddev_samp(`{name}`) * IF(min(`{name}`) < max(`{name}`), 1D, 0D)")


def double_literal(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"{value!r}D" if abs(value) < float("inf") else f"double('{value}')"
