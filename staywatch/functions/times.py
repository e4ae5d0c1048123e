"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywatch.functions.numbers import integer_divide

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floored_micros(name: str, unit_micros: int) -> Column:
    micros = F.unix_micros(name)
    return micros - F.pmod(micros, F.lit(unit_micros))


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        integer_divide(
            _floored_micros(name, _MICROS_PER_DAY), F.lit(_MICROS_PER_DAY)
        ).cast("int")
    )


def utc_hour(name: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floored_micros(name, _MICROS_PER_HOUR))


def whole_seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds elapsed from ``start_col`` to ``end_col``."""
    return integer_divide(
        F.unix_micros(end_col) - F.unix_micros(start_col), F.lit(_MICROS_PER_SECOND)
    )
