"""Column expressions for text and URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def to_valid_utf8(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is many times faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_query(url: Column) -> Column:
    """Extract the query string up to ``#``, including the leading ``?``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 3)


def in_fold(id_column: str, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)
