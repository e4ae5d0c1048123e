"""String expressions for column names, chart labels and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(name: Column) -> Column:
    """Lowercase a column header and replace its spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def range_label(lower_col: str, upper_col: str) -> Column:
    """Format two bounds as a chart bucket label, such as ``12-40``."""
    return F.concat(
        F.col(lower_col).cast("string"), F.lit("-"), F.col(upper_col).cast("string")
    )


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into any number of fields and strip their surrounding quotes."""
    fields = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit('("[^"]*"|[^,]*),'), 1
    )
    return F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"([^"]*)"\z', "$1")
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a finite double as its shortest round-trip string with a decimal digit and no exponent (``0.00001``)."""
    magnitude = F.abs(number)
    sign = F.when(number < 0, "-").otherwise("")
    candidates = (
        F.format_string(f"%.{precision}e", magnitude) for precision in range(17)
    )
    exact_matches = F.filter(
        F.array(*candidates),
        lambda candidate: candidate.try_cast("double") == magnitude,
    )

    def to_plain_notation(scientific: Column) -> Column:
        digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
        exponent = F.substring_index(scientific, "e", -1).cast("int")
        padded = F.concat(
            F.repeat(F.lit("0"), -exponent),
            digits,
            F.repeat(F.lit("0"), exponent + 2 - F.length(digits)),
        )
        integer_length = F.greatest(exponent, F.lit(0)) + 1
        return F.concat(
            sign,
            F.left(padded, integer_length),
            F.lit("."),
            F.substr(padded, integer_length + 1),
        )

    return F.get(F.transform(F.slice(exact_matches, 1, 1), to_plain_notation), 0)
