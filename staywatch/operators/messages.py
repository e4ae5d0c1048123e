"""Encode and decode topic messages: UTF-8 JSON objects with the attributes, ``features`` and ``label_index``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.functions.projection import evaluate_once
from staywatch.schemas import (
    ATTRIBUTE_COLUMNS,
    DOUBLE_ARRAY,
    FEATURE_COLUMNS,
    NUMERIC_TYPES,
    STRING,
    build_schema,
)

MESSAGE_FIELDS = (*ATTRIBUTE_COLUMNS, "features", "label_index")

_CORRUPT_RECORD_COLUMN = "_unparsed"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row's message fields into a binary JSON ``payload``."""
    return df.select(
        F.encode(F.to_json(F.struct(*MESSAGE_FIELDS)), "UTF-8").alias("payload")
    )


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def decode(records_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS) -> DataFrame:
    """Add a ``malformed`` flag and the typed message fields to topic records. Never fails on a bad payload.

    A payload is malformed unless it is a single JSON object in valid UTF-8; all its fields are then null.
    Numbers are cast from their text, quoted or not, and an unparseable field does not affect the others.
    Requesting fewer fields speeds up parsing.
    """
    wire_types = {
        name: DOUBLE_ARRAY if name == "features" else STRING
        for name in (*fields, _CORRUPT_RECORD_COLUMN)
    }
    message = F.from_json(
        payload_text(), build_schema(**wire_types), _JSON_OPTIONS
    ).alias("_parsed")
    parsed_df = records_df.select(
        "*", evaluate_once(message, _strip_escaped_quotes(fields).alias("_unescaped"))
    )
    typed_df = parsed_df.select(
        *records_df.columns,
        _is_malformed().alias("malformed"),
        *map(_parse_field, fields),
    )
    # Null out malformed records, since the parser may return partial results from before the error.
    masked_cols = (F.expr(f"IF(malformed, NULL, {name}) AS {name}") for name in fields)
    return typed_df.select(
        *records_df.columns, evaluate_once("malformed", *masked_cols)
    )


def _is_malformed() -> Column:
    """Flag malformed payloads. Corrupt records are reparsed, as a mistyped ``features`` is also reported as corrupt."""
    corrupt_record = F.col("_parsed")[_CORRUPT_RECORD_COLUMN]
    syntax_only = F.from_json(
        corrupt_record, build_schema(**{_CORRUPT_RECORD_COLUMN: STRING}), _JSON_OPTIONS
    )
    return F.col("_parsed").isNull() | syntax_only[_CORRUPT_RECORD_COLUMN].isNotNull()


def _strip_escaped_quotes(fields: Sequence[str]) -> Column:
    """Reparse the numeric fields with escaped quotes replaced; null if the payload has no escape sequences.

    The parser returns a bare NaN or Infinity wrapped in quotes, so it looks the same as a string containing quotes.
    """
    text = F.col("payload").cast("string")
    sanitized = F.when(
        text.contains("\\"), F.regexp_replace(text, r'\\(?:\\|"|u0022)', "_")
    )
    field_names = [
        _CORRUPT_RECORD_COLUMN,
        *(name for name in fields if name in NUMERIC_TYPES),
    ]
    return F.from_json(
        sanitized, build_schema(**dict.fromkeys(field_names, STRING)), _JSON_OPTIONS
    )


def _parse_field(name: str) -> Column:
    if name not in NUMERIC_TYPES:
        return F.expr(f"_parsed.{name} AS {name}")
    raw_sql = f"coalesce(_unescaped.{name}, _parsed.{name})"
    unquoted_sql = f"""IF({raw_sql} IN ('"NaN"', '"Infinity"', '"-Infinity"'), btrim({raw_sql}, '"'), {raw_sql})"""
    return F.expr(
        f"try_cast({unquoted_sql} AS {NUMERIC_TYPES[name].simpleString()}) AS {name}"
    )


def feature_rejection_reason() -> Column:
    """Return the reason a decoded message can't be scored on its ``features`` array, or null if it can."""
    features = F.col("features")
    # With no match, arrays_overlap returns null rather than false if an element is null.
    has_invalid_value = F.coalesce(
        F.arrays_overlap(features, F.lit([math.nan, math.inf, -math.inf])), F.lit(True)
    )
    return (
        F.when(F.col("malformed"), "malformed")
        .when(features.isNull(), "no_features")
        .when(F.size(features) != len(FEATURE_COLUMNS), "wrong_length")
        .when(has_invalid_value, "bad_feature")
    )


def attribute_rejection_reason() -> Column:
    """Return the reason a decoded message can't be scored on its raw attributes, or null if it can."""
    return F.when(F.col("malformed"), "malformed").when(
        ~all_finite(FEATURE_COLUMNS), "bad_attribute"
    )


def get_scorable_messages(
    records_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode the records and keep those whose feature vector has the expected length and only finite values."""
    return (
        decode(records_df, fields)
        .where(feature_rejection_reason().isNull())
        .drop("malformed")
    )
