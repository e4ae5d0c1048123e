from datetime import date, datetime, timezone
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywatch.functions import numbers, outcomes, text, times
from staywatch.session import create_small_df
from tests.comparing import assert_same_rows, to_tuples
from tests.sessions import configured
from tests.warehouses import INFINITY, NAN


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 10**13), st.integers(1, 10**13)), min_size=50))
@example(
    [
        (part, total)
        for total in (32, 160, 800, 20000)
        for part in range(0, total, total // 32)
    ]
)
def test_percent_rounds_exact_fraction_half_up(spark, pairs):
    pairs = [sorted(pair) for pair in pairs]
    actual_df = create_small_df(spark, pairs, "part bigint, total bigint").select(
        numbers.percent("part", "total")
    )
    assert to_tuples(actual_df) == [
        (floor(Fraction(10000 * a, b) + Fraction(1, 2)) / 100,) for a, b in pairs
    ]


def test_percent_is_zero_when_total_is_zero(spark, either_ansi_mode):
    counts_df = create_small_df(
        spark, [(1, 3), (2, 3), (1, 32), (0, 0)], "part bigint, total bigint"
    )
    assert to_tuples(counts_df.select(numbers.percent("part", "total"))) == [
        (33.33,),
        (66.67,),
        (3.13,),
        (0.0,),
    ]


def test_parse_numeric_columns_casts_strings_to_schema_types(spark, either_ansi_mode):
    expected = {
        " +7 ": (7, 7.0),
        "7.0": (None, 7.0),
        "-1e2": (None, -100.0),
        str(2**63): (None, 2.0**63),
        "NaN": (None, NAN),
        "-Infinity": (None, -INFINITY),
        **dict.fromkeys(["", "n/a", "12,5", "１２", None], (None, None)),
    }
    raw_df = create_small_df(
        spark,
        zip(expected, expected, expected),
        "t string, area_code string, label_index string",
    )
    actual_df = raw_df.withColumns(numbers.parse_numeric_columns(raw_df.columns))
    assert_same_rows(
        actual_df, [(raw_value, *values) for raw_value, values in expected.items()]
    )


def test_all_finite_rejects_null_nan_and_infinity(spark, either_ansi_mode):
    values = [0.0, -1.7e308, None, NAN, INFINITY, -INFINITY]
    df = create_small_df(
        spark, [(value, -(2**63)) for value in values], "a double, b bigint"
    )
    assert (
        to_tuples(df.select(numbers.all_finite(["a", "b"])))
        == [(True,)] * 2 + [(False,)] * 4
    )


def test_double_literals_are_exact(spark):
    values = (0.1 + 0.2, -1e-320, 1e22, INFINITY, -INFINITY)
    assert (
        tuple(spark.range(1).selectExpr(*map(numbers.double_literal, values)).first())
        == values
    )


def test_label_index_requires_exact_match(spark):
    labels_df = create_small_df(
        spark, zip(["True", "False", "TRUE", " False", None, "yes"]), "label string"
    )
    actual_df = labels_df.select(
        outcomes.label_index(), outcomes.label_index(left="yes", stayed="no")
    )
    assert to_tuples(actual_df) == [
        (1.0, None),
        (0.0, None),
        *[(None, None)] * 3,
        (None, 1.0),
    ]


def test_utc_day_and_hour_truncate_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
        for year in (1969, 2024)
    ]
    actual_df = create_small_df(spark, zip(timestamps), "at timestamp").select(
        times.utc_day("at"), times.utc_hour("at")
    )
    assert to_tuples(actual_df) == [
        (date(year, 12, 31), datetime(year, 12, 31, 23, tzinfo=timezone.utc))
        for year in (1969, 2024)
    ]


def test_header_fields_are_split_and_normalized(spark):
    lines_df = create_small_df(spark, zip(["", 'Day Calls,"A, b",, É']), "line string")
    actual_df = lines_df.select(
        F.transform(text.split_csv_line("line"), text.normalized_name)
    )
    assert to_tuples(actual_df) == [([""],), (["day_calls", "a,_b", "", "_é"],)]
