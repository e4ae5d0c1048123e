"""Tests for message encoding, decoding and topics. The malformed payloads are synthetic."""

import json
from unittest.mock import MagicMock

from staywatch.operators import messages
from staywatch.operators.cleaning import with_label_index
from staywatch.operators.scaling import FeatureScale
from staywatch.schemas import RECORD_SCHEMA
from staywatch.session import create_small_df
from staywatch.sources import topics
from tests.comparing import assert_same_rows, to_tuples
from tests.warehouses import (
    INFINITY,
    NAN,
    START_TIME,
    make_table_df,
    make_separable_subscribers,
    payload,
    make_record,
    make_subscriber,
)


def decoded(spark, payloads):
    return messages.decode(
        make_table_df(
            spark, "topic_records", [make_record(*item) for item in enumerate(payloads)]
        )
    )


def test_topic_round_trip_is_lossless(spark, at):
    subscribers = [
        *make_separable_subscribers(40),
        make_subscriber(state='"\\\n\t😀', churn="unknown", area_code=2**63 - 1),
    ]
    df = FeatureScale((0.7,) * 16).apply(
        with_label_index(make_table_df(spark, "subscribers", subscribers))
    )
    topic = topics.open_topic(spark, at("topic"))
    topic.publish(messages.encode(df))
    received_df = messages.decode(topic.read()).orderBy("record_id")
    assert to_tuples(received_df.select(*messages.MESSAGE_FIELDS)) == to_tuples(
        df.select(*messages.MESSAGE_FIELDS)
    )
    first_row = received_df.first()
    assert first_row.customer_id is None
    assert (
        json.loads(first_row.payload)["account_length"]
        == subscribers[0]["account_length"]
    )


def test_numeric_fields_are_parsed_from_text(spark):
    cases = [
        (128, 128, 128.0),
        (" 128", 128, 128.0),
        (7.0, None, 7.0),
        ("n/a", None, None),
        (True, None, None),
    ]
    cases += [
        (NAN, None, NAN),
        ("NaN", None, NAN),
        (-INFINITY, None, -INFINITY),
        ([1], None, None),
    ]
    cases += [(2**64, None, 2.0**64), ({"a": 1}, None, None), ("", None, None)]
    result_df = decoded(
        spark,
        [payload(area_code=value, total_day_charge=value) for value, _, _ in cases],
    )
    expected = [
        (record_id, False, "AA", 16, *case[1:]) for record_id, case in enumerate(cases)
    ]
    columns = [
        "record_id",
        "malformed",
        "state",
        "size(features)",
        "area_code",
        "total_day_charge",
    ]
    assert_same_rows(result_df.selectExpr(*columns), expected)


def test_strings_with_embedded_quotes_are_not_parsed_as_numbers(spark):
    message = payload(
        state='"NaN"\\',
        total_day_charge='"NaN"',
        total_eve_charge=NAN,
        label_index='"-Infinity"',
    )
    result_df = decoded(
        spark, [message, message.replace(b'\\"NaN\\"', b"\\u0022NaN\\u0022")]
    )
    columns = [
        "state",
        "total_day_charge",
        "total_eve_charge",
        "label_index",
        "area_code",
    ]
    assert_same_rows(result_df.select(*columns), [('"NaN"\\', None, NAN, None, 1)] * 2)


def test_truncated_message_is_malformed_with_null_fields(spark):
    message = payload(make_subscriber(state="Ñ", area_code="x"))
    result_df = decoded(
        spark, [message[:length] for length in range(len(message))]
    ).select("malformed", *messages.MESSAGE_FIELDS)
    assert set(to_tuples(result_df)) == {(True, *[None] * len(messages.MESSAGE_FIELDS))}


def test_rejection_reason_comes_from_first_failed_check(spark):
    # The corrupted payloads are synthetic.
    cases = {
        payload(): (None, None),
        None: ("malformed", "malformed"),
        b"[" + payload() + b"]": ("malformed", "malformed"),
        payload().replace(b"AA", b"\xff"): ("malformed", "malformed"),
        payload().replace(b"[1,", b"[oops,"): ("malformed", "malformed"),
        b"{}": ("no_features", "bad_attribute"),
        payload(features="none"): ("no_features", None),
        payload(features=[None] * 15): ("wrong_length", None),
        payload(features=[1] * 15 + [NAN]): ("bad_feature", None),
        payload(area_code="?", label_index="?"): (None, "bad_attribute"),
    }
    result_df = decoded(spark, cases).select(
        "record_id",
        messages.feature_rejection_reason(),
        messages.attribute_rejection_reason(),
    )
    assert_same_rows(
        result_df,
        [(record_id, *reasons) for record_id, reasons in enumerate(cases.values())],
    )


def test_record_ids_are_unique_across_published_batches(spark, at):
    topic = topics.open_topic(spark, at("topic"))
    assert topic.read().count() == 0
    keyed_df = spark.range(0, 10, numPartitions=3).selectExpr(
        "id AS customer_id", "binary('{}') AS payload"
    )
    for batch_df in (keyed_df, keyed_df.limit(0), keyed_df):
        topic.publish(batch_df)
    counts_df = topic.read().selectExpr(
        "count(*)", "count(DISTINCT record_id)", "count(DISTINCT customer_id)"
    )
    assert to_tuples(counts_df) == [(20, 20, 10)]


def test_kafka_uri_subscribes_from_earliest_offset(spark):
    mock_spark = MagicMock()
    topics.open_topic(
        mock_spark, "kafka://one:9092,two:9092/usage?maxOffsetsPerTrigger=5"
    ).stream()
    mock_spark.readStream.format.assert_called_once_with("kafka")
    mock_spark.readStream.format().options.assert_called_once_with(
        subscribe="usage",
        startingOffsets="earliest",
        maxOffsetsPerTrigger="5",
        **{"kafka.bootstrap.servers": "one:9092,two:9092"},
    )


def test_kafka_rows_convert_to_and_from_records(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = topics.from_kafka_rows(
        create_small_df(
            spark,
            [(b"7", b"a", 0, 5, START_TIME), (b"x", None, 1, 5, START_TIME)],
            schema,
        )
    )
    assert records_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert to_tuples(records_df) == [
        (5, 0, 5, START_TIME, 7, b"a"),
        (2**48 + 5, 1, 5, START_TIME, None, None),
    ]
    assert to_tuples(topics.to_kafka_rows(records_df)) == [("7", b"a"), (None, None)]
