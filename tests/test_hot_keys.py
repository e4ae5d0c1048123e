"""Compare operators that spread skewed keys across tasks with row-by-row reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staywatch.operators import customers, ordering
from staywatch.operators.skew import hot_key_test, lookup_join
from staywatch.plans import inputs
from staywatch.plans.catalog import named_queries
from staywatch.plans.statements import load_query_sql
from staywatch.session import create_small_df
from tests.comparing import assert_same_rows, assert_same_table, run_sql, to_tuples
from tests.sessions import configured
from tests.warehouses import START_TIME, make_document, make_table_df, make_record

SCHEMA = "key string, at int, id int, amount bigint"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small data behaves like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def events() -> list[tuple]:
    rng = random.Random(5)
    keys = ["hot"] * 500 + [None] * 200 + [f"k{number % 60}" for number in range(300)]
    return [
        (key, rng.randrange(3), id, rng.choice([None] * 80 + [1, 2, 3]))
        for id, key in enumerate(keys)
    ]


def test_only_keys_above_row_threshold_are_hot(spark, events):
    df = create_small_df(spark, events, SCHEMA)
    assert hot_key_test(df, ["key"]) is None
    assert_same_rows(
        df.where(hot_key_test(df, ["key"], 100)).select("key").distinct(),
        [("hot",), (None,)],
    )


def test_earliest_id_is_exact_for_extreme_timestamps_and_ids(spark):
    microsecond = timedelta(microseconds=1)
    offset_id_pairs = [(0, 2**63 - 1), (0, 2**63 - 2), (1, -(2**63))]
    rows = [
        (year, START_TIME.replace(year=year) + microsecond * offset, id)
        for year in (1900, 9999)
        for offset, id in offset_id_pairs
    ]
    grouped = create_small_df(spark, rows, "year int, at timestamp, id bigint").groupBy(
        "year"
    )
    assert_same_rows(
        grouped.agg(ordering.earliest_id("at", "id")),
        [(1900, 2**63 - 2), (9999, 2**63 - 2)],
    )


def test_preceding_sum_accumulates_across_partitions(spark, events):
    running_totals, expected = Counter(), []
    for event in sorted(events, key=lambda event: (-event[1], event[2])):
        expected.append((*event, running_totals[event[0]]))
        running_totals[event[0]] += event[3] or 0
    df = create_small_df(spark, events, SCHEMA)
    assert_same_rows(
        ordering.with_preceding_sum(
            df, ["key"], [F.desc("at"), "id"], F.col("amount"), "t"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [1, 100, 10**6])
def test_previous_value_is_forward_filled_across_all_null_partitions(
    spark, events, hot_rows
):
    last_value_by_key, expected = {}, []
    for event in sorted(events, key=lambda event: event[1:3]):
        expected.append((*event, last_value_by_key.get(event[0])))
        last_value_by_key[event[0]] = event[3] or last_value_by_key.get(event[0])
    df = create_small_df(spark, events, SCHEMA)
    assert_same_rows(
        ordering.with_previous_value(
            df, ["key"], ["at", "id"], F.col("amount"), "p", hot_rows
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [100, 10**6])
def test_lookup_join_matches_every_row_once(spark, events, hot_rows):
    lookup = {"hot": 1, None: 2, "k7": 3, "unused": 4}
    expected = {
        "inner": [(*event, lookup[event[0]]) for event in events if event[0] in lookup],
        "left": [(*event, lookup.get(event[0])) for event in events],
        "left_semi": [event for event in events if event[0] in lookup],
        "left_anti": [event for event in events if event[0] not in lookup],
    }
    events_df = create_small_df(spark, events, SCHEMA)
    lookup_df = create_small_df(spark, lookup.items(), "key string, code int")
    for how, expected_rows in expected.items():
        assert_same_rows(
            lookup_join(events_df, lookup_df, ["key"], how, hot_rows), expected_rows
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key"
    )
    joined_df = lookup_join(df, df.distinct(), ["key"], hot_rows=1000)
    key_partition_pairs = to_tuples(joined_df.select("key", F.spark_partition_id()))
    assert (
        max(
            Counter(
                partition for key, partition in key_partition_pairs if key == -1
            ).values()
        )
        <= 2000
    )


def test_prediction_changes_match_reference_sql_for_hot_customer(
    spark, awkward_warehouse
):
    expected = run_sql(
        load_query_sql(named_queries()["prediction_changes"]), awkward_warehouse
    )
    assert_same_table(
        customers.prediction_changes(
            inputs.read_predictions(spark, awkward_warehouse), 50
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [20, 10**6])
def test_baseline_is_latest_prediction_as_of_send_time(spark, hot_rows):
    rng = random.Random(2)
    prediction_docs = [
        make_document(doc_id, rng.random(), minute=rng.randrange(5, 25))
        for doc_id in range(100)
    ]
    records = [make_record(minute, None, minute=minute) for minute in range(30)] + [
        make_record(99, None, 2, minute=30)
    ]

    def get_baseline_doc_id(minute: int) -> int | None:
        prior_docs = [
            row
            for row in prediction_docs
            if row["stored_at"] <= START_TIME + timedelta(minutes=minute)
        ]
        return max(
            ((row["stored_at"], row["doc_id"]) for row in prior_docs),
            default=(None, None),
        )[1]

    actual_df = customers.with_baseline_prediction(
        make_table_df(spark, "topic_records", records),
        make_table_df(spark, "prediction_docs", prediction_docs),
        hot_rows,
    )
    expected = [(minute, get_baseline_doc_id(minute)) for minute in range(30)] + [
        (99, None)
    ]
    assert_same_rows(actual_df.select("record_id", "baseline.doc_id"), expected)
