"""Compare query results with hand-calculated values on synthetic rows containing ties and nulls."""

import math
from datetime import date

import pytest

from staywatch.plans.catalog import run_query
from staywatch.schemas import FEATURE_COLUMNS
from tests import warehouses
from tests.comparing import assert_same_rows, to_tuples
from tests.warehouses import (
    CSV_HEADER,
    INFINITY,
    NAN,
    csv_line,
    make_document,
    payload,
    make_record,
    make_subscriber,
)

MINUTES_PER_DAY = 24 * 60

# Five rows have a valid score and label: three churners at 0.9, 0.5 and 0.2, and two non-churners at 0.9 and 0.1.
LABELLED_DOCUMENTS = [
    make_document(2, 0.9, state="AA", label_index="1.0"),
    make_document(1, 0.9, state="AA", label_index="0.0"),
    make_document(3, 0.5, state="AA", label_index="1"),
    make_document(4, 0.1, state="AA", label_index="0.0"),
    make_document(5, 0.2, state=None, label_index="1.0"),
    make_document(6, 0.7, state="AA", label_index=None),
    make_document(7, 0.7, state="BB", label_index="2.0"),
    make_document(8, 0.7, state=None, label_index="0.0", probability=[NAN, NAN]),
    make_document(
        9, 0.7, state="BB", label_index="1.0", probability=None, prediction=None
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: run_query(
        spark, name, warehouses.write(tmp_path, **tables)
    )


def test_auc_counts_ties_as_half(run):
    # In AA the positive-negative pairs contribute 0.5, 1, 0 and 1. The churner with a null state adds 0 and 1.
    expected = [
        (False, "AA", 2, 2, 2.5 / 4),
        (False, None, 1, 0, None),
        (True, None, 3, 2, 3.5 / 6),
    ]
    assert_same_rows(
        run("stored_score_auc", prediction_docs=LABELLED_DOCUMENTS), expected
    )


def test_lift_breaks_score_ties_by_doc_id(run):
    assert_same_rows(
        run("lift_by_decile", prediction_docs=LABELLED_DOCUMENTS),
        [
            (1, 1, 0, 0.9, 0.0, 0.0),
            (3, 1, 1, 0.9, 5 / 3, 1 / 3),
            (5, 1, 1, 0.5, 5 / 3, 2 / 3),
            (7, 1, 1, 0.2, 5 / 3, 1.0),
            (9, 1, 0, 0.1, 0.0, 1.0),
        ],
    )


def test_threshold_sweep_flags_only_scores_strictly_above_threshold(run):
    metrics_by_threshold = {
        row[0]: row[1:]
        for row in to_tuples(run("threshold_sweep", prediction_docs=LABELLED_DOCUMENTS))
    }
    expected = (
        [(5, 3, 3 / 5, 1, 3 / 5)] * 10
        + [(4, 3, 3 / 4, 1, 4 / 5)] * 10
        + [(3, 2, 2 / 3, 2 / 3, 3 / 5)] * 30
    )
    expected += [(2, 1, 1 / 2, 1 / 3, 2 / 5)] * 40 + [(0, 0, None, 0, 2 / 5)] * 11
    assert metrics_by_threshold == dict(enumerate(expected))


def test_calibration_bins(run):
    expected = [
        (1, 1, 0.1, 0.0, 0.01),
        (2, 1, 0.2, 1.0, 0.64),
        (5, 1, 0.5, 1.0, 0.25),
        (9, 2, 0.9, 0.5, 0.41),
    ]
    assert_same_rows(
        run("probability_calibration", prediction_docs=LABELLED_DOCUMENTS), expected
    )


def test_accuracy_by_state_requires_prediction_and_label(run):
    expected = [
        ("AA", 4, 1, 1, 1, 1, 0.5, 0.5, 0.5),
        (None, 2, 0, 1, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run("accuracy_by_state", prediction_docs=LABELLED_DOCUMENTS), expected
    )


def test_drift_with_duplicate_bin_edges_and_empty_bin(run):
    # The baseline has 3/4 of its values at or below 1 and 1/4 at 2; the topic has 1/4 in each bin and 1/2 above 2.
    baseline_rows = [
        make_subscriber(total_day_minutes=value, area_code=None)
        for value in (1.0, 1.0, 1.0, 2.0, None, NAN)
    ]
    payloads = [
        payload(total_day_minutes=value) for value in (0, 2, "3", 3, "n/a", INFINITY)
    ] + [None]
    actual_df = run(
        "feature_drift",
        subscribers=baseline_rows,
        topic_records=[make_record(*args) for args in enumerate(payloads)],
    )
    psi = 0.5 * math.log(3) + 0.4999 * math.log(5000)
    expected_overrides = {"total_day_minutes": (4, 4, psi), "area_code": (0, 6, None)}
    assert_same_rows(
        actual_df,
        [
            (name, *expected_overrides.get(name, (6, 6, 0.0)))
            for name in FEATURE_COLUMNS
        ],
    )


# The latest predictions are churn at 0.75 for customers 1, 2 and 4, and no churn for 3. The latest rows of 4 and 5 each have an invalid field.
LATEST_SCORE_DOCUMENTS = [
    make_document(1, 0.25, customer_id=1),
    make_document(2, 0.75, customer_id=1, total_day_charge="7"),
    make_document(3, 0.75, customer_id=2),
    make_document(4, 0.1, customer_id=2, minute=5, prediction=None),
    make_document(6, 0.99, customer_id=3),
    make_document(5, 0.5, customer_id=3, minute=5, state=None),
    make_document(7, 0.75, customer_id=4, total_eve_charge="NaN"),
    make_document(8, 0.99, customer_id=5),
    make_document(9, 0.99, customer_id=5, probability=[0.5]),
    make_document(10, 0.99, customer_id=None),
    make_document(11, 0.625, customer_id=6, state=None),
]


def test_charges_at_risk_uses_latest_row_per_customer(run):
    expected = [("AA", 2, 14.0, 14.0, 10.5), (None, 2, 8.0, 4.0, 4.5)]
    assert_same_rows(
        run("charges_at_risk", prediction_docs=LATEST_SCORE_DOCUMENTS), expected
    )


def test_top_risk_by_state_breaks_ties_by_customer_id(run):
    expected = [
        ("AA", 1, 1, 2, 0.75),
        ("AA", 2, 2, 3, 0.75),
        ("AA", 3, 4, 7, 0.75),
        (None, 1, 6, 11, 0.625),
    ]
    assert_same_rows(
        run("top_risk_by_state", prediction_docs=LATEST_SCORE_DOCUMENTS), expected
    )


def test_rolling_window_spans_seven_calendar_days(run):
    score_minute_pairs = [
        (0.9, 0),
        (0.1, MINUTES_PER_DAY - 1),
        (0.1, 6 * MINUTES_PER_DAY),
        (0.9, 7 * MINUTES_PER_DAY),
        (0.9, 7 * MINUTES_PER_DAY),
    ]
    prediction_docs = [
        make_document(doc_id, *pair) for doc_id, pair in enumerate(score_minute_pairs)
    ]
    assert_same_rows(
        run(
            "daily_leave_trend",
            prediction_docs=[
                *prediction_docs,
                make_document(9, minute=-1, state=None, prediction=None),
            ],
        ),
        [
            ("AA", date(2025, 4, 1), 2, 1, 50.0, 2, 50.0),
            ("AA", date(2025, 4, 7), 1, 0, 0.0, 3, 33.33),
            ("AA", date(2025, 4, 8), 2, 2, 100.0, 3, 66.67),
            (None, date(2025, 3, 31), 1, 0, 0.0, 1, 0.0),
        ],
    )


def test_delay_is_measured_from_max_preceding_timestamp(run):
    records = [
        make_record(offset, None, None, minute)
        for offset, minute in [(0, 10), (3, 10), (6, 9), (9, 7.5), (1, 0)]
    ]
    assert_same_rows(
        run("topic_delivery_audit", topic_records=records),
        [(0, 4, 6, 1, 150), (1, 1, 0, 0, 0)],
    )


def test_label_conflicts_count_distinct_valid_rows(run):
    labels = [
        (1, "True"),
        (1, "True"),
        (2, "False"),
        (3, "False"),
        (None, "True"),
        (4, "TRUE"),
        (5, None),
    ]
    subscribers = [
        make_subscriber(customer_id=customer_id, churn=churn)
        for customer_id, churn in labels
    ]
    actual_df = run(
        "label_conflicts",
        subscribers=[*subscribers, make_subscriber(area_code=2, churn="True")],
    )
    assert to_tuples(actual_df) == [(*[1] * 16, 1, 2, 1)]


def test_retention_curve_drops_only_at_churn_events(run):
    rows = [
        (0, "False"),
        (2, "True"),
        (2, "False"),
        (5, "False"),
        (9, "True"),
        (-1, "True"),
        (None, "True"),
    ]
    subscribers = [
        make_subscriber(customer_id=n, account_length=tenure, churn=churn)
        for n, (tenure, churn) in enumerate(rows)
    ]
    assert_same_rows(
        run(
            "retention_curve",
            subscribers=[
                *subscribers,
                subscribers[1],
                make_subscriber(international_plan="no"),
            ],
        ),
        [
            ("No", 0, 5, 0, 1, 1.0),
            ("No", 2, 4, 1, 1, 0.75),
            ("No", 5, 2, 0, 1, 0.75),
            ("No", 9, 1, 1, 0, 0),
            ("no", 1, 1, 0, 1, 1.0),
        ],
    )


def test_missing_values_are_imputed_with_exact_lower_median_of_training_data(run):
    feature_values = [
        (9.0, 2**60 + 3),
        (4.0, 2**60 + 1),
        (2.0, 2**60 + 2),
        (9.0, 2**60),
        (NAN, None),
    ]
    training_rows = [
        make_subscriber(
            customer_service_calls=calls, area_code=code, total_day_calls=None
        )
        for calls, code in feature_values
    ]
    numbered_lines = enumerate([CSV_HEADER, *map(csv_line, training_rows)], 1)
    lines = [
        {"line_id": line_no, "file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    incomplete_row = make_subscriber(
        customer_service_calls=NAN, area_code=None, total_day_calls=None
    )
    subscribers = [
        incomplete_row,
        incomplete_row,
        make_subscriber(customer_id=None, area_code=-1, total_eve_charge=INFINITY),
        make_subscriber(),
        {},
    ]
    actual_df = run("impute_and_score", training_csv=lines, subscribers=subscribers)
    columns = [
        "customer_id",
        "customer_service_calls",
        "area_code",
        "total_day_calls",
        "filled",
        "p_leave",
    ]
    assert_same_rows(
        actual_df.select(*columns),
        [(1, 4.0, 2**60 + 1, 0, 3, 0.75), (None, 1.0, -1, 1, 1, 0.25)],
    )


def test_partial_dependence_varies_only_for_split_feature(run):
    subscribers = [
        make_subscriber(customer_id=n, customer_service_calls=calls)
        for n, calls in enumerate([0.0, 3.0, 3.0, 8.0])
    ]
    actual_df = run(
        "partial_dependence",
        subscribers=[*subscribers, subscribers[3], make_subscriber(area_code=None)],
    )
    service_call_results = (
        [(0.0, 4, 0.25, 0)] * 2 + [(3.0, 4, 0.25, 0)] * 5 + [(8.0, 4, 0.75, 4)] * 2
    )
    expected = [
        (name, decile, 1.0, 4, 0.375, 1)
        for name in FEATURE_COLUMNS[:-1]
        for decile in range(1, 10)
    ]
    expected += [
        (FEATURE_COLUMNS[-1], decile, *result)
        for decile, result in enumerate(service_call_results, 1)
    ]
    assert_same_rows(actual_df, expected)
