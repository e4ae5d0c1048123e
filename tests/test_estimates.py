"""Compare approximate and model-based query results with exact calculations."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from staywatch.models.calibration import recalibration
from staywatch.models.segments import USAGE_COLUMNS, leaver_segments
from staywatch.operators import sketches
from staywatch.plans.evaluation.queries import recalibrate_scores
from staywatch.plans.preparation.queries import approx_feature_cuts
from staywatch.plans.reports import queries as reports
from staywatch.sources.predictions import cast_numeric_columns
from tests.comparing import run_sql, to_tuples
from tests.warehouses import make_document, make_table_df


@pytest.fixture(params=["sample", "awkward", "empty"])
def warehouse(request) -> str:
    return request.getfixturevalue(f"{request.param}_warehouse")


def assert_approx_quantile(
    sorted_values: list[float], value: float, quantile: float, tolerance: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = len(sorted_values) * tolerance + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_feature_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    df = spark.range(1, 2_000_001, numPartitions=16).selectExpr("double(id) AS x")
    for _, decile, total, value in to_tuples(
        sketches.approx_feature_quantiles(df, ["x"])
    ):
        assert abs(value - decile * total / 10) <= total / 1000


def test_risk_quantiles_are_within_rank_tolerance(spark, warehouse):
    scores_sql = "SELECT state, list(p_leave ORDER BY p_leave) FROM ({{stored}}) WHERE {{is_probability}} GROUP BY 1"
    scores_by_state = dict(to_tuples(run_sql(scores_sql, warehouse)))
    actual = to_tuples(reports.approx_risk_quantiles(spark, warehouse))
    assert {state: total for state, total, *_ in actual} == {
        state: len(scores) for state, scores in scores_by_state.items()
    }
    for state, _, *estimates in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert_approx_quantile(scores_by_state[state], value, quantile, 1 / 200)


def test_approx_customer_counts_are_within_five_percent(spark, warehouse):
    counts_sql = """SELECT grouping(state) = 1, state, count(*), count(DISTINCT customer_id),
                       count(DISTINCT customer_id) FILTER (prediction = 1)
                FROM prediction_docs GROUP BY ROLLUP (state)"""
    exact_counts = {
        row[:2]: row[2:] for row in to_tuples(run_sql(counts_sql, warehouse))
    }
    actual = to_tuples(reports.approx_customers_by_state(spark, warehouse))
    assert len(actual) == len(exact_counts)
    for is_grand_total, state, total, *estimates in actual:
        assert total == exact_counts[is_grand_total, state][0]
        assert estimates == pytest.approx(
            exact_counts[is_grand_total, state][1:], rel=0.05
        )


@pytest.mark.parametrize("warehouse", ["sample", "awkward"], indirect=True)
def test_recalibration_matches_newton_maximum_likelihood_fit(spark, warehouse):
    labeled_scores = run_sql(
        "SELECT p_leave, label_index FROM ({{judged_scores}})", warehouse
    )
    scores, labels = np.array(to_tuples(labeled_scores)).T
    scores = scores.clip(0.000001, 0.999999)
    design_matrix = np.column_stack(
        [np.ones_like(scores), np.log(scores / (1 - scores))]
    )
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-design_matrix @ coefficients))
        coefficients += np.linalg.solve(
            design_matrix.T * (fitted * (1 - fitted)) @ design_matrix,
            design_matrix.T @ (labels - fitted),
        )
    log_losses = [
        -np.log(np.where(labels == 1, probs, 1 - probs)).mean()
        for probs in (scores, fitted)
    ]
    (actual,) = to_tuples(recalibrate_scores(spark, warehouse))
    assert actual == pytest.approx((len(labels), *coefficients, *log_losses), abs=1e-9)


@pytest.mark.parametrize(
    ("scores", "left"),
    [
        pytest.param(
            np.linspace(0.3, 0.7, 200),
            [0] * 99 + [1, 0] + [1] * 99,
            id="all but separated",
        ),
        pytest.param(
            [0] * 10 + [1] * 10 + [0.4, 0.6],
            [1] + [0] * 10 + [1] * 9 + [0, 1],
            id="certain and wrong",
        ),
        pytest.param(
            0.3 + np.arange(6) * 1e-7, [0, 1, 0, 0, 1, 1], id="nearly constant"
        ),
        pytest.param(
            [0.25] * 4 + [0.75] * 4, [1, 0, 0, 0, 1, 1, 1, 0], id="calibrated already"
        ),
    ],
)
def test_recalibration_converges_to_zero_gradient_on_edge_cases(spark, scores, left):
    prediction_docs = [
        make_document(n, float(score), label_index=str(label))
        for n, (score, label) in enumerate(zip(scores, left))
    ]
    actual = recalibration(
        cast_numeric_columns(make_table_df(spark, "prediction_docs", prediction_docs))
    ).first()
    clamped = np.clip(scores, 0.000001, 0.999999)
    logits = np.log(clamped / (1 - clamped))
    residuals = left - 1 / (1 + np.exp(-actual.intercept - actual.slope * logits))
    assert (
        residuals.mean(),
        (residuals * (logits - logits.mean()) / logits.std()).mean(),
    ) == pytest.approx((0, 0), abs=1e-9)
    assert actual.loss_after <= actual.loss_before


@pytest.mark.parametrize(
    ("stayers", "leavers"),
    [
        ([], []),
        ([0.2, 0.4], []),
        ([0.2], [0.8]),
        ([0.8], [0.2]),
        ([0.2, 0.5], [0.5, 0.8]),
        ([0.0, 1e-9], [1e-8]),
    ],
)
def test_recalibration_is_null_without_class_overlap(spark, stayers, leavers):
    labeled_scores = [(score, "0.0") for score in stayers] + [
        (score, "1.0") for score in leavers
    ]
    prediction_docs = [
        make_document(doc_id, score, label_index=label)
        for doc_id, (score, label) in enumerate(labeled_scores)
    ]
    actual = recalibration(
        cast_numeric_columns(make_table_df(spark, "prediction_docs", prediction_docs))
    ).first()
    assert (actual.judged, actual.intercept, actual.slope, actual.loss_after) == (
        len(labeled_scores),
        None,
        None,
        None,
    )
    assert (actual.loss_before is None) == (not labeled_scores)


@pytest.mark.parametrize("warehouse", ["sample", "awkward"], indirect=True)
def test_churners_are_assigned_to_nearest_segment_centroid(spark, warehouse):
    usage_columns = ", ".join(USAGE_COLUMNS)
    churners_sql = f"""SELECT customer_id, doc_id, [{usage_columns}] AS point FROM ({{{{latest_stored}}}})
               WHERE prediction = 1 AND len(list_filter(point, lambda x: isfinite(x))) = 5 ORDER BY 1"""
    expected = to_tuples(run_sql(churners_sql, warehouse))
    actual = sorted(to_tuples(reports.leaver_segments(spark, warehouse)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    points = np.array([row[2] for row in expected])
    points /= points.std(axis=0, ddof=1)
    segments = np.array([row[2] for row in actual])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row[3] for row in actual] == pytest.approx(
        distances[np.arange(len(points)), segments]
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


@pytest.mark.parametrize("leavers", [0, 1, 3])
def test_too_few_distinct_churners_fall_back_to_one_segment(spark, leavers):
    prediction_docs = [
        make_document(number, 0.9, customer_id=number) for number in range(leavers)
    ]
    actual_df = leaver_segments(
        cast_numeric_columns(make_table_df(spark, "prediction_docs", prediction_docs))
    )
    assert to_tuples(actual_df.select("segment", "distance")) == [(0, 0.0)] * leavers
