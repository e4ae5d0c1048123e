"""Tests for the training queries, covering output invariants and held-out accuracy."""

import math
from statistics import fmean

import pytest

from staywatch.jobs import training
from staywatch.operators.cleaning import usable_rows
from staywatch.plans.preparation.queries import train_test_split
from staywatch.plans.training import queries
from tests import warehouses
from tests.comparing import run_sql, to_tuples
from tests.warehouses import INFINITY, NAN, make_separable_subscribers, make_subscriber

USABLE_ROW_COUNT = 600


@pytest.fixture(scope="module")
def learnable_warehouse(tmp_path_factory) -> str:
    subscribers = make_separable_subscribers(USABLE_ROW_COUNT)
    invalid_rows = [
        {},
        make_subscriber(churn="TRUE"),
        *(make_subscriber(total_day_charge=x) for x in (None, NAN, INFINITY)),
    ]
    return warehouses.write(
        tmp_path_factory.mktemp("learnable"),
        subscribers=subscribers + subscribers[:200] + invalid_rows,
    )


def accuracy(rows) -> float:
    return fmean(row.prediction == row.label_index for row in rows)


@pytest.mark.parametrize("job", [training.train, training.select_best, training.tune])
def test_existing_model_path_fails_job_before_reading_input(spark, tmp_path, at, job):
    with pytest.raises(FileExistsError):
        job(spark, at("missing input"), str(tmp_path))


def test_saves_most_accurate_model(spark, learnable_warehouse):
    results = queries.select_best_model(spark, learnable_warehouse).collect()
    (chosen,) = [result for result in results if result.chosen]
    assert (
        chosen.accuracy
        == chosen.reloaded_accuracy
        == max(result.accuracy for result in results)
        > 0.95
    )
    assert [other.reloaded_accuracy for other in results if not other.chosen] == [
        None,
        None,
    ]
    assert {result.usable_rows for result in results} == {USABLE_ROW_COUNT}


def test_tuning_breaks_accuracy_ties_by_smallest_forest(spark, learnable_warehouse):
    results = queries.tune_forest(spark, learnable_warehouse).collect()
    best = min(
        results,
        key=lambda result: (
            -result.validation_accuracy,
            result.num_trees,
            result.max_depth,
        ),
    )
    assert len({result[:2] for result in results}) == 6
    assert [
        result
        for result in results
        if result.chosen or result.test_accuracy is not None
    ] == [best]
    assert best.test_accuracy > 0.9


@pytest.fixture(scope="module")
def share_of_stayers(sample_warehouse) -> float:
    return to_tuples(
        run_sql(
            "SELECT avg(1 - label_index) FROM ({{usable_subscribers}})",
            sample_warehouse,
        )
    )[0][0]
