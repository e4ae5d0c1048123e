"""Compare random forests derived from a shared fit with the same forests fitted independently."""

import random

import pytest
from pyspark.ml.classification import RandomForestClassifier

from staywatch.models import classifiers
from staywatch.models.export import write_forest_tables
from staywatch.models.registry import load_model
from staywatch.operators.cleaning import usable_rows
from staywatch.sources.workspace import materialize_to_parquet
from tests.comparing import assert_same_rows, to_tuples
from tests.warehouses import make_table_df, make_separable_subscribers

FOREST_PARAMS = {
    "middle": (7, 3),
    "fewer": (4, 2),
    "deep": (7, 8),
    "root": (7, 0),
    "lower": (7, 5),
    "twin": (7, 8),
}


@pytest.fixture(scope="module")
def noisy(spark):
    """Return training data with a third of the labels randomized, so trees grow deep and many leaves are merged."""
    rng = random.Random(5)
    subscribers = [
        row | {"churn": rng.choice(["True", "False"])} if rng.random() < 1 / 3 else row
        for row in make_separable_subscribers()
    ]
    return materialize_to_parquet(
        usable_rows(make_table_df(spark, "subscribers", subscribers))
    )


@pytest.fixture(scope="module")
def together(noisy):
    return classifiers.fit_models(
        noisy,
        {name: classifiers.forest(*params) for name, params in FOREST_PARAMS.items()},
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the number of trees and max depth of each RandomForestClassifier.fit call."""
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, df):
        fit_calls.append((estimator.getNumTrees(), estimator.getMaxDepth()))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    return fit_calls


def collect_scores(model, df) -> list[tuple]:
    return sorted(
        to_tuples(model.score(df).select("customer_id", "p_leave", "prediction"))
    )


def get_tree_splits(model) -> list[tuple]:
    return [
        (tree.getMaxDepth(), tree.toDebugString.splitlines()[1:])
        for tree in model.classifier.trees
    ]


def test_forests_differing_in_more_than_depth_are_fitted_separately(noisy, fits):
    forests = {
        "plain": classifiers.forest(3, 3),
        "coarse": classifiers.forest(3, 2, bins=4),
        "reseeded": classifiers.forest(3, 1).setSeed(1),
    }
    classifiers.fit_models(noisy, forests)
    assert sorted(fits) == [(3, 1), (3, 2), (3, 3)]


def test_fit_models_preserves_order_for_tie_breaking(together):
    assert list(together) == list(FOREST_PARAMS)


@pytest.mark.parametrize("name", FOREST_PARAMS)
def test_shared_fit_matches_independent_fit(noisy, together, name):
    independent_model = classifiers.fit_models(
        noisy, {name: classifiers.forest(*FOREST_PARAMS[name])}
    )[name]
    assert get_tree_splits(together[name]) == get_tree_splits(independent_model)
    assert collect_scores(together[name], noisy) == collect_scores(
        independent_model, noisy
    )
    assert (
        together[name].classifier.featureImportances
        == independent_model.classifier.featureImportances
    )


def test_truncated_forest_can_be_saved_and_exported(spark, at, noisy, together):
    model = together["middle"]
    model.save(spark, at("model"))
    loaded = load_model(spark, at("model"))
    assert loaded.classifier.getMaxDepth() == 3 and collect_scores(
        loaded, noisy
    ) == collect_scores(model, noisy)
    exported = load_model(spark, write_forest_tables(spark, at("model"), at("tables")))
    assert_same_rows(exported.score(noisy), model.score(noisy))
