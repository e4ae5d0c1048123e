import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from staywatch.jobs import scoring, training
from staywatch.models import classifiers
from staywatch.models import forest as forests
from staywatch.models.forest import Forest
from staywatch.models.registry import ModelRegistry, make_model_loader, load_model
from staywatch.operators.cleaning import scorable_rows, usable_rows
from staywatch.operators.scaling import FeatureScale
from staywatch.plans import inputs
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.session import create_small_df
from tests.comparing import assert_same_rows, to_tuples
from tests.warehouses import (
    INFINITY,
    NAN,
    make_table_df,
    make_separable_subscribers,
    make_subscriber,
    write_table,
)

MODEL_TYPES = ["forest", "gbt", "svm"]
UNSCORABLE_ROWS = [
    make_subscriber(customer_id=-1, total_day_charge=value)
    for value in (None, NAN, INFINITY)
]


@pytest.fixture(scope="module")
def train(spark):
    return usable_rows(
        make_table_df(spark, "subscribers", make_separable_subscribers())
    )


@pytest.fixture(scope="module")
def unseen(spark):
    zero_usage_subscriber = make_subscriber(
        **dict.fromkeys(FEATURE_COLUMNS, 0), customer_id=-2
    )
    return usable_rows(
        make_table_df(
            spark,
            "subscribers",
            [*make_separable_subscribers(100, seed=4), zero_usage_subscriber],
        )
    )


@pytest.fixture(scope="module")
def fitted(train):
    return classifiers.fit_models(train, classifiers.build_classifiers())


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_loaded_model_scores_match_fitted_model(spark, at, fitted, unseen, kind):
    fitted[kind].save(spark, at("model"))
    assert_same_rows(
        load_model(spark, at("model")).score(unseen), fitted[kind].score(unseen)
    )
    with pytest.raises(FileExistsError):
        fitted[kind].save(spark, at("model"))


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_unscorable_rows_get_null_scores_without_affecting_other_rows(
    spark, fitted, kind
):
    baseline_df = fitted[kind].score(
        make_table_df(spark, "subscribers", [make_subscriber()])
    )
    mixed_df = fitted[kind].score(
        make_table_df(spark, "subscribers", [make_subscriber(), *UNSCORABLE_ROWS])
    )
    assert_same_rows(mixed_df.where("customer_id = 1"), baseline_df)
    assert (
        to_tuples(mixed_df.where("customer_id = -1").select("p_leave", "prediction"))
        == [(None, None)] * 3
    )


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_scaled_and_raw_features_give_same_predictions(fitted, train, unseen, kind):
    features = F.when(F.col("customer_id") != 0, FeatureScale.fit(train).scaled())
    result_df = fitted[kind].score_features(unseen.withColumn("features", features))
    expected_df = (
        fitted[kind]
        .score(unseen)
        .selectExpr("customer_id", "IF(customer_id != 0, prediction, NULL)")
    )
    assert_same_rows(result_df.select("customer_id", "prediction"), expected_df)


def test_exported_forest_matches_fitted_model_and_supports_explanations(
    spark, at, fitted, unseen
):
    fitted["forest"].save(spark, at("model"))
    model_uri = training.export_forest(spark, at("model"), at("tables")).first().address
    assert_same_rows(
        load_model(spark, model_uri).score(unseen), fitted["forest"].score(unseen)
    )
    write_table(
        at("subscribers"),
        "subscribers",
        [make_subscriber(), make_subscriber(customer_service_calls=6.0)],
    )
    explained_df = scoring.explain_subscribers(
        spark, at("subscribers"), model_uri, at("explained")
    )
    assert to_tuples(explained_df.select("top_feature")) == [
        ("customer_service_calls",)
    ]


def test_only_forests_can_be_exported_or_explained(spark, at, fitted):
    fitted["svm"].save(spark, at("model"))
    with pytest.raises(ValueError, match="random forest"):
        training.export_forest(spark, at("model"), at("tables"))
    with pytest.raises(ValueError, match="forest tables"):
        scoring.explain_subscribers(
            spark, at("subscribers"), at("model"), at("explained")
        )


def test_forest_saved_without_pipeline_scores_only_scaled_features(spark, at, train):
    scaled_df = FeatureScale.fit(train).apply(train)
    vectors_df = scaled_df.withColumn("features", array_to_vector("features"))
    mllib_model = RandomForestClassifier(
        labelCol="label_index", numTrees=3, seed=1
    ).fit(vectors_df)
    mllib_model.save(at("forest"))
    loaded_model = load_model(spark, at("forest"))
    expected_df = mllib_model.transform(vectors_df).select(
        "customer_id", vector_to_array("probability")[1], "prediction"
    )
    assert_same_rows(
        loaded_model.score_features(scaled_df).select(
            "customer_id", "p_leave", "prediction"
        ),
        expected_df,
    )
    with pytest.raises(LookupError, match="without its scale"):
        loaded_model.score(scaled_df)


@pytest.mark.parametrize(("given", "expected"), [(1, 2), (3, 3), (50, 5)])
def test_training_partition_sizes_stay_within_bounds(
    spark, monkeypatch, given, expected
):
    monkeypatch.setattr(classifiers, "_LEAST_PARTITION_ROWS", 20)
    monkeypatch.setattr(classifiers, "_MOST_PARTITION_ROWS", 50)
    checkpointed_df = classifiers.checkpoint_for_training(
        spark.range(0, 100, numPartitions=given), 100
    )
    assert (checkpointed_df.rdd.getNumPartitions(), checkpointed_df.count()) == (
        expected,
        100,
    )


def test_single_class_fits_constant_model_and_empty_input_raises(train, unseen):
    model = classifiers.fit_model(train.where("label_index = 0"))
    assert set(to_tuples(model.score(unseen).select("p_leave", "prediction"))) == {
        (0.0, 0.0)
    }
    with pytest.raises(ValueError, match="no usable rows"):
        classifiers.fit_model(train.limit(0))


def test_saved_forest_takes_left_branch_when_value_equals_threshold(
    spark, empty_warehouse
):
    subscribers = [
        make_subscriber(customer_service_calls=calls)
        for calls in (3.0, 3.0000000000000004)
    ] + UNSCORABLE_ROWS
    scored_df = Forest(spark, empty_warehouse, "live").score(
        make_table_df(spark, "subscribers", subscribers)
    )
    assert to_tuples(scored_df.select("p_leave", "prediction")) == [
        (0.25, 0.0),
        (0.75, 1.0),
        *[(None, None)] * 3,
    ]


def test_contributions_sum_to_score_minus_base_value(spark, awkward_warehouse):
    forest = Forest(spark, awkward_warehouse, "live")
    base_value = sum(tree[0].leave_share for tree in forest.trees) / len(forest.trees)
    explained_df = forest.with_contributions(
        forest.score(scorable_rows(inputs.subscribers(spark, awkward_warehouse)))
    )
    for p_leave, contributions in to_tuples(
        explained_df.select("p_leave", "contributions")
    ):
        assert sum(contributions) == pytest.approx(p_leave - base_value)


def test_unknown_and_oversized_forests_are_rejected(
    spark, empty_warehouse, monkeypatch
):
    with pytest.raises(LookupError):
        Forest(spark, empty_warehouse, "retired")
    monkeypatch.setattr(forests, "MAX_NODES", 2)
    with pytest.raises(ValueError, match="too large"):
        Forest(spark, empty_warehouse, "live")


def test_model_loader_reloads_only_after_deployment(spark, at, empty_warehouse):
    registry = ModelRegistry(spark, at("registry"))
    get_deployed_model = make_model_loader(spark, at("registry"))
    with pytest.raises(LookupError, match="no model"):
        get_deployed_model()
    registry.deploy(f"{empty_warehouse}#live")
    first_model = get_deployed_model()
    with pytest.raises(LookupError):
        registry.deploy(f"{empty_warehouse}#retired")
    assert first_model.name == "live" and get_deployed_model() is first_model
    registry.deploy(f"{empty_warehouse}#candidate")
    assert get_deployed_model().name == "candidate"


def test_saved_forest_preserves_all_rows_and_scores_only_finite_ones(
    spark, empty_warehouse
):
    churner = make_subscriber(customer_id=None, customer_service_calls=4.0)
    df = make_table_df(
        spark,
        "subscribers",
        [make_subscriber(), churner, churner, *UNSCORABLE_ROWS, {}],
    )
    scored_df = Forest(spark, empty_warehouse, "live").score(df)
    assert scored_df.columns == [*df.columns, "p_leave", "prediction"]
    expected = [
        (1, 0.25, 0.0),
        *[(None, 0.75, 1.0)] * 2,
        *[(-1, None, None)] * 3,
        (None, None, None),
    ]
    assert_same_rows(scored_df.select("customer_id", "p_leave", "prediction"), expected)


def test_saved_forest_skips_null_array_and_treats_missing_elements_as_zero(
    spark, empty_warehouse
):
    feature_arrays = [
        None,
        [],
        [None] * len(FEATURE_COLUMNS),
        [4.0] * len(FEATURE_COLUMNS),
    ]
    df = create_small_df(
        spark, enumerate(feature_arrays), "id int, features array<double>"
    )
    scored_df = Forest(spark, empty_warehouse, "live").score_features(df)
    assert_same_rows(
        scored_df.select("id", "p_leave"), [(0, None), (1, 0.25), (2, 0.25), (3, 0.75)]
    )
