"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from staywatch.models.forest import Forest
from staywatch.operators import messages
from staywatch.operators.cleaning import usable_rows
from staywatch.plans import inputs
from staywatch.plans.catalog import named_queries
from staywatch.schemas import FEATURE_COLUMNS, NUMERIC_TYPES
from staywatch.sources.csv_files import read_csv
from tests.sessions import configured
from tests.warehouses import write_csv_file


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of_query(spark, sample_warehouse, plan_of):
    return lambda name: plan_of(named_queries()[name](spark, sample_warehouse))


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("headline_figures", "prediction:double"),
        ("leave_probabilities", "probability:array<double>"),
        ("rate_by_service_calls", "customer_service_calls:string,prediction:double"),
        ("approx_risk_quantiles", "state:string,probability:array<double>"),
        ("threshold_sweep", "label_index:string,probability:array<double>"),
    ],
)
def test_reports_prune_columns_and_scan_once(plan_of_query, name, columns):
    plan = plan_of_query(name)
    assert (
        f"ReadSchema: struct<{columns}>" in plan
        and count_operators(plan, "Scan parquet") == 1
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("leaver_profiles", "EqualTo(prediction,1.0)"),
        ("train_test_split", "In(churn, [False,True])"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of_query, name, pushed):
    assert pushed in plan_of_query(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_messages", 0),
        ("preview_predictions", 0),
        ("clean_subscribers", 1),
        ("explain_leaver_scores", 1),
    ],
)
def test_no_unnecessary_shuffles(plan_of_query, name, shuffles):
    assert count_operators(plan_of_query(name), "Exchange") == shuffles


def test_overall_estimate_reuses_per_state_sketches(spark, sample_warehouse, plan_of):
    estimates_df = named_queries()["approx_customers_by_state"](spark, sample_warehouse)
    estimates_df.collect()
    assert "ReusedExchange" in plan_of(estimates_df)


def test_top_risk_by_state_applies_window_limit_before_shuffle(plan_of_query):
    assert re.search(
        r"row_number\(\), 100, Partial", plan_of_query("top_risk_by_state")
    )


@pytest.mark.parametrize("name", ["attach_scores", "feature_drift", "lift_by_decile"])
def test_no_cartesian_products_nested_loop_joins_or_python_udfs(plan_of_query, name):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_of_query(name))


def test_cleaning_does_not_reparse_numeric_csv_fields(spark, tmp_path, plan_of):
    write_csv_file(tmp_path / "1.csv", [])
    plan = plan_of(usable_rows(read_csv(spark, str(tmp_path))))
    assert (
        plan.count("from_csv(")
        == len(re.findall(r"try_cast\(\S*total_day_minutes", plan))
        == 1
    )


def test_messages_are_parsed_and_scored_once_despite_downstream_filters(
    spark, empty_warehouse, plan_of
):
    scorable_df = messages.get_scorable_messages(
        inputs.read_topic_records(spark, empty_warehouse)
    )
    scored_df = Forest(spark, empty_warehouse, "live").score_features(scorable_df)
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = plan_of(
            scored_df.where("prediction = 1 AND p_leave < 0.9 AND area_code > 1")
        )
    assert [plan.count(fragment) for fragment in ("tryValidateUTF8String", "0.75")] == [
        1,
        1,
    ]
    assert plan.count("try_cast") == len(NUMERIC_TYPES)
    assert count_operators(plan, "Exchange") == 0


def test_partial_dependence_does_not_build_feature_array(
    spark, awkward_warehouse, plan_of
):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = plan_of(named_queries()["partial_dependence"](spark, awkward_warehouse))
    assert not re.search(r"array\(\(?(cast\()?account_length", plan)
    trees = Forest(spark, awkward_warehouse, "live").trees
    split_features = {
        FEATURE_COLUMNS[node.slot] for tree in trees for node in tree if node.slot >= 0
    }
    assert sorted(re.findall(r"\((\w+)#\d+ / ", plan)) == sorted(split_features)


def test_partial_dependence_aggregates_by_integer_keys(
    spark, awkward_warehouse, plan_of
):
    plan = plan_of(named_queries()["partial_dependence"](spark, awkward_warehouse))
    assert set(re.findall(r"Keys \[\d+\]: (.*)", re.sub(r"#\d+", "", plan))) == {
        "[slot, place]"
    }


@pytest.mark.parametrize("features", ["raw", "never null", "nullable"])
def test_tree_expressions_are_excluded_from_whole_stage_codegen(
    spark, awkward_warehouse, capsys, features
):
    forest = Forest(spark, awkward_warehouse, "live")
    df = inputs.subscribers(spark, awkward_warehouse)
    scaled_df = forest.scale.apply(df)
    if features == "nullable":
        scaled_df = scaled_df.selectExpr(
            "IF(area_code > 1, features, NULL) AS features"
        )
    (
        forest.score(df) if features == "raw" else forest.score_features(scaled_df)
    ).select("p_leave").explain()
    (plan_node,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if re.search(r"_slot\d+#\d+ <=", line)
    )
    assert plan_node.lstrip(" +-").startswith("Project")
