import math
import statistics
from collections import Counter

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F

from staywatch.jobs import preparation
from staywatch.operators import cleaning
from staywatch.operators.categories import CategoryCodes
from staywatch.operators.profiling import compute_correlations
from staywatch.operators.scaling import FeatureScale
from staywatch.operators.splitting import with_split
from staywatch.plans.preparation import queries
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.session import create_small_df
from staywatch.sources.subscribers import normalize_column_names
from staywatch.sources.tables import Table
from tests import warehouses
from tests.comparing import assert_same_rows, to_tuples
from tests.warehouses import INFINITY, NAN, make_table_df, make_subscriber

EDGE_CASE_ROWS = [
    make_subscriber(customer_id=1),
    make_subscriber(customer_id=1),
    make_subscriber(customer_id=1, churn="True"),
    make_subscriber(customer_id=2, churn="TRUE"),
    make_subscriber(customer_id=3, state=None),
    make_subscriber(customer_id=4, total_day_charge=INFINITY),
    make_subscriber(customer_id=5, total_day_charge=NAN),
    {},
]


@pytest.mark.parametrize(
    ("step", "kept"),
    [
        (cleaning.drop_incomplete, [1, 1, 1, 2, 4]),
        (cleaning.clean, [1, 1, 2, 4]),
        (cleaning.scorable_rows, [1, 1, 2, 3]),
        (cleaning.sound_rows, [1, 1, 2]),
        (cleaning.usable_rows, [1, 1]),
    ],
)
def test_cleaning_step_keeps_expected_rows_and_is_idempotent(spark, step, kept):
    cleaned_df = step(make_table_df(spark, "subscribers", EDGE_CASE_ROWS))
    assert_same_rows(cleaned_df.select("customer_id"), zip(kept))
    assert_same_rows(step(cleaned_df), cleaned_df)


def test_column_names_are_normalized_and_collisions_raise(spark):
    df = spark.range(1).selectExpr("id AS `Total Day Minutes`", "id AS State")
    assert normalize_column_names(df).columns == ["total_day_minutes", "state"]
    with pytest.raises(ValueError, match="total_day_minutes"):
        normalize_column_names(df.withColumn("total_day minutes", F.lit(1)))


def test_scaling_divides_by_stddev_without_centering_and_zeroes_constant_columns(spark):
    df = create_small_df(spark, [(2, 5.0), (4, 5.0), (6, 5.0)], "a bigint, b double")
    scaler = FeatureScale.fit(df, ["a", "b"])
    assert_same_rows(
        df.select(scaler.scaled()), zip([[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]])
    )
    assert FeatureScale.fit(df.limit(1), ["a", "b"]).deviations == (0.0, 0.0)


def test_constant_columns_have_zero_stddev_across_partitions(spark):
    columns = [f"c{i}" for i in range(1, 20)]
    df = spark.range(0, 1001, numPartitions=7).withColumns(
        {name: F.lit(0.37 * int(name[1:])) for name in columns}
    )
    assert set(FeatureScale.fit(df, columns).deviations) == {0.0}


def test_saved_scaler_matches_input_stddevs(spark, at):
    subscribers = warehouses.make_separable_subscribers(50)
    warehouses.write_table(at("subscribers"), "subscribers", subscribers)
    preparation.scale_subscribers(spark, at("subscribers"), at("scale"))
    saved_scaler = FeatureScale.load(spark, at("scale"))
    assert saved_scaler.names == FEATURE_COLUMNS
    assert saved_scaler.deviations == pytest.approx(
        [statistics.stdev(row[name] for row in subscribers) for name in FEATURE_COLUMNS]
    )


def test_correlation_is_scale_invariant(spark):
    df = create_small_df(
        spark, [(1e-9, 1.0), (2e-9, 3.0), (4e-9, 2.0)], "a double, b double"
    )
    assert_same_rows(
        compute_correlations(df, ["a", "b"]),
        [("a", "b", statistics.correlation([1, 2, 4], [1, 3, 2]))],
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_ordering(spark):
    df = make_table_df(
        spark, "subscribers", warehouses.make_separable_subscribers() + EDGE_CASE_ROWS
    )
    shuffled_df = (
        df.repartition(5).sortWithinPartitions("state").select(df.columns[::-1])
    )
    baseline_counts, shuffled_counts, reseeded_counts = (
        Counter(to_tuples(split_df.select("customer_id", "side")))
        for split_df in (
            with_split(df),
            with_split(shuffled_df),
            with_split(df, seed=1),
        )
    )
    assert baseline_counts == shuffled_counts != reseeded_counts


def test_model_input_scaler_is_fitted_on_training_rows_only(spark, tmp_path):
    subscribers = warehouses.make_separable_subscribers(80)
    warehouse = warehouses.write(
        tmp_path, subscribers=subscribers + subscribers[:5] + EDGE_CASE_ROWS[3:]
    )
    actual = to_tuples(queries.model_input(spark, warehouse))
    split_by_customer = {
        customer_id: split
        for customer_id, _, split in to_tuples(
            queries.train_test_split(spark, warehouse)
        )
    }
    train_rows = [
        row for row in subscribers if split_by_customer[row["customer_id"]] == "train"
    ]
    stddevs = {
        name: statistics.stdev(row[name] for row in train_rows) or INFINITY
        for name in FEATURE_COLUMNS
    }
    expected = [
        (
            row["customer_id"],
            float(row["churn"] == "True"),
            split_by_customer[row["customer_id"]],
        )
        + tuple(row[name] / stddevs[name] for name in FEATURE_COLUMNS)
        for row in subscribers
    ]
    assert_same_rows(actual, expected)


def test_model_input_is_written_as_ml_vectors(spark, at):
    warehouses.write_table(
        at("subscribers"), "subscribers", warehouses.make_separable_subscribers(40)
    )
    preparation.write_model_input(spark, at("subscribers"), at("train"), at("test"))
    train_df = Table(spark, at("train")).read()
    test_df = Table(spark, at("test")).read()
    assert (
        train_df.schema["features"].dataType
        == test_df.schema["features"].dataType
        == VectorUDT()
    )
    assert train_df.count() + test_df.count() == 40


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_reloaded_category_codes_are_ordered_by_frequency_then_value(
    spark, at, broadcast_bytes
):
    CategoryCodes.fit(
        create_small_df(spark, zip([*"zzbac", None]), "state string"), ["state"]
    ).save(at("codes"))
    new_df = create_small_df(spark, zip([*"zabccq", None]), "state string")
    encoded_df = CategoryCodes.load(spark, at("codes")).apply(
        new_df, ["state"], broadcast_bytes
    )
    assert_same_rows(
        encoded_df, zip([*"zabccq", None], [0.0, 1.0, 2.0, 3.0, 3.0, 4.0, 4.0])
    )


def test_category_codes_flag_unseen_values_in_new_files(spark, tmp_path, at):
    warehouses.write_csv_file(
        tmp_path / "old" / "1.csv",
        [make_subscriber(), make_subscriber(state="BB", churn=None)],
    )
    warehouses.write_csv_file(
        tmp_path / "new" / "1.csv",
        [make_subscriber(state=state) for state in ("AA", "BB", "BB")],
    )
    preparation.learn_codes(spark, at("old"), at("codes"))
    result_df = preparation.apply_codes(spark, at("new"), at("codes")).where(
        "field = 'state'"
    )
    assert_same_rows(
        result_df, [("state", "AA", 1, True, 0.0), ("state", "BB", 2, False, 1.0)]
    )
