"""Customer-level queries over the prediction store, which may hold any number of rows per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite
from staywatch.functions.outcomes import (
    is_valid_class,
    is_probability,
    label_index,
    is_churn,
    is_retained,
    stored_p_leave,
)
from staywatch.functions.times import whole_seconds_between
from staywatch.operators.ordering import get_latest_per_key, with_previous_value
from staywatch.operators.skew import HOT_KEY_ROWS, lookup_join
from staywatch.schemas import FEATURE_COLUMNS

CHARGE_COLUMNS = (
    "total_day_charge",
    "total_eve_charge",
    "total_night_charge",
    "total_intl_charge",
)

_STORE_ORDER_COLUMNS = ("stored_at", "doc_id")


def get_prediction_history(predictions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the rows with a non-null ``customer_id`` and a valid predicted class, plus any extra ``columns``."""
    valid_df = predictions.where(F.col("customer_id").isNotNull() & is_valid_class())
    return valid_df.select("customer_id", *_STORE_ORDER_COLUMNS, "prediction", *columns)


def get_latest_predictions(predictions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest stored prediction for each customer, breaking ties by highest ``doc_id``."""
    return get_latest_per_key(
        get_prediction_history(predictions, *columns),
        ["customer_id"],
        _STORE_ORDER_COLUMNS,
    )


def top_risk_by_state(predictions: DataFrame, places: int = 100) -> DataFrame:
    """Build the call list: each state's most likely churners by latest prediction, ranked in ``place``.

    Each task keeps only the top ``places`` rows per state before the shuffle, so skewed states are safe.
    """
    churners_df = get_latest_predictions(predictions, "state", stored_p_leave()).where(
        is_churn() & is_probability()
    )
    risk_window = Window.partitionBy("state").orderBy(F.desc("p_leave"), "customer_id")
    ranked_df = churners_df.withColumn("place", F.row_number().over(risk_window)).where(
        F.col("place") <= places
    )
    return ranked_df.select("state", "place", "customer_id", "doc_id", "p_leave")


def charges_at_risk(predictions: DataFrame) -> DataFrame:
    """Aggregate total charges, charges of predicted churners and expected loss per state."""
    bill = F.when(all_finite(CHARGE_COLUMNS), F.expr(" + ".join(CHARGE_COLUMNS))).alias(
        "bill"
    )
    latest_df = get_latest_predictions(predictions, "state", bill, stored_p_leave())
    return (
        latest_df.where(F.col("bill").isNotNull() & is_probability())
        .groupBy("state")
        .agg(
            F.count("*").alias("customers"),
            F.sum("bill").alias("billed"),
            F.sum(F.when(is_churn(), F.col("bill")).otherwise(0.0)).alias(
                "leaver_billed"
            ),
            F.sum(F.col("bill") * F.col("p_leave")).alias("expected_loss"),
        )
    )


def get_customer_outcomes(subscribers: DataFrame) -> DataFrame:
    """Return each customer's ``outcome``: churned if any of their rows is, else retained if any is, else null."""
    identified_df = subscribers.where(F.col("customer_id").isNotNull())
    return identified_df.groupBy("customer_id").agg(
        F.max(label_index("churn")).alias("outcome")
    )


def with_outcomes(predictions: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Backfill missing or invalid ``label_index`` values from ``outcomes_df`` and update ``label_status``."""
    is_labeled = is_valid_class("label_index")
    label = F.col("label_index")
    outcome = F.col("outcome")
    status = (
        F.when(is_labeled & (label != outcome), "conflict")
        .when(F.col("label_status") == "filled", "filled")
        .when(is_labeled, "kept")
        .when(outcome.isNotNull(), "filled")
        .otherwise("unknown")
    )
    updates = {
        "label_index": F.when(is_labeled, label).otherwise(F.coalesce(outcome, label)),
        "label_status": status,
    }
    return (
        lookup_join(predictions, outcomes_df, ["customer_id"], "left")
        .withColumns(updates)
        .drop("outcome")
    )


def predicted_versus_actual(
    predictions: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Count customers by latest prediction and actual outcome, including those present in only one input."""
    outcomes_df = get_customer_outcomes(subscribers).withColumn(
        "subscribed", F.lit(True)
    )
    predicted = (
        F.when(is_churn(), "leave").when(is_retained(), "stay").otherwise("unscored")
    )
    actual = (
        F.when(is_churn("outcome"), "left")
        .when(is_retained("outcome"), "stayed")
        .when(F.col("subscribed"), "unknown")
        .otherwise("absent")
    )
    customers_df = get_latest_predictions(predictions).join(
        outcomes_df, "customer_id", "full"
    )
    grouped = customers_df.groupBy(predicted.alias("predicted"), actual.alias("actual"))
    return grouped.agg(F.count("*").alias("customers"))


def prediction_changes(
    predictions: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the stored rows whose prediction differs from the customer's previous one."""
    row_struct = F.struct(*_STORE_ORDER_COLUMNS, "prediction")
    lagged_df = with_previous_value(
        get_prediction_history(predictions),
        ["customer_id"],
        _STORE_ORDER_COLUMNS,
        row_struct,
        "previous",
        hot_rows,
    )
    return lagged_df.where(F.col("prediction") != F.col("previous.prediction")).select(
        "doc_id",
        "customer_id",
        "stored_at",
        "prediction",
        F.col("previous.doc_id").alias("previous_doc_id"),
        whole_seconds_between("previous.stored_at", "stored_at").alias("gap_seconds"),
    )


def with_baseline_prediction(
    records_df: DataFrame, predictions: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add ``baseline``: the ``doc_id`` and ``prediction`` of the customer's latest row as of ``sent_at``.

    This as-of join unions records and stored rows into one timeline per customer and forward-fills it. A
    regular join would pair each of a customer's records with every one of their stored rows.
    """
    stored_df = get_prediction_history(predictions).selectExpr(
        "customer_id",
        "stored_at AS at",
        "false AS is_record",
        "doc_id AS id",
        "struct(doc_id, prediction) AS doc",
    )
    sent_df = records_df.selectExpr(
        "customer_id",
        "sent_at AS at",
        "true AS is_record",
        "record_id AS id",
        "struct(*) AS record",
    )
    timeline_df = stored_df.unionByName(sent_df, allowMissingColumns=True)
    order_cols = ["at", "is_record", "id"]
    filled_df = with_previous_value(
        timeline_df, ["customer_id"], order_cols, F.col("doc"), "baseline", hot_rows
    )
    return filled_df.where("is_record").select("record.*", "baseline")


def get_unscored_subscribers(
    subscribers: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the subscriber rows with a non-null ``customer_id`` that has no valid prediction in the store."""
    scored_ids_df = get_prediction_history(predictions).select("customer_id").distinct()
    identified_df = subscribers.where(F.col("customer_id").isNotNull())
    return lookup_join(identified_df, scored_ids_df, ["customer_id"], "left_anti")


def attach_scores(subscribers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each subscriber row to the latest stored score with the same features and label.

    Scores are deduplicated on the join key first, so k identical rows yield k rows rather than k squared.
    Unmatched rows are dropped, and null labels match each other.
    """
    join_keys = [*FEATURE_COLUMNS, "label_index"]
    scores_df = predictions.where(is_valid_class()).select(
        *join_keys, *_STORE_ORDER_COLUMNS, "prediction", stored_p_leave()
    )
    scorable_df = subscribers.where(all_finite(FEATURE_COLUMNS)).withColumn(
        "label_index", label_index("churn")
    )
    return lookup_join(
        scorable_df,
        get_latest_per_key(scores_df, join_keys, _STORE_ORDER_COLUMNS).drop(
            "stored_at"
        ),
        join_keys,
    )
