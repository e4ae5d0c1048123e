"""Evaluate stored predictions against their ground-truth labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.numbers import integer_divide
from staywatch.functions.outcomes import (
    is_valid_class,
    is_probability,
    churn_flag,
    is_churn,
    is_retained,
    stored_p_leave,
)
from staywatch.operators.ordering import with_preceding_sum
from staywatch.sources.workspace import checkpoint_df

# The gains table pre-aggregates scores into this many equal-width bins.
_NUM_SCORE_BINS = 4096


def get_labeled_scores(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return ``p_leave`` and ``left`` (1 if churned, else 0) for rows with a valid probability and label."""
    labeled_df = predictions.where(is_valid_class("label_index"))
    scores_df = labeled_df.select(
        stored_p_leave(), churn_flag("label_index").alias("left"), *columns
    )
    return scores_df.where(is_probability())


def confusion(predictions: DataFrame, *groups: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall of labeled predictions, optionally by group."""
    labeled_df = predictions.where(is_valid_class() & is_valid_class("label_index"))
    counts_df = labeled_df.groupBy(*groups).agg(
        F.count("*").alias("judged"),
        F.count_if(is_churn() & is_churn("label_index")).alias("true_pos"),
        F.count_if(is_churn() & is_retained("label_index")).alias("false_pos"),
        F.count_if(is_retained() & is_churn("label_index")).alias("false_neg"),
        F.count_if(is_retained() & is_retained("label_index")).alias("true_neg"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(true_pos + true_neg, judged) AS accuracy",
        "try_divide(true_pos, true_pos + false_pos) AS leave_precision",
        "try_divide(true_pos, true_pos + false_neg) AS leave_recall",
    )


def auc_by_state(predictions: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve per state and ``overall``.

    AUC is the fraction of churned-retained pairs in which the churned row scores higher, with ties counting
    half. Pairs are never materialized: each score uses a running total of the retained rows below it.
    """
    scores_df = get_labeled_scores(predictions, "state").withColumn(
        "overall", F.explode(F.lit([False, True]))
    )
    group_cols = ["overall", "state"]
    score_counts_df = (
        scores_df.withColumn("state", F.when(~F.col("overall"), F.col("state")))
        .groupBy(*group_cols, "p_leave")
        .agg(
            F.sum("left").alias("left_rows"),
            F.sum(1 - F.col("left")).alias("stayed_rows"),
        )
    )
    ranked_df = with_preceding_sum(
        score_counts_df, group_cols, ["p_leave"], F.col("stayed_rows"), "stayed_below"
    )
    concordant_df = ranked_df.selectExpr(
        *group_cols,
        "left_rows",
        "stayed_rows",
        "left_rows * (stayed_below + stayed_rows / 2) AS wins"
    )
    # Ensure the overall row exists even when the store is empty.
    placeholder_df = predictions.sparkSession.range(1).selectExpr(
        "true", "string(null)", "0L", "0L", "0D"
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("left_rows", "stayed_rows", "wins")
    )
    totals_df = concordant_df.union(placeholder_df).groupBy(*group_cols).agg(*sum_exprs)
    return totals_df.withColumn(
        "auc", F.expr("try_divide(wins, double(left_rows) * stayed_rows)")
    ).drop("wins")


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and accuracy when flagging scores above each whole percentage from 0 to 100.

    Each row is counted once, at the highest threshold it exceeds, so the windows process at most 102 rows.
    """
    nearest_pct = F.rint(F.col("p_leave") * 100).cast("int")
    max_exceeded_pct = F.when(
        F.col("p_leave") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    binned_df = get_labeled_scores(predictions).select(
        max_exceeded_pct.alias("threshold_pct"), F.lit(1).alias("total"), "left"
    )
    thresholds_df = predictions.sparkSession.range(0, 101, numPartitions=1).selectExpr(
        "int(id)", "0", "0"
    )
    counts = binned_df.union(thresholds_df).groupBy("threshold_pct")
    counts = counts.agg(F.sum("total").alias("total"), F.sum("left").alias("left"))
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = counts.select(
        "threshold_pct",
        F.sum("total").over(cumulative_window).alias("flagged"),
        F.sum("left").over(cumulative_window).alias("caught"),
        F.sum("total").over(full_window).alias("judged"),
        F.sum("left").over(full_window).alias("all_left"),
    )
    return cumulative_df.where("threshold_pct >= 0").selectExpr(
        "threshold_pct",
        "flagged",
        "caught",
        "try_divide(caught, flagged) AS leave_precision",
        "try_divide(caught, all_left) AS leave_recall",
        "try_divide(judged - (flagged - caught) - (all_left - caught), judged) AS accuracy",
    )


def calibration(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Compute the mean score, observed churn rate and Brier score per equal-width score band."""
    band = F.least(F.floor(F.col("p_leave") * bands), F.lit(bands - 1)).cast("int")
    error = F.col("p_leave") - F.col("left")
    return (
        get_labeled_scores(predictions)
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("total"),
            F.avg("p_leave").alias("mean_p_leave"),
            F.avg("left").alias("observed_rate"),
            F.avg(error * error).alias("brier"),
        )
    )


def lift_by_decile(predictions: DataFrame) -> DataFrame:
    """Build the gains table: actual churners per exact decile, highest risk first, ties broken by ``doc_id``."""
    partial_sums_df = _decile_partial_sums(get_labeled_scores(predictions, "doc_id"))
    deciles_df = partial_sums_df.groupBy("decile").agg(
        F.sum("total").alias("total"),
        F.sum("left").alias("left_rows"),
        F.min("p_leave").alias("min_p_leave"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churned = F.sum("left_rows").over(full_window)
    return deciles_df.select(
        "*",
        F.try_divide(
            F.col("left_rows") / F.col("total"),
            total_churned / F.sum("total").over(full_window),
        ).alias("lift"),
        F.try_divide(F.sum("left_rows").over(cumulative_window), total_churned).alias(
            "gain"
        ),
    )


def _decile_partial_sums(scores_df: DataFrame) -> DataFrame:
    """Compute partial aggregates that each belong to a single ``decile``, without a global sort.

    Almost every score bin falls entirely within one decile and stays aggregated. Only the rows in bins that
    span a decile boundary (at most nine bins) are ranked individually.
    """

    def to_decile(position: Column) -> Column:
        return (
            (integer_divide(position * 10, F.col("judged")) + 1)
            .cast("int")
            .alias("decile")
        )

    scores_df = scores_df.withColumn(
        "cell", F.floor(F.col("p_leave") * _NUM_SCORE_BINS)
    )
    bins_df = scores_df.groupBy("cell").agg(
        F.count("*").alias("total"),
        F.sum("left").alias("left"),
        F.min("p_leave").alias("p_leave"),
    )
    cumulative_window = Window.orderBy(F.desc("cell"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "start": F.sum("total").over(cumulative_window) - F.col("total"),
        "judged": F.sum("total").over(full_window),
    }
    bins_df = checkpoint_df(bins_df.withColumns(position_cols))
    start = F.col("start")
    in_single_decile = to_decile(start) == to_decile(start + F.col("total") - 1)
    boundary_df = scores_df.join(
        F.broadcast(bins_df.where(~in_single_decile).select("cell", *position_cols)),
        "cell",
    )
    ranked_df = with_preceding_sum(
        boundary_df, ["cell"], [F.desc("p_leave"), "doc_id"], F.lit(1), "rank"
    )
    row_deciles_df = ranked_df.select(
        to_decile(start + F.col("rank")), F.lit(1).alias("total"), "left", "p_leave"
    )
    return (
        bins_df.where(in_single_decile)
        .select(to_decile(start), "total", "left", "p_leave")
        .unionByName(row_deciles_df)
    )
