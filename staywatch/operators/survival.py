"""Survival analysis of subscriber retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.outcomes import is_churn, is_retained
from staywatch.operators.ordering import with_preceding_sum


def retention_curve(
    df: DataFrame,
    group_col: str = "international_plan",
    tenure_col: str = "account_length",
) -> DataFrame:
    """Compute the Kaplan-Meier retention estimate for each group at each observed non-negative tenure.

    Retained subscribers are right-censored: they count as ``at_risk`` only up to their current tenure. ``retention``
    is the cumulative product, over tenure, of the fraction of at-risk subscribers who did not churn.
    """
    count_aggs = F.count_if(is_churn("label_index")).alias("left_rows"), F.count_if(
        is_retained("label_index")
    ).alias("stayed_rows")
    counts_df = (
        df.where(F.col(tenure_col) >= 0).groupBy(group_col, tenure_col).agg(*count_aggs)
    )
    churned = F.col("left_rows")
    total = F.col("left_rows") + F.col("stayed_rows")
    at_risk_df = with_preceding_sum(
        counts_df, [group_col], [F.desc(tenure_col)], total, "older"
    ).withColumn("at_risk", F.col("older") + total)
    # Decimal sums are order-independent, so rounding errors can't make the curve rise at partition boundaries.
    log_survival = F.when(
        churned < F.col("at_risk"), F.log1p(-churned / F.col("at_risk"))
    ).cast("decimal(26, 22)")
    curve_df = with_preceding_sum(
        at_risk_df, [group_col], [tenure_col], log_survival, "earlier"
    )
    retention = F.coalesce(F.exp(F.col("earlier") + log_survival), F.lit(0.0))
    return curve_df.select(
        group_col,
        tenure_col,
        "at_risk",
        "left_rows",
        "stayed_rows",
        retention.alias("retention"),
    )
