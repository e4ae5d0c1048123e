"""Reports on the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from staywatch.jobs import reporting
from staywatch.models import segments
from staywatch.operators import customers, reports, sketches
from staywatch.plans.inputs import read_predictions
from staywatch.sources.warehouse import table_path
from staywatch.sources.workspace import Workspace


def refresh_dashboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refresh the dashboard and return the published data for its four bar charts."""
    store_path = table_path(warehouse, "prediction_docs")
    return reporting.refresh_dashboard(
        spark, store_path, Workspace(spark) / "dashboard"
    )


def report_maps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the JSON objects that the web pages load and return their entries."""
    return reporting.export_maps(
        spark, table_path(warehouse, "prediction_docs"), Workspace(spark) / "maps"
    )


def chart_maps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the JSON objects for the state, service call and account length charts and return their entries."""
    return reporting.export_charts(
        spark, table_path(warehouse, "prediction_docs"), Workspace(spark) / "maps"
    )


def headline_figures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the total client count, the count per predicted class, and the retention and churn rates."""
    return reports.headline_figures(read_predictions(spark, warehouse))


def total_clients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the stored predictions."""
    return headline_figures(spark, warehouse).select("total_clients")


def class_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the predicted non-churners and churners."""
    return headline_figures(spark, warehouse).select("prediction_0", "prediction_1")


def staying_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the predicted non-churners."""
    return headline_figures(spark, warehouse).selectExpr("prediction_0 AS staying")


def leave_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the predicted churn rate as a percentage of stored predictions."""
    return headline_figures(spark, warehouse).selectExpr("unsubscribing_rate AS rate")


def stay_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the predicted retention rate as a percentage of stored predictions."""
    return headline_figures(spark, warehouse).selectExpr("subscribing_rate AS rate")


def rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the predicted retention and churn rates as percentages."""
    return headline_figures(spark, warehouse).select(
        "subscribing_rate", "unsubscribing_rate"
    )


def leaver_profiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the region, account length and plans of each predicted churner."""
    return reports.leaver_profiles(read_predictions(spark, warehouse))


def stayer_profiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the region, account length and plans of each predicted non-churner."""
    return reports.stayer_profiles(read_predictions(spark, warehouse))


def leaver_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the class and both class probabilities for each predicted churner."""
    return reports.leaver_scores(read_predictions(spark, warehouse))


def stayer_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the class and both class probabilities for each predicted non-churner."""
    return reports.stayer_scores(read_predictions(spark, warehouse))


def leave_probabilities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the churn probability of each stored prediction."""
    return reports.leave_probabilities(read_predictions(spark, warehouse))


def preview_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 20 most recently stored predictions."""
    return reports.most_recent(read_predictions(spark, warehouse))


def distinct_states(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the distinct states in the prediction store."""
    return reports.distinct_states(read_predictions(spark, warehouse))


def leavers_by_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the predicted churners in each state."""
    return reports.leavers_by_state(read_predictions(spark, warehouse))


def stayers_by_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the predicted non-churners in each state."""
    return reports.stayers_by_state(read_predictions(spark, warehouse))


def rate_by_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the predicted churn rate by state."""
    return reports.rate_by_state(read_predictions(spark, warehouse))


def rate_by_intl_plan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the predicted churn rate with and without an international plan."""
    return reports.rate_by_intl_plan(read_predictions(spark, warehouse))


def rate_by_service_calls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the predicted churn rate by number of customer service calls."""
    return reports.rate_by_service_calls(read_predictions(spark, warehouse))


def rate_by_account_length(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the predicted churn rate in up to ten similarly sized account-length buckets."""
    return reports.rate_by_account_length(read_predictions(spark, warehouse))


def auto_buckets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the predicted churn rate in up to ten similarly sized buckets per feature."""
    return reports.rate_by_feature_ranges(read_predictions(spark, warehouse))


def leave_rate_subtotals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the predicted churn rate by state and both plans, with all subtotals."""
    return reports.rate_subtotals(read_predictions(spark, warehouse))


def daily_leave_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the daily and seven-day rolling predicted churn rates for each state."""
    return reports.daily_trend(read_predictions(spark, warehouse))


def top_risk_by_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 100 customers most likely to churn in each state."""
    return customers.top_risk_by_state(read_predictions(spark, warehouse))


def charges_at_risk(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the billed charges at risk from churn in each state."""
    return customers.charges_at_risk(read_predictions(spark, warehouse))


def prediction_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each change in a customer's predicted class."""
    return customers.prediction_changes(read_predictions(spark, warehouse))


def leaver_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group the predicted churners into five usage segments."""
    return segments.leaver_segments(read_predictions(spark, warehouse))


def approx_customers_by_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return approximate distinct counts of customers scored and ever predicted to churn, by state and overall."""
    return sketches.customers_by_state(read_predictions(spark, warehouse))


def approx_risk_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of churn probability by state."""
    return sketches.risk_quantiles(read_predictions(spark, warehouse))
