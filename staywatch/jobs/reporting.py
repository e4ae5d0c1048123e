"""Jobs that report on the prediction store and export data for the web dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staywatch.models import calibration, segments
from staywatch.operators import customers, dashboard, evaluation, reports, sketches
from staywatch.sources.json_objects import read_objects, write_objects
from staywatch.sources.predictions import read_predictions
from staywatch.sources.tables import publish

# Reports whose only input is the prediction store.
REPORTS = {
    "headline_figures": reports.headline_figures,
    "leaver_profiles": reports.leaver_profiles,
    "stayer_profiles": reports.stayer_profiles,
    "leaver_scores": reports.leaver_scores,
    "stayer_scores": reports.stayer_scores,
    "leave_probabilities": reports.leave_probabilities,
    "preview_predictions": reports.most_recent,
    "distinct_states": reports.distinct_states,
    "leavers_by_state": reports.leavers_by_state,
    "stayers_by_state": reports.stayers_by_state,
    "state_overview": reports.state_overview,
    "rate_by_state": reports.rate_by_state,
    "rate_by_intl_plan": reports.rate_by_intl_plan,
    "rate_by_service_calls": reports.rate_by_service_calls,
    "rate_by_account_length": reports.rate_by_account_length,
    "auto_buckets": reports.rate_by_feature_ranges,
    "leave_rate_subtotals": reports.rate_subtotals,
    "daily_leave_trend": reports.daily_trend,
    "top_risk_by_state": customers.top_risk_by_state,
    "charges_at_risk": customers.charges_at_risk,
    "prediction_changes": customers.prediction_changes,
    "leaver_segments": segments.leaver_segments,
    "approx_customers_by_state": sketches.customers_by_state,
    "approx_risk_quantiles": sketches.risk_quantiles,
    "stored_accuracy": evaluation.confusion,
    "stored_score_auc": evaluation.auc_by_state,
    "threshold_sweep": evaluation.threshold_sweep,
    "lift_by_decile": evaluation.lift_by_decile,
    "probability_calibration": evaluation.calibration,
    "recalibrate_scores": calibration.recalibration,
}


def report(
    spark: SparkSession, name: str, store: str, since: str | None = None
) -> DataFrame:
    """Run the named report against a prediction store."""
    return REPORTS[name](
        read_predictions(spark, store, date.fromisoformat(since) if since else None)
    )


def refresh_dashboard(spark: SparkSession, store: str, report: str) -> DataFrame:
    """Compute the four charts from one snapshot of the store and overwrite the report table with them."""
    return publish(dashboard.build_charts(read_predictions(spark, store)), report)


def export_maps(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export the grouped reports as JSON objects, ``<report>.json``, to the new directory ``output``.

    Returns the entries read back from the exported files.
    """
    write_objects(
        dashboard.build_report_entries(read_predictions(spark, store)),
        dashboard.REPORT_MAPS,
        output,
    )
    return read_objects(spark, output)


def export_charts(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export churn rates by state, service calls and account length as JSON objects to the new directory ``output``.

    All three use the same snapshot of the store. Returns the entries read back from the exported files.
    """
    write_objects(
        dashboard.build_chart_entries(read_predictions(spark, store)),
        dashboard.CHART_MAPS,
        output,
    )
    return read_objects(spark, output)
