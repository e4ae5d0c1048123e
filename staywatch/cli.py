"""Command-line interface. Each subcommand maps to a job function, whose parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staywatch import __doc__ as summary
from staywatch.jobs import ingest, preparation, reporting, scoring, store, training
from staywatch.plans.catalog import named_queries, run_query
from staywatch.session import SMALL_FILE_PACKING_CONF, build_session
from staywatch.sources.tables import publish
from staywatch.streaming import customers, intake, monitoring, retraining
from staywatch.streaming import scoring as stream_scoring

COMMANDS: dict[str, Callable] = {
    "load-csv": ingest.load_csv,
    "check-headers": ingest.check_csv_headers,
    "audit-csv": ingest.audit_csv,
    "learn-codes": preparation.learn_codes,
    "apply-codes": preparation.apply_codes,
    "scale": preparation.scale_subscribers,
    "model-input": preparation.write_model_input,
    "train": training.train,
    "select-best": training.select_best,
    "tune": training.tune,
    "export-forest": training.export_forest,
    "deploy": training.deploy,
    "score-files": scoring.score_files,
    "score-subscribers": scoring.score_subscribers,
    "learn-fills": scoring.learn_fills,
    "score-incomplete": scoring.score_incomplete,
    "explain": scoring.explain_subscribers,
    "publish": scoring.publish_files,
    "load-store": store.load_documents,
    "catch-up": store.catch_up,
    "rescore": store.rescore,
    "backfill-outcomes": store.backfill_outcomes,
    "consolidate": store.consolidate,
    "compact": store.compact,
    "refresh-dashboard": reporting.refresh_dashboard,
    "export-maps": reporting.export_maps,
    "export-charts": reporting.export_charts,
    "report": reporting.report,
    "query": run_query,
    "archive-topic": intake.archive_topic,
    "archive-summary": intake.archive_summary,
    "validate-topic": intake.validate_topic,
    "score-topic": stream_scoring.score_topic,
    "score-distinct": stream_scoring.score_distinct_messages,
    "score-folder": stream_scoring.score_folder,
    "track-rates": monitoring.track_rates,
    "track-hours": monitoring.track_hours,
    "track-customers": customers.track_customer_scores,
    "alert": customers.alert_on_new_leavers,
    "retrain": retraining.retrain_and_promote,
}

_NAME_CHOICES = {"report": reporting.REPORTS, "query": named_queries()}

_ARGUMENT_HELP = {
    "alerts": "table of alerts",
    "archive": "folder of the topic's archive",
    "checkpoint": "folder in which the stream keeps its progress",
    "codes": "table of category codes",
    "every": "keep running, with a batch at this interval, such as '30 seconds'",
    "fills": "table of the values that fill gaps",
    "folder": "folder for the examples, challengers and decisions",
    "forest_only": "fit only the forest",
    "from_attributes": "score the raw attributes under the model's scale, not the sender's features",
    "least_gain": "accuracy by which a challenger must beat the deployed model",
    "least_growth": "share by which the labelled messages must grow between attempts",
    "least_new": "labelled messages to wait for between attempts",
    "model": "model folder; to load one, also FOLDER#NAME of forest tables or a registry",
    "output": "where to write",
    "own_scale": "scale the files by their own spread, not by the model's scale",
    "quarantine": "table of dropped lines",
    "registry": "folder that names the deployed model",
    "rejects": "table of rejected records",
    "report": "report table",
    "scale": "table of standard deviations",
    "scores": "table of current scores",
    "since": "use only the rows stored on or after this UTC day, such as 2025-03-01",
    "source": "what to read",
    "state_partitions": "partitions of the state, fixed at the first start; by default as many as for a shuffle",
    "store": "prediction store: a folder or mongodb://HOST/DATABASE.COLLECTION",
    "subscribers": "subscriber table",
    "test": "table of test rows",
    "topic": "topic: a folder or kafka://HOST:PORT/NAME",
    "train": "table of train rows",
    "valid": "table of valid records",
    "warehouse": "folder of the warehouse's tables",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="staywatch", description=summary)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save", metavar="TABLE", help="also write the whole result to this table"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name == "name":
                subparser.add_argument(
                    "name",
                    choices=_NAME_CHOICES[name],
                    metavar="NAME",
                    help="one of: %(choices)s",
                )
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    help=_ARGUMENT_HELP[parameter.name],
                    **_argument_options(parameter),
                )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    if parameter.default is False:
        return {"action": "store_true"}
    return {
        "default": parameter.default,
        "type": str if parameter.default is None else type(parameter.default),
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job to completion and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staywatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"staywatch {command}", SMALL_FILE_PACKING_CONF
    )
    result = COMMANDS[command](spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        (publish(result, save_path) if save_path else result).show(
            num_rows, truncate=100
        )
