"""Tests for streaming job restarts, failures and replays. All messages, including malformed ones, are synthetic."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from staywatch.models.registry import ModelRegistry, load_model
from staywatch.plans.statements import load_query_sql
from staywatch.plans.streams import queries
from staywatch.session import create_small_df
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.sources.warehouse import table_path
from staywatch.streaming import (
    customers,
    history,
    intake,
    monitoring,
    retraining,
    scoring,
)
from staywatch.streaming.batches import drain, running
from tests import warehouses
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.warehouses import (
    START_TIME,
    make_document,
    make_table_df,
    payload,
    make_record,
    make_subscriber,
    write_csv_file,
    write_table,
)

STAYER_PAYLOAD = payload()
LEAVER_PAYLOAD = payload(make_subscriber(customer_service_calls=5.0))


class StreamHarness:
    """Runs a streaming job repeatedly with the same topic, checkpoint and minimal live model."""

    def __init__(self, spark, folder: Path, warehouse: str):
        self.spark = spark
        self.folder = folder
        self.topic = str(folder / "topic")
        self.model = f"{warehouse}#live"

    def send(self, *records: dict) -> None:
        write_table(self.topic, "topic_records", list(records))

    def run(
        self, job, *locations: str, checkpoint: str = "checkpoint", **options
    ) -> None:
        paths = [str(self.folder / location) for location in (*locations, checkpoint)]
        job(self.spark, self.topic, *paths, **options).awaitTermination()

    def rows(self, table: str, *columns: str) -> list[tuple]:
        return sorted(
            to_tuples(
                Table(self.spark, str(self.folder / table)).read().select(*columns)
            )
        )


@pytest.fixture
def stage(spark, tmp_path, empty_warehouse) -> StreamHarness:
    return StreamHarness(spark, tmp_path, empty_warehouse)


@pytest.fixture
def crashing(monkeypatch):
    """Return a helper that runs a job once, injecting a failure just before or after a given method call."""

    def run_with_failure(run_job, target, method_name: str, after: bool = True) -> None:
        original = getattr(target, method_name)

        def crash(*args):
            if after:
                original(*args)
            raise OSError("power cut")

        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="power cut"),
        ):
            patch.setattr(target, method_name, crash)
            run_job()

    return run_with_failure


@pytest.mark.parametrize("after", [False, True])
def test_failed_write_stops_scorer_and_restart_completes_batch(stage, crashing, after):
    def run_scoring():
        stage.run(scoring.score_topic, stage.model, "store", "rejects")

    stage.send(
        make_record(1, STAYER_PAYLOAD),
        make_record(2, STAYER_PAYLOAD),
        make_record(3, b"{bad"),
    )
    crashing(run_scoring, Table, "append", after)
    stage.send(make_record(4, LEAVER_PAYLOAD))
    run_scoring()
    run_scoring()
    assert stage.rows("store", "record_id", "probability") == [
        (1, [0.75, 0.25]),
        (2, [0.75, 0.25]),
        (4, [0.25, 0.75]),
    ]
    assert stage.rows("rejects", "record_id", "payload", "reason") == [
        (3, b"{bad", "malformed")
    ]


def test_file_with_month_old_mtime_is_scored_after_restart(stage):
    stage.send(make_record(1, STAYER_PAYLOAD, 1))
    stage.run(scoring.score_topic, stage.model, "store", "rejects")
    stage.send(make_record(2, STAYER_PAYLOAD, 2))
    os.utime(Path(stage.topic, "part-1.parquet"), (time.time() - 30 * 86_400,) * 2)
    stage.send(make_record(3, STAYER_PAYLOAD, 3))
    stage.run(scoring.score_topic, stage.model, "store", "rejects")
    assert stage.rows("store", "customer_id") == [(1,), (2,), (3,)]


def test_empty_batch_writes_nothing(spark, stage, at):
    stage.send()
    stage.run(scoring.score_topic, stage.model, "store", "rejects")
    store = Table(spark, at("store"))
    assert not store.is_written() and "features" not in store.read().columns


def test_batches_from_new_checkpoint_are_not_treated_as_replays(stage):
    stage.send(make_record(1, STAYER_PAYLOAD))
    stage.run(intake.validate_topic, "valid", "rejects")
    stage.run(intake.validate_topic, "valid", "rejects", checkpoint="another")
    assert stage.rows("valid", "record_id") == [(1,), (1,)]


def test_each_record_is_written_once_as_valid_or_rejected(stage, crashing):
    def run_validation():
        stage.run(intake.validate_topic, "valid", "rejects")

    stage.send(
        make_record(1, STAYER_PAYLOAD), make_record(2, b"\xff"), make_record(3, b"{}")
    )
    crashing(run_validation, Table, "append")
    run_validation()
    output_rows = stage.rows("valid", "record_id", "payload") + stage.rows(
        "rejects", "record_id", "payload"
    )
    assert output_rows == [(1, STAYER_PAYLOAD), (2, b"\xff"), (3, b"{}")]


def test_archive_matches_topic_and_can_be_replayed(spark, stage, at):
    for batch in (
        [make_record(1, STAYER_PAYLOAD), make_record(2, None, None)],
        [make_record(3, b"\xff", minute=-9000), make_record(4, LEAVER_PAYLOAD)],
    ):
        stage.send(*batch)
        stage.run(intake.archive_topic, "archive")
    assert_same_rows(
        open_topic(spark, at("archive")).read(), open_topic(spark, stage.topic).read()
    )
    stage.topic = at("archive")
    stage.run(scoring.score_topic, stage.model, "store", "rejects", checkpoint="replay")
    assert stage.rows("store", "record_id", "prediction") == [(1, 0.0), (4, 1.0)]


def test_deduplicates_messages_across_crash_and_year_long_gap(stage, crashing):
    def run_scoring():
        stage.run(scoring.score_distinct_messages, stage.model, "store")

    stage.send(
        *(
            make_record(record_id, STAYER_PAYLOAD, customer_id=None)
            for record_id in range(300)
        )
    )
    crashing(run_scoring, Table, "append")
    run_scoring()
    stage.send(
        make_record(900, STAYER_PAYLOAD, None, minute=600_000),
        make_record(901, STAYER_PAYLOAD, 7),
        make_record(902, STAYER_PAYLOAD + b" ", None),
    )
    run_scoring()
    first, *others = stage.rows("store", "record_id")
    assert first[0] < 300 and others == [(901,), (902,)]


def test_restart_scores_only_unprocessed_files(stage, crashing):
    def run_scoring():
        stage.run(scoring.score_folder, stage.model, "store")

    write_csv_file(
        Path(stage.topic) / "a 1+1%.csv",
        [make_subscriber(), make_subscriber(), make_subscriber(area_code=None)],
    )
    crashing(run_scoring, Table, "append")
    write_csv_file(
        Path(stage.topic) / "b.csv", [make_subscriber(customer_service_calls=4.0)]
    )
    run_scoring()
    assert stage.rows("store", "file_name", "prediction") == [
        ("a 1+1%.csv", 0.0)
    ] * 2 + [("b.csv", 1.0)]


def test_replay_with_new_model_does_not_rescore_records(
    spark, stage, at, crashing, empty_warehouse
):
    def run_scoring():
        stage.run(scoring.score_topic, "registry", "store", "rejects")

    registry = ModelRegistry(spark, at("registry"))
    registry.deploy(stage.model)
    stage.send(make_record(1, STAYER_PAYLOAD))
    crashing(run_scoring, Table, "append")
    registry.deploy(f"{empty_warehouse}#candidate")
    stage.send(make_record(2, STAYER_PAYLOAD))
    run_scoring()
    assert stage.rows("store", "record_id", "model_name") == [
        (1, "live"),
        (2, "candidate"),
    ]


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (monitoring.track_rates, queries.stream_dashboard_rates),
        (monitoring.track_hours, queries.stream_hourly_monitor),
    ],
)
def test_aggregates_are_independent_of_batching_arrival_order_and_crashes(
    spark, stage, at, crashing, awkward_warehouse, job, query
):
    def run_monitor():
        stage.run(job, f"{awkward_warehouse}#live", "report")

    stage.topic = (
        table_path(awkward_warehouse, "topic_records") + "?maxFilesPerTrigger=1"
    )
    crashing(run_monitor, Table, "replace")
    assert Table(spark, at("report")).read().count() > 0
    run_monitor()
    assert_same_rows(
        Table(spark, at("report")).read(),
        run_sql(load_query_sql(query), awkward_warehouse),
    )


def test_running_monitors_pick_up_deployed_model_and_match_store(
    spark, stage, at, empty_warehouse
):
    def start_query(job, *locations):
        return running(
            job(
                spark,
                stage.topic,
                at("registry"),
                *map(at, locations),
                every="100 milliseconds",
            )
        )

    disagreement_payload = payload(make_subscriber(customer_service_calls=2.0))
    registry = ModelRegistry(spark, at("registry"))
    registry.deploy(stage.model)
    with (
        start_query(scoring.score_topic, "store", "rejects", "scorer") as scoring_query,
        start_query(monitoring.track_rates, "rates", "rates progress") as rates_query,
        start_query(monitoring.track_hours, "hours", "hours progress") as hourly_query,
    ):
        for num_records, model_name in enumerate(["live", "candidate"], 1):
            registry.deploy(f"{empty_warehouse}#{model_name}")
            write_table(
                at(model_name),
                "topic_records",
                [
                    make_record(10 * num_records + n, disagreement_payload)
                    for n in range(num_records)
                ],
            )
            os.rename(at(model_name), Path(stage.topic, model_name))
            for query in (scoring_query, rates_query, hourly_query):
                drain(query)
    assert stage.rows("store", "model_name", "prediction") == [
        ("candidate", 1.0)
    ] * 2 + [("live", 0.0)]
    assert stage.rows("rates", "total", "leavers") == [(3, 2)] * 3
    assert stage.rows("hours", "scored", "leavers", "accuracy") == [(3, 2, 1 / 3)]


def test_late_messages_do_not_overwrite_newer_scores(spark, stage, at, crashing):
    def run_score_tracking():
        stage.run(customers.track_customer_scores, stage.model, "store", "scores")

    write_table(
        at("store"),
        "prediction_docs",
        [make_document(50 + n, minute=10, customer_id=n) for n in (1, 2, 3)],
    )
    stage.send(
        make_record(1, LEAVER_PAYLOAD, 1, minute=20),
        make_record(2, LEAVER_PAYLOAD, 2, minute=9),
        make_record(3, LEAVER_PAYLOAD, 3, minute=10),
    )
    run_score_tracking()
    stage.send(
        make_record(4, STAYER_PAYLOAD, 1, minute=15), make_record(5, STAYER_PAYLOAD, 4)
    )
    crashing(run_score_tracking, Table, "append")
    run_score_tracking()
    current_scores_df = customers.CurrentScores(spark, at("scores")).read()
    assert_same_rows(
        current_scores_df.select("customer_id", "source_id"),
        [(1, 1), (2, 52), (3, 3), (4, 5)],
    )


def test_current_scores_are_compacted_as_commits_accumulate(spark, at):
    current_scores = customers.CurrentScores(spark, at("scores"), most_commits=2)
    schema = "customer_id bigint, source string, source_id bigint, scored_at timestamp"
    for source_id in (2, 3, 1, 1):
        current_scores.upsert(
            create_small_df(spark, [(1, "topic", source_id, START_TIME)], schema),
            f"batch {source_id}",
        )
    assert to_tuples(current_scores.table.read().select("source_id")) == [(3,)]


def test_alerts_are_emitted_once_and_reflect_store_updates(stage, at, crashing):
    def run_alerting():
        stage.run(customers.alert_on_new_leavers, stage.model, "store", "alerts")

    write_table(at("store"), "prediction_docs", [make_document(50)])
    stage.send(
        make_record(1, LEAVER_PAYLOAD, minute=-1),
        make_record(2, LEAVER_PAYLOAD),
        make_record(3, STAYER_PAYLOAD),
        make_record(4, LEAVER_PAYLOAD, 2),
    )
    crashing(run_alerting, Table, "append")
    write_table(at("store"), "prediction_docs", [make_document(51, 0.9, minute=10)])
    stage.send(
        make_record(5, LEAVER_PAYLOAD, minute=5),
        make_record(6, LEAVER_PAYLOAD, minute=15),
    )
    run_alerting()
    assert stage.rows("alerts", "record_id", "baseline_doc_id") == [(2, 50), (5, 50)]


def test_history_lookup_reads_only_new_store_files_and_matching_buckets(
    spark, tmp_path, at, monkeypatch
):
    def look_up_history(customer_id: int) -> list:
        customer_history = history.CustomerHistory(
            spark, at("the store"), at("history"), rows_per_bucket=10
        )
        return customer_history.of(
            spark.range(customer_id, customer_id + 1).toDF("customer_id")
        ).collect()

    def get_doc_ids(customer_id: int) -> list[int]:
        return sorted(
            row.doc_id
            for row in look_up_history(customer_id)
            if row.customer_id == customer_id
        )

    monkeypatch.setattr(history, "_MOST_RECENT_COMMITS", 2)
    table = Table(spark, at("the store"))
    table.append(
        make_table_df(
            spark,
            "prediction_docs",
            [make_document(n, customer_id=n) for n in range(100)],
        )
    )
    assert get_doc_ids(7) == [7] and len(look_up_history(7)) < 30
    # Corrupt the existing files so that any attempt to reread them fails.
    for file in (tmp_path / "the store").rglob("part-*"):
        file.write_bytes(b"no longer Parquet")
    for doc_id in (200, 201):
        table.append(
            make_table_df(
                spark, "prediction_docs", [make_document(doc_id, customer_id=7)]
            )
        )
        assert get_doc_ids(7) == [7, *range(200, doc_id + 1)]
    table.replace(
        make_table_df(spark, "prediction_docs", [make_document(300, customer_id=7)])
    )
    assert get_doc_ids(7) == [300]


def test_batch_above_broadcast_threshold_produces_same_alerts(spark):
    predictions_df = make_table_df(
        spark,
        "prediction_docs",
        [make_document(50), make_document(51, 0.9, customer_id=2)],
    )
    leavers_df = make_table_df(
        spark, "topic_records", [make_record(n, None, n) for n in (1, 2, 3)]
    ).selectExpr("*", "1D AS p_leave")
    assert to_tuples(
        customers.build_new_leaver_alerts(leavers_df, predictions_df, broadcast_ids=0)
    ) == [(1, 1, START_TIME, 1.0, 50)]


def make_labelled_records(first_id: int, seed: int) -> list[dict]:
    subscribers = warehouses.make_separable_subscribers(200, seed)
    return [
        make_record(record_id, payload(row), minute=record_id)
        for record_id, row in enumerate(subscribers, first_id)
    ]


def test_better_challenger_is_deployed_once_despite_crash(
    spark, stage, at, crashing, empty_warehouse
):
    def run_retraining():
        stage.run(
            retraining.retrain_and_promote,
            "subscribers",
            "registry",
            "training",
            least_new=150,
        )

    write_table(
        at("subscribers"), "subscribers", warehouses.make_separable_subscribers(200)
    )
    ModelRegistry(spark, at("registry")).deploy(f"{empty_warehouse}#candidate")
    initial_records = make_labelled_records(0, seed=5)
    stage.send(*initial_records[:100], make_record(999, b"{bad"))
    run_retraining()
    assert stage.rows("training/decisions", "attempt") == []
    stage.send(*initial_records[100:])
    crashing(run_retraining, ModelRegistry, "deploy", after=False)
    stage.send(*make_labelled_records(200, seed=6))
    run_retraining()
    decisions = stage.rows(
        "training/decisions", "attempt", "labelled_messages", "live_model", "promoted"
    )
    assert decisions == [(1, 200, "candidate", True), (2, 400, "retrained-1", False)]
    assert load_model(spark, at("registry")).name == "retrained-1"


def test_retraining_waits_for_growth_threshold_without_rereading_data(
    spark, stage, at, empty_warehouse
):
    def run_retraining():
        stage.run(
            retraining.retrain_and_promote,
            "subscribers",
            "registry",
            "training",
            least_new=1,
            least_growth=0.5,
        )
        return stage.rows("training/decisions", "labelled_messages")

    write_table(
        at("subscribers"), "subscribers", warehouses.make_separable_subscribers(50)
    )
    ModelRegistry(spark, at("registry")).deploy(f"{empty_warehouse}#live")
    records = make_labelled_records(0, seed=5)
    stage.send(*records[:100])
    assert run_retraining() == [(100,)]
    # Corrupt the example and subscriber files so that any attempt to read them fails.
    example_backups = {
        file: file.read_bytes()
        for file in Path(at("training/examples")).rglob("part-*")
    }
    for file in [*example_backups, *Path(at("subscribers")).iterdir()]:
        file.write_bytes(b"no longer Parquet")
    stage.send(*records[100:149])
    assert run_retraining() == [(100,)]
    for file, content in example_backups.items():
        file.write_bytes(content)
    stage.send(records[149])
    assert run_retraining() == [(100,), (150,)]


def test_running_scorer_switches_to_promoted_model(spark, tmp_path):
    def flip_label(row: dict) -> dict:
        return row | {"churn": str(row["churn"] == "False")}

    subscribers = [
        flip_label(row) for row in warehouses.make_separable_subscribers(400)
    ]
    records = [
        make_record(record_id, payload(row), minute=record_id)
        for record_id, row in enumerate(subscribers[200:])
    ]
    warehouse = warehouses.write(
        tmp_path, subscribers=subscribers[:200], topic_records=records
    )
    first, second = (
        queries.stream_retrain_and_promote(spark, warehouse)
        .orderBy("attempt")
        .collect()
    )
    assert first.promoted and first.challenger_accuracy > 0.9 > first.live_accuracy
    assert (first.messages_scored, second.live_model, second.messages_scored) == (
        100,
        first.challenger,
        0,
    )
