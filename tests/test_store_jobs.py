"""Tests that the jobs that modify or export from the prediction store are safe to rerun."""

import json

import pytest

from staywatch.jobs import reporting, store
from staywatch.plans import inputs
from staywatch.plans.streams.queries import consolidate_prediction_store
from staywatch.sources.predictions import open_store_table
from staywatch.sources.tables import Table
from staywatch.sources.warehouse import table_path
from staywatch.streaming.scoring import score_topic
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.sessions import configured
from tests.warehouses import (
    make_document,
    payload,
    make_record,
    make_subscriber,
    write_table,
)


@pytest.fixture
def loaded(spark, at) -> Table:
    """Return a store holding a non-churner with two service calls, a churner with an unparseable number and a null prediction."""
    documents = [
        make_document(1, customer_id=1, customer_service_calls="2"),
        make_document(2, 0.9, customer_id=2, area_code="n/a"),
        make_document(3, customer_id=3, prediction=None),
    ]
    write_table(at("documents"), "prediction_docs", documents)
    store.load_documents(spark, at("documents"), at("store"))
    return Table(spark, at("store"))


def test_reload_appends_only_new_documents(spark, at, loaded):
    assert store.load_documents(spark, at("documents"), loaded.location).count() == 3
    write_table(at("documents"), "prediction_docs", [make_document(0, minute=5000)])
    result_df = store.load_documents(spark, at("documents"), loaded.location)
    assert_same_rows(
        result_df.select("doc_id", "unreadable"), [(0, 0), (1, 0), (2, 1), (3, 0)]
    )


@pytest.fixture
def appended_plans(loaded, monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each DataFrame appended to any table after the initial load."""
    plans, original_append = [], Table.append

    def capture_plan_and_append(table, df, commit=None):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_append(table, df, commit)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    return plans


def test_reload_does_not_scan_full_documents(spark, at, loaded, appended_plans):
    store.load_documents(spark, at("documents"), loaded.location)
    (plan,) = appended_plans
    assert "Scan parquet" not in plan


def test_documents_with_higher_ids_are_appended_without_join(
    spark, at, loaded, appended_plans
):
    write_table(
        at("documents"), "prediction_docs", [make_document(7), make_document(9)]
    )
    result_df = store.load_documents(spark, at("documents"), loaded.location)
    (plan,) = appended_plans
    assert "GreaterThanOrEqual(doc_id,7)" in plan and "Join" not in plan
    assert_same_rows(result_df.select("doc_id"), zip([1, 2, 3, 7, 9]))


@pytest.mark.parametrize(("source", "is_bounded"), [("few", True), ("many", False)])
def test_only_small_loads_push_id_bounds_down_to_store_scan(
    spark, at, capsys, source, is_bounded
):
    write_table(
        at("many"),
        "prediction_docs",
        [make_document(doc_id) for doc_id in range(8)],
        files=8,
    )
    write_table(at("few"), "prediction_docs", [make_document(7)])
    store.load_documents(spark, at("many"), at("store"))
    store._ids_to_load(
        spark.read.parquet(at(source)), open_store_table(spark, at("store"))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert ("LessThanOrEqual(doc_id,7)" in plan) == is_bounded
    assert (
        plan.count("ReadSchema:")
        == plan.count("ReadSchema: struct<doc_id:bigint>")
        == 2
    )


def test_load_keeps_null_and_duplicate_ids_and_fills_id_gaps(spark, at):
    def load(*doc_ids):
        write_table(
            at("documents"),
            "prediction_docs",
            [make_document(doc_id) for doc_id in doc_ids],
        )
        return store.load_documents(spark, at("documents"), at("store")).select(
            "doc_id"
        )

    min_long = -(2**63)
    assert load().isEmpty() and load().isEmpty()
    assert_same_rows(load(2, 2, 4), zip([2, 2, 4]))
    assert_same_rows(load(1, 3, 3, 5), zip([1, 2, 2, 3, 3, 4, 5]))
    assert_same_rows(load(None), zip([1, 2, 2, 3, 3, 4, 5, None]))
    # A document with a null ID can't be matched against the store, so every load appends it again.
    assert_same_rows(load(min_long), zip([min_long, 1, 2, 2, 3, 3, 4, 5, None, None]))
    assert_same_rows(load(6), zip([min_long, 1, 2, 2, 3, 3, 4, 5, 6, None, None, None]))


def test_catch_up_preserves_existing_rows_and_is_idempotent(
    spark, at, loaded, empty_warehouse
):
    subscribers = [
        make_subscriber(customer_id=customer_id) for customer_id in (1, 3, 4, 4, None)
    ]
    write_table(
        at("subscribers"),
        "subscribers",
        [*subscribers, make_subscriber(customer_id=4, state=None)],
    )
    original_rows = to_tuples(loaded.read())
    args = (spark, at("subscribers"), f"{empty_warehouse}#live", loaded.location)
    assert_same_rows(store.catch_up(*args).select("customer_id"), zip([3, 4, 4]))
    assert store.catch_up(*args).count() == 0
    assert_same_rows(loaded.read().where("doc_id BETWEEN 1 AND 3"), original_rows)
    assert (
        loaded.read().select("doc_id").distinct().count() == loaded.read().count() == 6
    )


def test_doc_ids_are_unique_across_loads_catch_ups_and_streams(
    spark, at, loaded, empty_warehouse
):
    model_uri = f"{empty_warehouse}#live"
    for i in (4, 5):
        write_table(
            at("subscribers"), "subscribers", [make_subscriber(customer_id=10 + i)]
        )
        appended_row = store.catch_up(
            spark, at("subscribers"), model_uri, loaded.location
        ).first()
        write_table(
            at("topic"),
            "topic_records",
            [make_record(n, payload(), 20) for n in (i, 4 - i)],
        )
        score_topic(
            spark,
            at("topic"),
            model_uri,
            loaded.location,
            at("rejects"),
            at("checkpoint"),
        ).awaitTermination()
        write_table(
            at("documents"), "prediction_docs", [make_document(i, customer_id=i)]
        )
        result_df = store.load_documents(spark, at("documents"), loaded.location)
    assert_same_rows(
        result_df.select("customer_id"), zip([1, 2, 3, 4, 5, 14, 15, 20, 20, 20, 20])
    )
    assert result_df.select("doc_id").distinct().count() == 11
    write_table(
        at("documents"), "prediction_docs", [make_document(appended_row.doc_id)]
    )
    with pytest.raises(ValueError, match="which the scorers"):
        store.load_documents(spark, at("documents"), loaded.location)


def test_reload_after_compaction_adds_no_rows(spark, at):
    for doc_id in (1, 3):
        write_table(
            at("documents"),
            "prediction_docs",
            [make_document(doc_id), make_document(doc_id + 1, minute=3000)],
        )
        store.load_documents(spark, at("documents"), at("store"))
        store.compact(spark, at("store"), at("store"))
    assert to_tuples(
        store.load_documents(spark, at("documents"), at("store")).select(
            "doc_id", "copies"
        )
    ) == [(1, 4)]


def test_merging_small_files_preserves_rows_and_batch_commits(
    spark, tmp_path, at, loaded, empty_warehouse
):
    def run_scoring_stream():
        topic, model_uri = (
            at("topic") + "?maxFilesPerTrigger=1",
            f"{empty_warehouse}#live",
        )
        score_topic(
            spark, topic, model_uri, loaded.location, at("rejects"), at("checkpoint")
        ).awaitTermination()

    write_table(
        at("topic"),
        "topic_records",
        [make_record(record_id, payload()) for record_id in range(3)],
        files=3,
    )
    run_scoring_stream()
    before_df = loaded.read()
    merged_df = store.consolidate(spark, loaded.location)
    # One file per month partition: one for the loaded documents and one for the three micro-batches.
    assert (len(before_df.inputFiles()), len(merged_df.inputFiles())) == (4, 2)
    assert (
        store.consolidate(spark, loaded.location).inputFiles() == merged_df.inputFiles()
    )
    # Delete the last micro-batch's checkpoint commit file to force a replay.
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / commit_file).unlink()
    run_scoring_stream()
    assert_same_rows(loaded.read(), before_df)


def test_consolidated_store_combines_historical_and_streamed_predictions(
    spark, awkward_warehouse, empty_warehouse
):
    expected_sql = """
        SELECT 'history', doc_id, customer_id, prediction, p_leave FROM ({{stored}})
        UNION ALL SELECT 'topic', record_id, customer_id, prediction, p_leave FROM ({{scored_messages}})"""
    result_df = consolidate_prediction_store(spark, awkward_warehouse)
    assert_same_rows(result_df.drop("doc_id"), run_sql(expected_sql, awkward_warehouse))
    assert result_df.select("doc_id").dropna().distinct().count() == result_df.count()
    assert result_df.where("source = 'history' AND doc_id != source_id").isEmpty()
    assert consolidate_prediction_store(spark, empty_warehouse).isEmpty()


def test_interrupted_rescore_resumes_from_first_unfinished_month(
    spark, at, empty_warehouse, monkeypatch
):
    def fail_after_first_month(*args, **kwargs):
        monkeypatch.undo()
        Table.replace(*args, **kwargs)
        raise OSError("power cut")

    write_table(
        at("documents"),
        "prediction_docs",
        [make_document(n, minute=n * 45_000) for n in range(3)],
    )
    store.load_documents(spark, at("documents"), at("store"))
    table, model_uri = (
        open_store_table(spark, at("store")),
        f"{empty_warehouse}#candidate",
    )
    monkeypatch.setattr(Table, "replace", fail_after_first_month)
    with pytest.raises(OSError, match="power cut"):
        store.rescore(spark, model_uri, at("store"))
    assert_same_rows(
        table.read().select("doc_id", "model_name"),
        [(0, "candidate"), (1, None), (2, None)],
    )
    partitions_before = table.partitions()
    assert_same_rows(
        store.rescore(spark, model_uri, at("store")).select("model_name"),
        [("candidate",)] * 3,
    )
    assert [
        dirs == partitions_before[month] for month, dirs in table.partitions().items()
    ] == [True, False, False]


def test_outcome_backfill_fills_only_missing_labels_and_is_idempotent(spark, at):
    labels = [
        ("1.0", 1),
        ("0.0", 1),
        (None, 1),
        ("2.0", 2),
        ("2.0", 3),
        ("left", None),
        ("0.0", 3),
    ]
    documents = [
        make_document(n, label_index=label, customer_id=customer_id)
        for n, (label, customer_id) in enumerate(labels)
    ]
    outcomes = [
        (1, "False"),
        (1, "True"),
        (2, "False"),
        (2, "TRUE"),
        (3, None),
        (None, "True"),
    ]
    write_table(at("documents"), "prediction_docs", documents)
    write_table(
        at("subscribers"),
        "subscribers",
        [make_subscriber(customer_id=n, churn=churn) for n, churn in outcomes],
    )
    before_df = store.load_documents(spark, at("documents"), at("store"))
    after_df = store.backfill_outcomes(spark, at("subscribers"), at("store"))
    assert to_tuples(
        after_df.orderBy("doc_id").select("label_index", "label_status")
    ) == [
        (1, "kept"),
        (0, "conflict"),
        (1, "filled"),
        (0, "filled"),
        (2, "unknown"),
        (None, "unknown"),
        (0, "kept"),
    ]
    assert_same_rows(
        *(df.drop("label_index", "label_status") for df in (before_df, after_df))
    )
    assert (
        store.backfill_outcomes(spark, at("subscribers"), at("store")).inputFiles()
        == after_df.inputFiles()
    )


def test_rescore_is_idempotent(spark, loaded, empty_warehouse):
    rescored_df = store.rescore(spark, f"{empty_warehouse}#candidate", loaded.location)
    assert_same_rows(
        rescored_df.select("doc_id", "replaced_prediction", "prediction", "model_name"),
        [(1, 0.0, 1.0, "candidate"), (2, None, 1.0, None), (3, None, 0.0, "candidate")],
    )
    assert_same_rows(
        store.rescore(spark, f"{empty_warehouse}#candidate", loaded.location),
        rescored_df,
    )


def test_compaction_preserves_all_columns_and_is_idempotent(
    spark, at, awkward_warehouse
):
    source_path = table_path(awkward_warehouse, "prediction_docs")
    compacted_df = store.compact(spark, source_path, at("once"))
    expected_df = spark.read.parquet(source_path).join(
        compacted_df.select("doc_id"), "doc_id", "left_semi"
    )
    assert_same_rows(compacted_df.drop("copies", "last_stored_at"), expected_df)
    assert_same_rows(
        store.compact(spark, at("once"), at("twice")).select("doc_id"),
        compacted_df.select("doc_id"),
    )


def test_store_accepts_appends_after_in_place_compaction(spark, at):
    write_table(
        at("first"),
        "prediction_docs",
        [make_document(1), make_document(2, minute=3000)],
    )
    write_table(at("second"), "prediction_docs", [make_document(3, 0.9)])
    store.load_documents(spark, at("first"), at("store"))
    assert to_tuples(
        store.compact(spark, at("store"), at("store")).select("doc_id", "copies")
    ) == [(1, 2)]
    assert_same_rows(
        store.load_documents(spark, at("second"), at("store")).select("doc_id"),
        zip([1, 3]),
    )


def test_reports_match_on_raw_documents_and_typed_store(spark, awkward_warehouse):
    locations = [
        table_path(awkward_warehouse, "prediction_docs"),
        inputs.create_store_copy(spark, awkward_warehouse),
    ]
    for name in (
        "leaver_profiles",
        "rate_by_service_calls",
        "charges_at_risk",
        "daily_leave_trend",
    ):
        assert_same_rows(
            *(reporting.report(spark, name, location) for location in locations)
        )


def test_report_filters_by_utc_start_date(spark, at):
    minutes = [-1, 0, 24 * 60 - 1, 24 * 60, 40 * 24 * 60]
    write_table(
        at("documents"),
        "prediction_docs",
        [make_document(minute, minute=minute) for minute in minutes],
    )
    store.load_documents(spark, at("documents"), at("store"))
    for location in (at("documents"), at("store")):
        assert (
            reporting.report(spark, "headline_figures", location, since="2025-04-02")
            .first()
            .total_clients
            == 2
        )


def test_dashboard_refresh_overwrites_report(spark, at):
    write_table(at("documents"), "prediction_docs", [make_document(1)])
    reporting.refresh_dashboard(spark, at("documents"), at("report"))
    write_table(at("documents"), "prediction_docs", [make_document(2, 0.9)])
    reporting.refresh_dashboard(spark, at("documents"), at("report"))
    assert (
        to_tuples(Table(spark, at("report")).read().select("total", "leave_rate"))
        == [(2, 50.0)] * 4
    )


def test_each_report_is_exported_as_single_json_object(spark, tmp_path, at):
    write_table(
        at("documents"),
        "prediction_docs",
        [make_document(1, state=None), make_document(2, state="null")],
    )
    reporting.export_maps(spark, at("documents"), at("maps"))
    assert {
        file.name: json.loads(file.read_text())
        for file in (tmp_path / "maps").glob("*.json")
    } == {
        "leavers_by_state.json": {},
        "stayers_by_state.json": {"null": 2},
        "rate_by_intl_plan.json": {"No": 0},
    }


def test_large_report_is_exported_as_single_json_object(spark, tmp_path, at):
    state_expr = "concat('{\"', id, '\\n},') AS state"
    predictions_df = spark.range(150_000, numPartitions=4).selectExpr(
        state_expr, "'No' AS international_plan", "1D AS prediction"
    )
    predictions_df.write.parquet(at("documents"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            reporting.export_maps(spark, at("documents"), at("maps")).count() == 150_001
        )
    assert len(list((tmp_path / "maps").glob("*.json"))) == 3
    with open(tmp_path / "maps" / "leavers_by_state.json") as file:
        assert json.load(file) == {f'{{"{i}\n}},': 1 for i in range(150_000)}


def test_chart_export_formats_keys_without_scientific_notation(spark, tmp_path, at):
    cases = [
        (0.9, None, "3", "-5"),
        (0.1, "null", "3.0", "-5"),
        (0.1, "null", "-0.0", "9007199254740993"),
        (0.9, "AA", "0", "n/a"),
        (0.9, "aa", "NaN", "7"),
        (0.1, "aa", "?", "7"),
        (0.1, "aa", "-1.5e-7", "7"),
        (0.9, "aa", "2e23", None),
        (0.1, "aa", "12345678.25", None),
    ]
    documents = [
        make_document(
            doc_id,
            p_leave,
            state=state,
            customer_service_calls=calls,
            account_length=length,
        )
        for doc_id, (p_leave, state, calls, length) in enumerate(cases)
    ]
    write_table(at("documents"), "prediction_docs", documents)
    reporting.export_charts(spark, at("documents"), at("maps"))
    expected_rate_by_calls = {
        "3.0": 50,
        "0.0": 50,
        "null": 50,
        "-0.00000015": 0,
        f"2{'0' * 23}.0": 100,
        "12345678.25": 0,
    }
    assert {
        file.stem: json.loads(file.read_text())
        for file in (tmp_path / "maps").glob("*.json")
    } == {
        "rate_by_state": {"null": 33.33, "AA": 100, "aa": 40},
        "rate_by_service_calls": expected_rate_by_calls,
        "rate_by_account_length": {
            "-5--5": 50,
            "7-7": 33.33,
            "9007199254740993-9007199254740993": 0,
        },
    }
