import random
import re

import pytest

from staywatch.llm.line_runs import LINE_HASH_COLUMNS, LineRunStore
from staywatch.llm.lines import drop_repeated_lines, drop_seen_lines
from staywatch.session import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

SHARED_LINE = "A shared line"


def test_drop_repeated_lines_matches_hand_computed_results(spark):
    first_doc_text = f" {SHARED_LINE}\n123456789\n{SHARED_LINE}\nécole été ü"
    cases = [
        (
            9,
            f"{SHARED_LINE}\nown line of nine\n\t{SHARED_LINE.upper()} \r\n",
            "own line of nine\n",
            4,
            2,
        ),
        (-3, first_doc_text, first_doc_text, 4, 0),
        (
            4,
            "123456789\nÉCOLE ÉTÉ Ü\nécole été ü\néééééééé",
            "123456789\nÉCOLE ÉTÉ Ü\néééééééé",
            4,
            1,
        ),
        (5, SHARED_LINE, "", 1, 1),
        (5, SHARED_LINE, "", 1, 1),
        (
            5,
            f"éééééééé\n{SHARED_LINE}\n\xa0{SHARED_LINE}",
            f"éééééééé\n\xa0{SHARED_LINE}",
            3,
            1,
        ),
        (6, None, "", 1, 0),
        (7, "", "", 1, 0),
        (
            8,
            "\n".join([SHARED_LINE, "kept"] * 50_000),
            "\n".join(["kept"] * 50_000),
            100_000,
            50_000,
        ),
        (
            None,
            f"{SHARED_LINE}\nown line of nine",
            f"{SHARED_LINE}\nown line of nine",
            2,
            0,
        ),
    ]
    rows = drop_repeated_lines(
        with_conflicting_columns(
            make_documents_df(spark, [case[:2] for case in cases]), "n_lines"
        )
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
    assert_conflicting_columns_preserved(rows)


def test_incremental_deduplication_matches_single_pass_and_is_idempotent(
    spark, at, tmp_path
):
    rng = random.Random(0)
    texts = [
        "\n".join(f"line number {rng.randrange(150)}" for _ in range(8))
        for _ in range(50)
    ]
    batches = [
        make_documents_df(spark, list(enumerate(texts))[start : start + 10])
        for start in range(0, 50, 10)
    ]
    results = [
        drop_seen_lines(
            batch_df, LineRunStore(spark, at("runs"), 3), batch_id
        ).collect()
        for batch_id, batch_df in enumerate(batches)
    ]
    single_pass_df = drop_repeated_lines(make_documents_df(spark, texts), batches=1)
    assert_same_rows([row for rows in results for row in rows], single_pass_df)
    assert_same_rows(
        drop_seen_lines(batches[1], LineRunStore(spark, at("runs")), 1), results[1]
    )
    assert [
        len(list((tmp_path / "runs").glob(f"level-{level}/run-*")))
        for level in range(4)
    ] == [5, 2, 1, 0]
    assert not spark.catalog.listTables()


def test_batch_reads_few_compacted_runs_and_requires_earlier_batches(spark, at):
    run_store = LineRunStore(spark, at("runs"), fanout=10)
    assert run_store.runs_before(0) == []
    assert run_store.runs_before(1021) == [(3, 0), (1, 101), (1, 100), (0, 1020)]
    with pytest.raises(ValueError, match="batch 0 hasn't been added"):
        drop_seen_lines(make_documents_df(spark, [SHARED_LINE]), run_store, 1)


def test_runs_are_merged_without_shuffle_or_python_udfs(spark, at, capsys):
    run_store = LineRunStore(spark, at("it's a folder"), buckets=2)
    hashes_df = create_small_df(
        spark,
        [(1, 1, 7), (1, 1, 5), (1, 2, 9)],
        "hash_high bigint, hash_low bigint, owner bigint",
    )
    first_run_df = run_store.add(0, hashes_df.limit(2))
    second_run_df = run_store.add(1, hashes_df)
    assert_same_rows(first_run_df.union(second_run_df), [(1, 1, 5), (1, 2, 9)])
    second_run_df.join(
        first_run_df.hint("merge"), LINE_HASH_COLUMNS, "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and not re.search("Exchange|Python", plan)
