import pytest

from staywatch.jobs import ingest
from staywatch.sources import csv_files
from staywatch.sources.tables import Table
from staywatch.sources.warehouse import read_table
from staywatch.streaming.batches import for_each_batch
from tests.comparing import assert_same_rows, to_tuples
from tests.sessions import configured
from tests.warehouses import (
    CSV_HEADER,
    INFINITY,
    csv_line,
    make_table_df,
    make_subscriber,
    write_csv_file,
)


def test_fields_are_mapped_by_position_and_parsed_independently(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "some,other,names",
        csv_line(
            make_subscriber(
                state=" a, b", account_length="7.0", total_day_minutes="Infinity"
            )
        )
        + ",extra",
        "  ",
        '"",12',
        CSV_HEADER,
    ]
    (tmp_path / "file.csv").write_text("\r\n".join(lines))
    actual_df = csv_files.read_csv(spark, str(tmp_path)).select(
        "state", "account_length", "total_day_minutes", "churn"
    )
    assert_same_rows(
        actual_df,
        [
            (" a, b", None, INFINITY, "False"),
            (None, 12, None, None),
            ("state", None, None, "churn"),
        ],
    )


@pytest.mark.parametrize("broadcast_headers", [csv_files.BROADCAST_HEADERS, 0])
def test_batch_stream_and_audit_skip_exactly_the_first_line(
    spark, tmp_path, at, monkeypatch, broadcast_headers
):
    # The malformed files are synthetic test data.
    large_file_lines = [f"m{number}" for number in range(400)]
    lines_by_file = {
        "empty first line.csv": ["", "a", "\t", "b"],
        "tab first.csv": ["\t", "\t", "   ", "", "\x01"],
        "header twice.csv": [CSV_HEADER, "c", CSV_HEADER],
        "no header.csv": ["d", "d"],
        "several blocks.csv": [CSV_HEADER, *large_file_lines],
        "nothing.csv": [],
    }
    expected = ["a", "\t", "b", "\t", "\x01", "c", "state", "d", *large_file_lines]
    (tmp_path / "in").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    monkeypatch.setattr(csv_files, "BROADCAST_HEADERS", broadcast_headers)
    sink_table = Table(spark, at("watched"))

    def append_batch(batch_df, commit):
        sink_table.append(csv_files.data_rows(batch_df), commit)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        static_df = csv_files.read_csv(spark, at("in"))
        for_each_batch(
            csv_files.read_csv_stream(spark, at("in")),
            append_batch,
            at("checkpoint"),
            None,
        ).awaitTermination()
        file_summaries = ingest.audit_csv(
            spark, at("in"), at("kept"), at("quarantine")
        ).collect()
    assert_same_rows(static_df.select("state"), zip(expected))
    assert_same_rows(sink_table.read(), static_df)
    assert sum(summary.data_rows for summary in file_summaries) == len(expected)


def test_write_csv_preserves_lines_verbatim(spark, tmp_path):
    # Synthetic lines that a CSV writer might quote, escape, trim or skip.
    texts = [
        "Own,Header",
        '"a,b",1',
        " padded ",
        "",
        "  ",
        "\t",
        "#hash",
        "back\\slash",
        '""',
        "é,\x00,\x1f",
        ",",
    ]
    lines = [
        {"line_id": line_no, "file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]
    csv_files.write_csv(
        make_table_df(spark, "training_csv", lines[::-1]).repartition(3),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").rglob("part-*")
    assert part_file.read_text(encoding="utf-8").split("\n") == [*texts, ""]


@pytest.mark.parametrize("lines_per_piece", [csv_files.LINES_PER_PART, 30])
def test_read_csv_matches_parse_lines(spark, awkward_warehouse, at, lines_per_piece):
    lines_df = read_table(spark, awkward_warehouse, "training_csv")
    csv_files.write_csv(lines_df, at("files"), lines_per_piece=lines_per_piece)
    assert_same_rows(
        csv_files.read_csv(spark, at("files")), csv_files.parse_lines(lines_df)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    file_names = ["a b.csv", "c.csv"]
    for name in file_names:
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 201))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = sorted(to_tuples(csv_files.read_lines(spark, str(tmp_path))))
    expected = [
        (name, line_no, f"{name} {line_no}")
        for name in file_names
        for line_no in range(1, 201)
    ]
    assert [
        (path.rpartition("/")[2], line_no, text) for _, path, line_no, text in actual
    ] == expected
    assert len({line_id for line_id, *_ in actual}) == len(actual)


def test_audit_quarantines_duplicate_and_incomplete_rows(spark, tmp_path, at):
    write_csv_file(
        tmp_path / "in" / "1.csv",
        [make_subscriber(), make_subscriber(state=None), make_subscriber(state="BB")],
    )
    write_csv_file(tmp_path / "in" / "2.csv", [make_subscriber(total_day_minutes="1")])
    write_csv_file(tmp_path / "in" / "3.csv", [])
    summary_df = ingest.audit_csv(spark, at("in"), at("kept"), at("quarantine"))
    assert [row[1:] for row in sorted(to_tuples(summary_df))] == [
        (3, 1, 0, 2),
        (1, 0, 1, 0),
        (0, 0, 0, 0),
    ]
    assert_same_rows(
        Table(spark, at("kept")).read().select("state"), [("AA",), ("BB",)]
    )
    quarantined_df = (
        Table(spark, at("quarantine"))
        .read()
        .selectExpr("right(file_name, 5)", "line_no", "reason")
    )
    assert_same_rows(
        quarantined_df, [("1.csv", 3, "incomplete"), ("2.csv", 2, "repeated")]
    )


def test_swapped_header_columns_are_flagged(spark, tmp_path):
    (tmp_path / "file.csv").write_text(
        CSV_HEADER.replace("state,account_length", "Account Length,State") + "\n"
    )
    actual_df = ingest.check_csv_headers(spark, str(tmp_path))
    assert_same_rows(
        actual_df.select("name_count", "mismatches", "has_collision"), [(20, 2, False)]
    )
