"""Builders for small test warehouses. All subscribers, messages and malformed inputs are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from staywatch.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTE_COLUMNS,
    BIGINT,
    CSV_ROW_SCHEMA,
    FEATURE_COLUMNS,
)
from staywatch.sources.warehouse import TABLE_SCHEMAS

NAN = float("nan")
INFINITY = float("inf")
START_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
CSV_HEADER = ",".join(CSV_ROW_SCHEMA.names)

STATES = ["AA"] * 8 + [
    "BB",
    "BB",
    "aa",
    " AA",
    "null",
    "",
    "Ñ",
    "Ñ",
    "Ａ",
    "\U0001d49c",
    "A, b",
    "a\\b",
    "#1",
]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    "n/a",
    "12,5",
    "7.0",
    "+7",
    "007",
    "1e2",
    "NaN",
    "Infinity",
    "-Infinity",
    "9" * 20,
    "１２",
]


def make_subscriber(**overrides) -> dict:
    """Build a subscriber row that defaults to no churn and a value of 1 for every feature."""
    row = {
        name: 1 if ATTRIBUTE_TYPES[name] == BIGINT else 1.0 for name in FEATURE_COLUMNS
    }
    row |= {
        "customer_id": 1,
        "state": "AA",
        "international_plan": "No",
        "voice_mail_plan": "No",
    }
    return row | {"churn": "False"} | overrides


def csv_line(row: dict) -> str:
    cells = (
        "" if row[name] is None else _to_text(row[name])
        for name in CSV_ROW_SCHEMA.names
    )
    return ",".join(f'"{cell}"' if "," in cell else cell for cell in cells)


def payload(row: dict | None = None, **overrides) -> bytes:
    """Serialize a subscriber as a JSON message. Features are unscaled unless overridden."""
    row = row or make_subscriber()
    message = {name: row[name] for name in ATTRIBUTE_COLUMNS}
    message |= {
        "features": [row[name] for name in FEATURE_COLUMNS],
        "label_index": float(row["churn"] == "True"),
    }
    return json.dumps(message | overrides, ensure_ascii=False).encode()


def make_record(
    record_id: int,
    content: bytes | None,
    customer_id: int | None = 1,
    minute: float = 0,
) -> dict:
    metadata = {
        "record_id": record_id,
        "topic_partition": record_id % 3,
        "topic_offset": record_id,
    }
    return metadata | {
        "sent_at": START_TIME + timedelta(minutes=minute),
        "customer_id": customer_id,
        "payload": content,
    }


def make_document(
    doc_id: int,
    p_leave: float = 0.25,
    minute: float = 0,
    row: dict | None = None,
    **overrides,
) -> dict:
    row = row or make_subscriber()
    document = {name: _to_text(row[name]) for name in ATTRIBUTE_COLUMNS} | {
        "customer_id": row["customer_id"]
    }
    document |= {"doc_id": doc_id, "stored_at": START_TIME + timedelta(minutes=minute)}
    document |= {
        "label_index": str(float(row["churn"] == "True")),
        "prediction": float(p_leave > 0.5),
    }
    return document | {"probability": [1 - p_leave, p_leave]} | overrides


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named warehouse table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        TABLE_SCHEMAS[table_name],
    )


def make_separable_subscribers(num_rows: int = 600, seed: int = 3) -> list[dict]:
    """Generate distinct subscribers who churn if and only if they made more than three customer service calls."""
    rng = random.Random(seed)
    subscribers = (
        _random_subscriber(rng, 1) | {"customer_id": customer_id}
        for customer_id in range(num_rows)
    )
    call_counts = (float(rng.choice([0, 1, 2, 2, 5, 6])) for _ in range(num_rows))
    return [
        row | {"customer_service_calls": n, "churn": str(n > 3)}
        for row, n in zip(subscribers, call_counts)
    ]


def write_csv_file(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([CSV_HEADER, *map(csv_line, rows)]) + "\n", encoding="utf-8"
    )


def write_table(
    location: str | Path, table_name: str, rows: list[dict], files: int = 1
) -> None:
    """Append rows to a Parquet directory using the schema of the named warehouse table."""
    folder = Path(location)
    folder.mkdir(parents=True, exist_ok=True)
    num_existing_files = len(list(folder.iterdir()))
    for part in range(files):
        table = pa.Table.from_pylist(
            rows[part::files], to_arrow_schema(TABLE_SCHEMAS[table_name])
        )
        pq.write_table(table, folder / f"part-{num_existing_files + part}.parquet")


def write(folder: Path, **tables: list[dict]) -> str:
    """Write a warehouse containing the given tables and return its path.

    Omitted tables are empty, except for the model tables, which default to two single-stump forests.
    The live model predicts churn above 3 service calls, and the candidate above 1.
    """
    tables = (
        _make_forest_tables(
            {"live": [_make_stump(3)], "candidate": [_make_stump(1)]},
            [1.0] * len(FEATURE_COLUMNS),
        )
        | tables
    )
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []), files=3)
    return str(folder)


def write_edge_case_warehouse(folder: Path, seed: int = 7) -> str:
    """Write a warehouse with nulls, duplicates, ties, inconsistent spellings and data skewed toward one customer."""
    rng = random.Random(seed)
    subscribers = [_random_subscriber(rng, index) for index in range(300)]
    trees_by_model = {
        name: [_random_tree(rng, depth) for depth in (0, 1, 3, 4, 5)]
        for name in ("live", "candidate")
    }
    return write(
        folder,
        subscribers=[
            _inject_invalid_value(rng, row) for row in subscribers + subscribers[:30]
        ]
        + [{}],
        training_csv=_random_csv_lines(rng, subscribers + subscribers[:30]),
        scoring_csv=_random_csv_lines(
            rng,
            [
                *subscribers[150:],
                *subscribers[290:],
                make_subscriber(state="NEW", total_eve_charge=0.1),
            ],
        ),
        topic_records=_random_records(rng, subscribers),
        prediction_docs=_random_documents(rng, subscribers),
        **_make_forest_tables(
            trees_by_model, [rng.uniform(0.5, 2) for _ in FEATURE_COLUMNS]
        ),
    )


def _to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _make_node(slot=-1, threshold=0.0, left=-1, right=-1, stay=1.0, leave=1.0) -> dict:
    split = {
        "slot": slot,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
    }
    return split | {"stay_count": stay, "leave_count": leave}


def _make_stump(call_threshold: float) -> list[dict]:
    return [
        _make_node(len(FEATURE_COLUMNS) - 1, call_threshold, 1, 2),
        _make_node(stay=3.0),
        _make_node(leave=3.0),
    ]


def _random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a full binary tree. Left children favour retention and right children churn, so both classes occur."""

    def build_node(index: int) -> dict:
        churn_bias = rng.uniform(0, 4) * (-1) ** index if index else 0.1
        class_counts = {"stay": 4 - churn_bias, "leave": 4 + churn_bias}
        split = (
            rng.randrange(len(FEATURE_COLUMNS)),
            rng.randrange(7) / 2,
            2 * index + 1,
            2 * index + 2,
        )
        return (
            _make_node(*split, **class_counts)
            if index < 2**depth - 1
            else _make_node(**class_counts)
        )

    return [build_node(index) for index in range(2 ** (depth + 1) - 1)]


def _make_forest_tables(
    trees_by_model: dict[str, list], feature_stds: list[float]
) -> dict[str, list[dict]]:
    tree_ids = count()
    return {
        "forest_models": [
            {"model_name": name, "feature_std": feature_stds[::step]}
            for name, step in zip(trees_by_model, (1, -1))
        ],
        "forest_trees": [
            {"tree_id": next(tree_ids), "model_name": name, "nodes": tree}
            for name in trees_by_model
            for tree in trees_by_model[name]
        ],
    }


def _random_subscriber(rng: random.Random, index: int) -> dict:
    is_active = index % 7 != 0
    usage = {
        name: is_active
        * (
            rng.randint(-1, 6)
            if ATTRIBUTE_TYPES[name] == BIGINT
            else rng.randrange(60) / 10
        )
        for name in FEATURE_COLUMNS
    }
    return make_subscriber(
        **usage
        | {"account_length": is_active * rng.randint(-3, 120), "total_eve_charge": 0.1},
        customer_id=1 if index % 3 == 0 else rng.choice([None, *range(2, 90)]),
        state=rng.choice(STATES),
        international_plan=rng.choice(["No", "No", "Yes", "yes", "null"]),
        voice_mail_plan=rng.choice(["No", "Yes"]),
        churn=rng.choice(["True"] * 6 + ["False"] * 5 + ["TRUE", None]),
    )


def _inject_invalid_value(rng: random.Random, row: dict) -> dict:
    if rng.random() > 0.2:
        return row
    column = rng.choice(ATTRIBUTE_COLUMNS + ("state", "international_plan") * 3)
    return row | {
        column: (
            rng.choice([None, NAN, INFINITY, -INFINITY])
            if isinstance(row[column], float)
            else None
        )
    }


def _inject_malformed_number(rng: random.Random, row: dict) -> dict:
    columns = (
        "account_length",
        "area_code",
        "total_day_charge",
        "customer_service_calls",
    )
    return (
        row | {rng.choice(columns): rng.choice(EDGE_CASE_NUMERIC_STRINGS)}
        if rng.random() < 0.2
        else _inject_invalid_value(rng, row)
    )


def _random_csv_lines(rng: random.Random, subscribers: list[dict]) -> list[dict]:
    # Synthetic malformed lines and non-standard headers.
    files = {
        "plain.csv": [
            CSV_HEADER,
            "",
            "   ",
            CSV_HEADER,
            "AA,1",
            ",",
            csv_line(subscribers[1]) + ",extra,cells",
        ],
        "100% a+b=c: é.csv": [CSV_HEADER.upper().replace("_", " ")],
        "no header text.csv": ["", "\t", '"a\x00b",1', "1," * 25_000],
        "quoted.csv": [
            '"State","a, b",É,é,, x',
            ",".join(
                f'"{subscribers[2][name] or ""}"' for name in CSV_ROW_SCHEMA.names
            ),
        ],
    }
    for row in subscribers:
        files[rng.choice(list(files))].append(
            csv_line(_inject_malformed_number(rng, row))
        )
    files["header only.csv"] = [CSV_HEADER + ",more"]
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    rng.shuffle(lines)
    return [
        dict(zip(TABLE_SCHEMAS["training_csv"].names, (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]


def _random_records(rng: random.Random, subscribers: list[dict]) -> list[dict]:
    valid_payload = payload()
    # Synthetic malformed and edge-case payloads.
    edge_cases = [
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"17",
        b"[1, 2]",
        b"[" + valid_payload + b"]",
        valid_payload[:-1],
        valid_payload[:40],
    ]
    edge_cases += [
        valid_payload.replace(b"AA", b"\xd1"),
        payload(extra={"features": [1]}),
        valid_payload.replace(b"state", b"State"),
    ]
    for features in (
        None,
        3,
        "[1]",
        {"a": 1},
        [],
        [1] * 15,
        [1] * 17,
        [None] * 16,
        [NAN] * 16,
        [-INFINITY] * 16,
    ):
        edge_cases.append(payload(features=features))
    messages = [(content, rng.choice([None, 1, 2])) for content in edge_cases]
    for row in subscribers:
        overrides = {"features": [row[name] / 2 for name in FEATURE_COLUMNS]}
        overrides |= (
            {"label_index": rng.choice([None, "1", 2, "x", NAN])}
            if rng.random() < 0.2
            else {}
        )
        messages.append(
            (
                payload(_inject_malformed_number(rng, row), **overrides),
                row["customer_id"],
            )
        )
    messages += (
        messages[-40:]
        + [(content, None) for content, _ in messages[-5:] * 2]
        + [(valid_payload, 5), (b" " + valid_payload, 5)]
    )
    return [
        make_record(
            record_id,
            content,
            customer_id,
            minute=rng.randrange(20) * 480 + rng.choice([0, 0, 59.9]),
        )
        for record_id, (content, customer_id) in enumerate(messages)
    ]


def _random_documents(rng: random.Random, subscribers: list[dict]) -> list[dict]:
    edge_case_overrides = [
        *(
            {"probability": value}
            for value in (
                None,
                [],
                [0.5],
                [0.5, None],
                [NAN, NAN],
                [0.1, 0.9, 0.3],
                [-0.5, 1.5],
            )
        ),
        *({"label_index": value} for value in (None, "2.0", " 1 ", "left")),
        *({"prediction": value} for value in (None, 2.0, NAN)),
        {"customer_id": 1000},
        {"account_length": " 12 "},
    ]
    doc_specs = []
    for row in rng.choices(subscribers[:220], k=400):
        p_leave = rng.choice(
            [0.0, 1.0, 0.07, 0.29, 0.58, 0.7, 0.7, 0.7, rng.random(), rng.random()]
        )
        doc_specs.append(
            (
                p_leave,
                _inject_malformed_number(rng, row),
                rng.choice(edge_case_overrides) if rng.random() < 0.3 else {},
            )
        )
    doc_specs += doc_specs[:60]
    doc_ids = rng.sample(range(-100, 1000), len(doc_specs))
    return [
        make_document(
            doc_id,
            p_leave,
            rng.randrange(-40, 15) * 480 + rng.choice([0, 0, 0.01]),
            row,
            **overrides,
        )
        for doc_id, (p_leave, row, overrides) in zip(doc_ids, doc_specs)
    ]
