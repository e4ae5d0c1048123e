"""Small test corpora. All texts, URLs and toxic content in them are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.session import create_small_df

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
    "embeddings": pa.schema(
        {"vec_id": _ID, "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "12345 678 !?",
    "  two   blanks  around  ",
    "<s> </s> <unk> <0x41> ▁marked▁ blank",
    "nul\x00inside \ufffd and\xa0a no-break\u2028space",
    "ÉCOLE école İstanbul STRASSE straße",
    "école ÉCOLE İstanbul STRASSE straße",
    "日本語のテキスト 😀 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "x" * 5000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "result lookup_key _hash _key _salt id row owner lines lost group tile payload target token paths matches "
    "part_matches batch label count"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklm") -> str:
    """Generate random words that share no phrase with the text of any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` tuples, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal and output columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, "dotted.name", *output_columns)
        }
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, "dotted.name")
    )


def read(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write a corpus to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    long_text = random_text(1, 40_000)
    shared_line = "A line that many documents have"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} and a tail",
        f"{random_text(2, 30)} {random_text(3, 12)}",
    ]
    texts += [
        f"{random_text(seed, 20)}\n {shared_line.upper()}\r\nshort\n{shared_line}\n"
        for seed in range(10, 16)
    ]
    urls = [
        None,
        "",
        "example.net/en/1",
        "://",
        "http://net",
        "http://NET/",
        "HTTPS://A.Example.NET/en/x?q#f",
    ]
    urls += [
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "http://example.com/de",
        "http://a.org?/fr/",
    ]
    urls += [
        "http://example.com:80/de/",
        "http://a.org/fr/casino",
        "http://É.CASINO.org/en/",
        "a://b://c.net/",
    ]
    urls += [
        "http://a.com/x.net/",
        "http://a\n.net/\n",
        "http://a.com/?bets=1",
        "http://a.com/#casino",
    ] * 2
    html_samples = [
        None,
        "",
        "plain",
        "<p>cut <b",
        "<nav>menu</nav>",
        f"<article><p>{long_text}</article>",
    ]
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1, 0],
        [1, 0],
        None,
        [nan, 1],
        [inf, 0],
        [None, 1],
        [0, 0],
        [-0.001, 0.5],
        [-300, 2000],
    ]
    return {
        "documents": [
            (7 * n - 20, text, ("en", "de", None)[n % 3], None, None)
            for n, text in enumerate(texts)
        ],
        "labels": [
            (7 * n - 20, None, (0, 1, None, 0, 2)[n % 5]) for n in range(len(texts) + 5)
        ],
        "benchmark": [
            (1, random_text(3, 12)),
            (1, random_text(3, 12)),
            (None, random_text(2, 9)),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
        "pages": [
            (n, url, html_samples[n % len(html_samples)]) for n, url in enumerate(urls)
        ],
        "embeddings": [
            (10 * n - 40, vectors[n % len(vectors)], None) for n in range(45)
        ],
    }
