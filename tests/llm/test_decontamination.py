import re

import pytest

from staywatch.llm.decontamination import drop_contaminated, find_benchmark_items
from staywatch.session import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    read,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def assert_matches_brute_force(spark, texts, items, **options):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    overlaps = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in shingled_items
    ]
    rows = find_benchmark_items(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), **options
    ).collect()
    actual = [(row.doc_id, *match) for row in rows for match in row.benchmark_items]
    assert len(rows) == len(texts)
    assert_same_rows(
        actual,
        [match for match in overlaps if match[2] >= options.get("threshold", 0.8)],
    )
    return actual


def test_matches_brute_force_on_sample_corpus(spark, sample_corpus):
    texts = [doc["text"] for doc in read(sample_corpus, "documents")]
    items = [tuple(item.values()) for item in read(sample_corpus, "benchmark")]
    assert assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("options", [{}, {"threshold": 0.3}, {"index_bytes": 10_000}])
def test_matches_brute_force_on_full_truncated_and_split_items_of_varying_size(
    spark, options
):
    items = [
        (size, random_text(size, size)) for size in (2, 5, 6, 9, 14, 24, 54, 104, 1004)
    ]
    texts = [*EDGE_CASE_TEXTS, f"{random_text(0, 150_000)} {items[2][1]}"]
    for size, item in items:
        words = item.split()
        threshold_length = 4 + (size - 4) * 4 // 5
        variants = [
            words,
            words[:threshold_length],
            words[: threshold_length - 1],
            [*words[: size // 2], random_text(1, 300), *words[size // 2 :]],
        ]
        texts += [
            f"{random_text(7, 40)} {' '.join(variant)} {random_text(8, 200)}"
            for variant in variants
        ]
        texts += [item, "!!\n".join(words).upper()]
    items += [(None, items[3][1]), items[4], (-1, None), (-2, ""), (-3, "?!")]
    assert len(assert_matches_brute_force(spark, texts, items, **options)) > 35


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    item = random_text(0, 20)
    rows = [
        (None, item),
        (None, "clean"),
        (1, None),
        (2, "clean"),
        (2, "clean"),
        (3, f"so {item} it says"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "benchmark_items"
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(0, item)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:5])
    assert_conflicting_columns_preserved(clean_df.collect())
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == len(rows)
