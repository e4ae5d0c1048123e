import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from staywatch.llm import pieces
from staywatch.llm.token_counts import count_tokens, find_single_token_pieces
from staywatch.llm.vocabulary import PreTokenCache, Vocabulary
from staywatch.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " " * 1001,
    "ab" * 200_000,
    random_text(0, 400_000),
    "one",
    "one",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("the ▁\n\r;=_éя日"), min_size=1, max_size=4))
def test_merged_pre_tokens_match_full_text_encoding(vocabulary, library, texts):
    pre_tokens, offsets = vocabulary.pre_tokens(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            n
            for pre_token in pre_tokens.to_pylist()[start:end]
            for n in vocabulary.merge(pre_token)
        ] == library.encode(text)


@pytest.fixture(scope="module")
def library(vocabulary):
    return vocabulary.library()


def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "token_ids", "decoded"
    )
    rows = pieces.decode(
        pieces.encode(docs_df, vocabulary, begin=True), vocabulary
    ).collect()
    assert len(rows) == len(TEXTS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == library.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_decoding_random_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(0)
    candidate_ids = [
        0,
        1,
        2,
        *library.encode("a  b"),
        *(vocabulary.byte_ids[byte] for byte in " é日😀".encode()),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 7)) for _ in range(3000)]
    rows = pieces.decode(
        create_small_df(spark, zip(sequences), "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in rows] == [
        library.decode(row.token_ids) for row in rows
    ]


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, vocabulary, library):
    df = create_small_df(
        spark, [(None,), ([None],), ([-1],), ([10**10],)], "token_ids array<bigint>"
    )
    assert [row.decoded for row in pieces.decode(df, vocabulary).collect()] == [
        "",
        *[library.decode([0])] * 3,
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        pieces.encode_and_decode(docs_df, vocabulary).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_mismatch_with_reference_tokenizer_fails_job(spark):
    corrupted_vocabulary = Vocabulary()
    corrupted_vocabulary.ids[" the"] += 1
    with pytest.raises(PythonException, match="encodes ' the' differently"):
        pieces.encode(
            make_documents_df(spark, ["in the end"]), corrupted_vocabulary
        ).collect()


def test_token_counts_match_reference_tokenizer(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "n_tokens", "over_limit"
    )
    rows = count_tokens(docs_df, vocabulary, limit=1).collect()
    assert len(rows) == len(TEXTS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        text = row.text or ""
        token_count = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            token_count,
            token_count > 1,
        )


def test_single_token_pieces_match_reference_tokenizer(vocabulary, library):
    words = [
        piece for piece in vocabulary.ids if piece.startswith(" ") and piece != " "
    ]
    single_token_pieces = set(find_single_token_pieces(vocabulary))
    assert [word in single_token_pieces for word in words] == [
        len(library.encode(word[1:])) == 1 for word in words
    ]


def test_long_pre_tokens_trigger_cache_eviction():
    cache_misses = []
    cache = PreTokenCache(
        lambda text: cache_misses.append(text) or len(text), room=1000
    )
    assert cache(["one", "three"]) == cache(["one", "three"]) == [3, 5]
    assert cache(["acgt" * 300]) == [1200] and cache(["one"]) == [3]
    assert cache_misses == ["one", "three", "acgt" * 300, "one"]
