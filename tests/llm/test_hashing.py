import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm.batches import iter_slices
from staywatch.llm.hashing import (
    Sequences,
    Words,
    to_letter_sequences,
    splitmix64,
    odd_hash_multipliers,
)

TEXTS = st.lists(st.text("aAbéÉ. \n\xa0\x00", max_size=25), min_size=1, max_size=6)


def assert_one_to_one(hash_rows, value_rows):
    """Assert that equal values have equal hashes and that distinct values do not collide."""
    assert [len(row) for row in hash_rows] == [len(row) for row in value_rows]
    pairs = {
        pair
        for hashes, values in zip(hash_rows, value_rows)
        for pair in zip(hashes.tolist(), values)
    }
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_map_one_to_one_to_word_ngrams(texts, width):
    tokenized_texts = [re.findall("[^ \n]+", text.replace("A", "a")) for text in texts]
    word_ngrams = [
        [
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in tokenized_texts
    ]
    shingles = Words.between_blanks(pa.array(texts)).hashes().ngrams(width)
    assert_one_to_one(list(shingles), word_ngrams)
    assert [row.tolist() for row in shingles.distinct()] == [
        sorted(set(row.tolist())) for row in shingles
    ]


@settings(deadline=None)
@given(TEXTS)
def test_prefixes_and_letters_ignore_case_and_punctuation(texts):
    tokenized_texts = [re.findall("[abé]+", text.lower()) for text in texts]
    prefixes = [
        [word[:2] if len(word) >= 2 else None for word in words]
        for words in tokenized_texts
    ]
    assert_one_to_one(list(Words.alphanumeric(pa.array(texts)).prefixes(2)), prefixes)
    assert_one_to_one(
        list(to_letter_sequences(pa.array(texts))),
        [" ".join(["", *words, ""]) for words in tokenized_texts],
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=7), max_size=5),
    st.integers(1, 6),
)
def test_ngram_hash_is_splitmix64_of_weighted_sum_including_short_and_empty_rows(
    rows, width
):
    multipliers = odd_hash_multipliers(width).tolist()
    windows = [
        row[n : n + width]
        for row in rows
        for n in range(max(len(row) - width + 1, bool(row)))
    ]
    expected_sums = [
        sum(value * multiplier for value, multiplier in zip(window, multipliers))
        % 2**64
        for window in windows
    ]
    values = np.array([value for row in rows for value in row], np.uint64)
    sequences = Sequences(values, np.array([len(row) for row in rows], np.int64))
    assert sequences.ngram_sums(width).values.tolist() == expected_sums
    assert (
        sequences.ngrams(width).values.tolist()
        == splitmix64(np.array(expected_sums, np.uint64)).tolist()
    )


def test_letters_from_all_unicode_planes_are_preserved_regardless_of_slice_contents():
    texts = ["a\U0001d49c\U0001ffffb", "\U00020000", "a\U0010ffffb"]
    unbatched_sequences = [to_letter_sequences(pa.array([text]))[0] for text in texts]
    assert_one_to_one(
        [*unbatched_sequences, *to_letter_sequences(pa.array(texts))],
        [" a\U0001d49c b ", " \U00020000 ", " a b "] * 2,
    )


def test_character_classification_is_cached_across_slices():
    classified_chars = []

    def is_word_char(char):
        classified_chars.append(char)
        return char.isalpha()

    for text in ("a b", "b a"):
        assert Words([text], is_word_char).hashes().counts.tolist() == [2]
    assert classified_chars.count("a") == 1


def test_slices_cover_all_values_and_are_bounded_in_size():
    values = pa.array(["x" * 300, None, *["y" * 36] * 10, "z" * 5000, ""])
    chunks = [values[bounds] for bounds in iter_slices(values, 400)]
    assert pa.concat_arrays(chunks) == values
    assert all(0 < len(chunk) <= 4 for chunk in chunks)
    assert not list(iter_slices(values[:0]))
