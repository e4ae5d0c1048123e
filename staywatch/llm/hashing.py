"""Vectorized 64-bit hashing of the letters, words and shingles in a batch of texts, stored in flat arrays."""

import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywatch.llm.columns import ASCII_WHITESPACE

# The first two Unicode planes, which cover all but rare characters.
_COMMON_CODE_POINT_LIMIT = 0x20000


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection, to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def odd_hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd integers. Multiplying by any of them permutes the hash space."""
    return splitmix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


class Sequences:
    """A ragged array of hashes: ``values`` holds the flattened rows, and ``counts`` the length of each row."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        self.values = values
        self.counts = counts
        self.offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.starts = self.offsets[:-1]

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Sequences":
        """Build sequences from an ``array<bigint>`` column without nulls."""
        return cls(
            list_array.flatten().to_numpy().view(np.uint64),
            pc.list_value_length(list_array).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: np.ndarray) -> "Sequences":
        """Filter the values by a boolean mask, preserving the rows."""
        indices = np.flatnonzero(mask)
        return Sequences(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def ngrams(self, width: int) -> "Sequences":
        """Hash every ``width`` consecutive values. A shorter row yields one hash, and an empty row yields none."""
        sums = self.ngram_sums(width)
        return Sequences(splitmix64(sums.values), sums.counts)

    def ngram_sums(self, width: int) -> "Sequences":
        """Return the n-gram hashes before ``splitmix64``. That step is bijective, so these can be counted instead."""
        first_multiplier, *multipliers = odd_hash_multipliers(width)
        sums = self.values * first_multiplier
        is_start = np.ones(len(self.values), bool)
        for position, multiplier in enumerate(multipliers, 1):
            terms = self.values[position:] * multiplier
            terms[
                self.starts[
                    (self.counts > 0)
                    & (self.counts <= position)
                    & (self.starts < len(terms))
                ]
            ] = 0
            is_start[self.offsets[1:][self.counts > position] - position] = False
            sums[: len(terms)] += terms
        return Sequences(
            sums[is_start], np.maximum(self.counts - width + 1, self.counts > 0)
        )

    def distinct(self) -> "Sequences":
        """Return each row deduplicated and sorted in ascending order."""
        sorted_rows = Sequences(self.values.copy(), self.counts)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.starts[self.counts > 0]] = True
        return sorted_rows.where(is_first)


@cache
def _code_point_table(is_kept: Callable[[str], bool], size: int) -> np.ndarray:
    """Map each of the first ``size`` code points to itself plus one, or 0 if it fails ``is_kept``. Cached per process."""
    return np.fromiter(
        (code + 1 if is_kept(chr(code)) else 0 for code in range(size)), np.uint32, size
    )


def _to_code_points(texts: list[str], is_kept: Callable[[str], bool]) -> Sequences:
    """Encode each text, padded with a space on both sides, as code points plus one, or 0 where ``is_kept`` fails."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    table = _code_point_table(
        is_kept,
        (
            _COMMON_CODE_POINT_LIMIT
            if codes.max(initial=0) < _COMMON_CODE_POINT_LIMIT
            else sys.maxunicode + 1
        ),
    )
    return Sequences(
        table.take(codes), np.array([len(text) + 2 for text in texts], np.int64)
    )


def to_letter_sequences(texts: pa.Array) -> Sequences:
    """Hash the lowercased letters of each text, with one separator between words and at each end.

    A text without letters yields a single separator.
    """
    codes = _to_code_points([text.lower() for text in texts.to_pylist()], str.isalpha)
    mask = codes.values > 0
    mask[1:] = mask[1:] | mask[:-1]
    mask[codes.starts] = True
    letters = codes.where(mask)
    return Sequences(splitmix64(letters.values), letters.counts)


def _is_not_whitespace(char: str) -> bool:
    return char not in ASCII_WHITESPACE


class Words:
    """A batch of texts tokenized into words. A word is a maximal run of characters that satisfy ``is_kept``."""

    def __init__(self, texts: list[str], is_kept: Callable[[str], bool]):
        codes = _to_code_points(texts, is_kept)
        in_word = codes.values > 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._counts = np.diff(np.searchsorted(boundaries[::2], codes.offsets))
        self._starts = np.cumsum(self._lengths) - self._lengths
        positions = concat_ranges(np.zeros_like(self._lengths), self._lengths).view(
            np.uint64
        )
        # A word's hash is a sum over its characters and their positions, so cumulative sums also give any prefix hash.
        self._totals = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            splitmix64(codes.values[in_word] | positions << np.uint64(32)),
            out=self._totals[1:],
        )

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only A to Z."""
        return cls(pc.ascii_lower(texts).to_pylist(), _is_not_whitespace)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into case-folded runs of letters and digits in any script."""
        return cls([text.casefold() for text in texts.to_pylist()], str.isalnum)

    def hashes(self) -> Sequences:
        """Return the word hashes of each text, in order."""
        return Sequences(
            splitmix64(
                self._totals[self._starts + self._lengths] - self._totals[self._starts]
            ),
            self._counts,
        )

    def prefixes(self, length: int) -> Sequences:
        """Hash each word's first ``length`` characters, or give 0 if it is shorter. Prefixes and words hash differently."""
        ends = self._starts + np.minimum(self._lengths, length)
        hashes = splitmix64(~(self._totals[ends] - self._totals[self._starts]))
        return Sequences(hashes * (self._lengths >= length), self._counts)
