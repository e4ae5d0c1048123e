"""SentencePiece encoding and decoding that matches the output of the sentencepiece library.

Rows are processed within their partitions, without a shuffle. Each task applies BPE merges once per distinct pre-token
and validates new results against the library after every batch, so an unsupported model fails instead of producing
wrong ids. All input columns are preserved unless an output column overwrites them. Duplicate rows are retained.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.batches import with_computed_columns
from staywatch.llm.columns import to_valid_utf8
from staywatch.llm.hashing import concat_ranges
from staywatch.llm.vocabulary import PreTokenCache, Vocabulary

_SLICE_SIZE = 2**21

# Python escapes each invalid UTF-8 byte as one of these surrogates, whereas sentencepiece emits U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    begin: bool = False,
    end: bool = True,
) -> DataFrame:
    """Tokenize the full text into ``token_ids``, optionally adding BOS and EOS ids. Null text is treated as empty."""
    encoder = _Encoder(vocabulary, begin, end)
    text = to_valid_utf8(text_column)
    return with_computed_columns(
        docs, text, "token_ids array<int>", lambda texts: [encoder(texts)], _SLICE_SIZE
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode arbitrary token id sequences into a ``decoded`` text column.

    A null sequence is treated as empty. Null and out-of-vocabulary ids decode as the unknown token.
    """
    decoder = _Decoder(vocabulary)
    ids = F.coalesce(ids_column, F.array()).cast("array<bigint>")
    return with_computed_columns(
        df, ids, "decoded string", lambda id_lists: [decoder(id_lists)]
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    begin: bool = False,
    end: bool = True,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to show the text that a model trained on the ids will see."""
    encoder = _Encoder(vocabulary, begin, end)
    decoder = _Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = encoder(texts)
        return ids, decoder(ids)

    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        "token_ids array<int>, decoded string",
        round_trip,
        _SLICE_SIZE,
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, begin: bool, end: bool):
        self.vocabulary = vocabulary
        self.begin, self.end = begin, end
        self.merged = PreTokenCache(self._merge)
        self.unchecked: dict[str, Sequence[int]] = {}
        self.library = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens, text_starts = self.vocabulary.pre_tokens(texts)
        pre_token_ids = self.merged(
            pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        )
        self._check()
        lengths = np.fromiter(map(len, pre_token_ids), np.int64, len(pre_token_ids))
        codes = pre_tokens.indices.to_numpy()
        flat_ids = np.fromiter(chain.from_iterable(pre_token_ids), np.int32)
        ids = flat_ids[
            concat_ranges((np.cumsum(lengths) - lengths)[codes], lengths[codes])
        ]
        offsets = np.concatenate([[0], np.cumsum(lengths[codes])])[text_starts]
        shift = np.arange(len(offsets))
        if self.begin:
            ids = np.insert(ids, offsets[:-1], self.vocabulary.begin_id)
            offsets = offsets + shift
        if self.end:
            ids = np.insert(ids, offsets[1:], self.vocabulary.end_id)
            offsets = offsets + shift
        return pa.ListArray.from_arrays(offsets, ids)

    def _merge(self, pre_token: str) -> Sequence[int]:
        self.unchecked[pre_token] = ids = self.vocabulary.merge(pre_token)
        return ids

    def _check(self) -> None:
        """Validate newly merged pre-tokens against sentencepiece. A NUL separates each from its dummy prefix space."""
        if self.library is None:
            self.library = self.vocabulary.library()
        prefix_ids, *expected = self.library.encode(
            [f"\0{text}" for text in ("", *self.unchecked)], num_threads=1
        )
        for (text, ids), expected_ids in zip(self.unchecked.items(), expected):
            if [*prefix_ids, *ids] != expected_ids:
                raise ValueError(
                    f"sentencepiece encodes {text[:80]!r} differently; the model isn't plain BPE"
                )
        self.unchecked.clear()


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        processor = vocabulary.library()
        self.unknown_id = processor.unk_id()
        bytes_by_id = {
            token_id: piece.encode() for piece, token_id in vocabulary.ids.items()
        }
        self.opens_with_blank = {
            token_id
            for token_id, piece in bytes_by_id.items()
            if piece.startswith(b" ")
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        bytes_by_id[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        self.spellings = [
            bytes_by_id.get(token_id, b"") for token_id in range(len(processor))
        ]

    def __call__(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        _, offsets_buffer, data = (
            pa.array(self.spellings, pa.large_binary()).take(ids).buffers()
        )
        byte_offsets, data = (
            np.frombuffer(offsets_buffer, np.int64, len(ids) + 1),
            data.to_pybytes(),
        )
        row_starts = id_lists.offsets.to_numpy()
        texts = []
        for start, end in pairwise(row_starts - row_starts[0]):
            # Control tokens produce no bytes, but a UTF-8 character cannot span one, so decode each side separately.
            is_control = byte_offsets[start:end] == byte_offsets[start + 1 : end + 1]
            boundaries = [
                byte_offsets[start],
                *byte_offsets[start:end][is_control],
                byte_offsets[end],
            ]
            text = "".join(_decode_utf8(data[lo:hi]) for lo, hi in pairwise(boundaries))
            has_dummy_prefix = (
                text and ids[start + is_control.argmin()] in self.opens_with_blank
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
