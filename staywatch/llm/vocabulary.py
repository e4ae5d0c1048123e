"""Pre-tokenization and byte-pair encoding (BPE) with a SentencePiece vocabulary."""

import heapq
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece represents a space with this character, and treats it as a space in input text.
_SPACE_MARKER = "▁"

# A model that encodes this text unchanged is assumed to apply no normalization.
_NORMALIZATION_PROBE = " A  ﬁ\t é "

# Cache capacity is measured in characters. Each entry costs its pre-token's length plus a fixed overhead.
_CACHE_CAPACITY = 12_000_000
_ENTRY_OVERHEAD = 20


class Vocabulary:
    """Vocabulary of a BPE model with byte fallback and no normalization. Other model types are rejected."""

    def __init__(self, model_file: str | None = None):
        """Load a model file, defaulting to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory."""
        self.model = Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = self.library()
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        ]
        self.ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in regular_ids
        }
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self.ids.items()
        }
        if not all(map(processor.is_byte, self.byte_ids)) or list(
            self.merge(f" {_NORMALIZATION_PROBE}")
        ) != processor.encode(_NORMALIZATION_PROBE):
            raise ValueError(
                "the model must be BPE with byte fallback and a leading blank, and normalise nothing"
            )
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self._may_join[piece_bytes[:-1], piece_bytes[1:]] = True

    def library(self) -> SentencePieceProcessor:
        """Return a ``SentencePieceProcessor`` for this model."""
        return SentencePieceProcessor(model_proto=self.model)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into independently encodable pre-tokens, and return them with each text's start offset.

        Texts are split between characters whose adjoining bytes are never adjacent in any piece, so no merge can
        cross a boundary. As in SentencePiece, a space is prepended to every non-empty text.
        """
        encoded_texts = [
            f" {text}".replace(_SPACE_MARKER, " ").encode() if text else b""
            for text in texts.to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, encoded_texts)])
        data = np.frombuffer(b"".join(encoded_texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pc.dictionary_encode(segments), np.searchsorted(boundaries, text_offsets)

    def merge(self, text: str) -> tuple[int, ...]:
        """Encode a pre-token to token IDs by applying BPE merges, in O(n log n) time.

        Symbols start as single characters. A priority queue holds the adjacent pairs that form a piece, ordered by
        best score and then leftmost position. Each merge pushes the pairs formed with its two neighbours; entries
        invalidated by an earlier merge are skipped. Out-of-vocabulary characters fall back to byte tokens.
        """
        get_cost, length = self._costs.get, len(text)
        # ``ends[start]`` is the end offset of the symbol at ``start``, or 0 once it is merged into the previous symbol.
        ends = list(range(1, length + 2))
        prev_starts = list(range(-1, length))
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(text[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (cost, prev_starts[start], start, end))
            if end < length and (cost := get_cost(text[start : ends[end]])) is not None:
                heapq.heappush(heap, (cost, start, end, ends[end]))
        ids, start = [], 0
        while start < length:
            symbol, start = text[start : ends[start]], ends[start]
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.byte_ids[byte] for byte in symbol.encode())
        return tuple(ids)


class PreTokenCache:
    """Per-task cache of results keyed by pre-token. It is cleared once it exceeds its capacity, ``room``.

    Entries are weighted by length, because text with no split points, such as a gene sequence, is one long pre-token.
    """

    def __init__(
        self, compute_fn: Callable[[str], object], room: int = _CACHE_CAPACITY
    ):
        self._work_out = compute_fn
        self._known: dict[str, object] = {}
        self._room, self._used = room, 0

    def __call__(self, pre_tokens: Sequence[str]) -> list:
        cache = self._known
        if self._used > self._room:
            cache.clear()
            self._used = 0
        return [cache.get(text) or self._learn(text) for text in pre_tokens]

    def _learn(self, text: str) -> object:
        self._used += len(text) + _ENTRY_OVERHEAD
        return self._known.setdefault(text, self._work_out(text))
