"""Count tokens per document without materializing the full token ID sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.batches import with_computed_columns
from staywatch.llm.columns import to_valid_utf8
from staywatch.llm.vocabulary import PreTokenCache, Vocabulary

_SLICE_SIZE = 2**22


def find_single_token_pieces(vocabulary: Vocabulary) -> list[str]:
    """Return the pieces that encode to a single token, verified by running BPE on each one.

    Being in the vocabulary is not sufficient: higher-scoring merges may preempt the ones that would form the piece.
    """
    return [
        piece
        for piece, token_id in vocabulary.ids.items()
        if vocabulary.merge(piece) == (token_id,)
    ]


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 4096,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each full text, without a shuffle.

    Pre-tokens known to encode to a single token skip BPE merging. BOS and EOS tokens are not counted, and
    special-token strings are treated as plain text. Null text is treated as empty and has no tokens. Input columns
    are preserved unless they share a name with an output column.
    """
    single_token_pieces = pa.array(
        find_single_token_pieces(vocabulary), pa.large_string()
    )
    token_count_cache = PreTokenCache(
        lambda pre_token: len(vocabulary.merge(pre_token))
    )

    def count_bytes_and_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, text_offsets = vocabulary.pre_tokens(texts)
        merge_indices = np.flatnonzero(
            pc.invert(pc.is_in(pre_tokens.dictionary, single_token_pieces))
        )
        token_counts = np.ones(len(pre_tokens.dictionary), np.int64)
        token_counts[merge_indices] = token_count_cache(
            pre_tokens.dictionary.take(merge_indices).to_numpy(zero_copy_only=False)
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(token_counts[pre_tokens.indices.to_numpy()])]
        )
        return pc.binary_length(texts).to_numpy(), np.diff(
            cumulative_counts[text_offsets]
        )

    counts_df = with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        "n_bytes bigint, n_tokens bigint",
        count_bytes_and_tokens,
        _SLICE_SIZE,
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
