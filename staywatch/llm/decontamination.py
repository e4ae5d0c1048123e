"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

A short item and a long document that contains it have near-zero Jaccard similarity, so their MinHashes would rarely
collide. Items are therefore bucketed by shingle count, in powers of two, and for each bucket the documents are split
into windows no larger than its items. If a document contains a fraction t of an item's shingles, each hash function's
minimum over the item is also the minimum of some window with probability at least t / 2, regardless of document
length. Each collision yields a candidate pair, whose containment is then computed exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.projection import unique_column_name
from staywatch.llm.batches import with_computed_columns
from staywatch.llm.columns import to_valid_utf8
from staywatch.llm.hashing import (
    Sequences,
    Words,
    odd_hash_multipliers,
    find_sorted_indices,
    concat_ranges,
)
from staywatch.sources.workspace import materialize_to_parquet

_MATCHES_SCHEMA = "array<struct<item_id: bigint, containment: double>>"
_PREFILTER_SIZE = 2**18


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    text_column: str = "text",
    output_column: str = "benchmark_items",
    index_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add an array of ``item_id`` and ``containment`` for the ``items`` (``item_id``, ``text``) in each full text.

    Words are runs of letters and digits, so matching ignores case, punctuation and spacing. Containment is the
    fraction of an item's distinct word shingles present in the text, and must be at least ``threshold``. An item at
    the threshold is missed with probability at most ``miss_rate``. Text shorter than one shingle matches only text
    consisting of exactly the same words, and null or wordless text matches nothing. Items are deduplicated; ids may be
    null. The array is sorted. All input columns are preserved, except that an existing ``output_column`` is replaced.

    The index is sent to every task, so documents aren't shuffled. An index larger than ``index_bytes`` is split into
    shards of about that size, with one pass over the documents per shard.
    """
    num_hashes = math.ceil(math.log(miss_rate) / math.log(1 - threshold / 2))

    def to_shingle_sets(texts: pa.Array) -> Sequences:
        return Words.alphanumeric(texts).hashes().ngrams(shingle_words).distinct()

    items = items.select(
        F.col("item_id").cast("bigint"), to_valid_utf8("text").alias("text")
    ).distinct()
    items = with_computed_columns(
        items,
        F.col("text"),
        "shingles array<bigint>",
        lambda texts: [to_shingle_sets(texts).to_arrow()],
    )
    items = materialize_to_parquet(items.drop("text").where(F.size("shingles") > 0))
    total_bytes = items.agg(
        F.sum(F.size("shingles").cast("bigint") * 8 + num_hashes * 16)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / index_bytes)

    matches_column = unique_column_name("matches", docs)
    shard_column = unique_column_name("part_matches", docs)
    docs = docs.withColumn(matches_column, F.array().cast(_MATCHES_SCHEMA))
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_shards)) == shard
        ).toArrow()
        index = _BenchmarkIndex(shard_items, num_hashes)

        def search(texts: pa.Array, index: _BenchmarkIndex = index) -> list:
            return [index.matches(to_shingle_sets(texts), threshold)]

        docs = materialize_to_parquet(docs) if shard else docs
        docs = with_computed_columns(
            docs,
            to_valid_utf8(text_column),
            f"{shard_column} {_MATCHES_SCHEMA}",
            search,
        )
        docs = docs.withColumn(
            matches_column, F.concat(matches_column, shard_column)
        ).drop(shard_column)
    return (
        docs.withColumn(matches_column, F.sort_array(matches_column))
        .drop(output_column)
        .withColumnRenamed(matches_column, output_column)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``find_benchmark_items`` finds a match with the given options, preserving all columns."""
    matches_column = unique_column_name("benchmark_items", docs)
    return (
        find_benchmark_items(docs, items, output_column=matches_column, **options)
        .where(F.size(matches_column) == 0)
        .drop(matches_column)
    )


class _MinHashSizeBucket:
    """MinHash index of the items whose shingle count is in ``[window, 2 * window)``."""

    def __init__(self, window: int, shingle_sets: Sequences, multipliers: np.ndarray):
        self.window, self.factors = window, multipliers
        item_indices = np.flatnonzero(shingle_sets.counts // window == 1)
        bucket_sets = Sequences(
            shingle_sets.values[
                concat_ranges(
                    shingle_sets.starts[item_indices], shingle_sets.counts[item_indices]
                )
            ],
            shingle_sets.counts[item_indices],
        )
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(bucket_sets.values * multiplier, bucket_sets.starts)
                for multiplier in multipliers
            ]
        )
        order = np.argsort(minhashes)
        self.minima = minhashes[order]
        self.items = np.tile(item_indices, len(multipliers))[order]
        # Most windows match nothing, and this prefilter rejects them faster than a binary search.
        self.marks = (
            np.bincount(
                self.minima.view(np.int64) & _PREFILTER_SIZE - 1,
                minlength=_PREFILTER_SIZE,
            )
            > 0
        )

    def candidates(self, docs: Sequences) -> set[tuple[int, int]]:
        """Return (document, item) index pairs where the item shares a MinHash with one of the document's windows."""
        window_counts = -(-docs.counts // self.window)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = docs.starts[rows] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        # One column per window. A document's last window is padded with its last shingle.
        shingles = docs.values[
            np.minimum(
                starts + np.arange(self.window)[:, None], docs.offsets[rows + 1] - 1
            )
        ]
        minhashes = np.concatenate(
            [(shingles * multiplier).min(0) for multiplier in self.factors]
        )
        prefilter_hits = np.flatnonzero(
            self.marks.take(minhashes.view(np.int64) & _PREFILTER_SIZE - 1)
        )
        left, right = (
            np.searchsorted(self.minima, minhashes[prefilter_hits], side)
            for side in ("left", "right")
        )
        hit_rows = np.repeat(rows[prefilter_hits % max(len(rows), 1)], right - left)
        return set(
            zip(
                hit_rows.tolist(),
                self.items[concat_ranges(left, right - left)].tolist(),
            )
        )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, num_hashes: int):
        self.item_ids = items["item_id"].to_pylist()
        self.sets = shingle_sets = Sequences.from_arrow(
            items["shingles"].combine_chunks()
        )
        window_sizes = {
            1 << size.bit_length() - 1 for size in shingle_sets.counts.tolist()
        }
        self.classes = [
            _MinHashSizeBucket(window, shingle_sets, odd_hash_multipliers(num_hashes))
            for window in sorted(window_sizes)
        ]

    def matches(self, docs: Sequences, threshold: float) -> list[list[tuple]]:
        """Return, for each document, the id and exact containment of every candidate that meets the threshold."""
        results = [[] for _ in docs.counts]
        for bucket in self.classes:
            for row, item in bucket.candidates(docs):
                containment = np.mean(
                    find_sorted_indices(docs[row], self.sets[item]) >= 0
                )
                if containment >= threshold:
                    results[row].append((self.item_ids[item], containment))
        return results
