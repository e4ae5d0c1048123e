"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature stores 8 bits from each of 192 MinHash values of a document's word shingles. Documents with Jaccard
similarity J differ in about ``1 - J`` of these symbols. Signatures are split into m chunks. By the pigeonhole
principle, two signatures that differ in fewer than 2m symbols have a chunk with at most one mismatch. Each chunk is
therefore indexed once per symbol position, with that symbol masked out, so that all such pairs share an index key.

Documents connected by close signatures form a candidate cluster. Edges are then verified within each cluster using the
full shingle sets. At a threshold of 0.8, a pair with exactly that similarity falls outside the guaranteed Hamming
distance about once in 100,000 times, and a pair at 0.85 less than once in a billion.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.batches import with_computed_columns
from staywatch.llm.columns import to_valid_utf8
from staywatch.llm.components import (
    Matcher,
    connected_components,
    find_edges_within_groups,
)
from staywatch.llm.hashing import (
    Sequences,
    Words,
    splitmix64,
    odd_hash_multipliers,
    concat_ranges,
)
from staywatch.llm.joins import LookupTable
from staywatch.operators.skew import hot_key_test
from staywatch.sources.workspace import materialize_to_parquet

_SIGNATURE_LENGTH = 192
_MAX_FALSE_NEGATIVE_RATE = 2e-5
_SHINGLES_PER_BLOCK = 2**19


def choose_signature_layout(threshold: float) -> tuple[int, int]:
    """Return (chunk count, symbols per chunk) for the widest chunks that meet the false negative limit at ``threshold``."""
    p_mismatch = (1 - threshold) * 255 / 256
    for chunk_width in range(8, 2, -1):
        n_chunks = _SIGNATURE_LENGTH // chunk_width
        size = n_chunks * chunk_width
        tail_probs = (
            math.comb(size, n) * p_mismatch**n * (1 - p_mismatch) ** (size - n)
            for n in range(2 * n_chunks, size + 1)
        )
        if sum(tail_probs) <= _MAX_FALSE_NEGATIVE_RATE:
            return n_chunks, chunk_width
    raise ValueError(
        f"a threshold of {threshold} is too low for signatures of {_SIGNATURE_LENGTH} symbols"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split into words on ASCII whitespace, with A-Z lowercased, and represented as a set of shingles compared by
    64-bit hash. A text with fewer than ``shingle_words`` words forms a single shingle. Two texts share an edge if their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that document is kept. Null text and text without words have an empty set and no edges. Rows with the same id are
    treated as one document, with the edges of all their texts. Rows with a null id have no edges or component and are
    kept. Other columns are not read. Groups of more than ``block_rows`` documents are split across tasks.
    """
    n_chunks, chunk_width = choose_signature_layout(threshold)
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        to_valid_utf8(text_column).alias("text"),
    )

    def to_shingle_sets(batch: pa.Array) -> Sequences:
        return Words.between_blanks(batch).hashes().ngrams(shingle_words).distinct()

    def compute_sketches(batch: pa.Array) -> tuple:
        shingle_sets = to_shingle_sets(batch)
        fingerprints = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        return (
            shingle_sets.counts,
            fingerprints,
            _compute_signatures(shingle_sets, n_chunks, chunk_width).to_arrow(),
        )

    schema = "n_shingles bigint, fingerprint binary, payload array<bigint>"
    sketches = materialize_to_parquet(
        with_computed_columns(texts, F.col("text"), schema, compute_sketches).drop(
            "text"
        )
    )
    originals, exact_duplicates = _split_exact_duplicates(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
    )
    duplicate_ids = LookupTable(
        sketches.groupBy("id").count().where("count > 1").select("id"), "id"
    )

    signatures = _disambiguate_duplicate_ids(
        originals.select("id", "payload"), duplicate_ids
    )
    candidates = materialize_to_parquet(candidate_groups(signatures, chunk_width))
    buckets = candidates.withColumn("load", F.lit(1 / block_rows))
    hamming_matcher = _make_distance_matcher(2 * n_chunks - 1)
    clusters = connected_components(
        find_edges_within_groups(buckets, signatures, hamming_matcher)
    )

    # A source text shares more of its index keys than its modified copies do, which makes it the best pivot.
    centralities = candidates.groupBy("id").agg(F.sum("centrality").alias("centrality"))
    members = clusters.select(
        F.explode(F.array("id", "component")).alias("id"),
        F.col("component").alias("group"),
    )
    member_texts = LookupTable(members.distinct().join(centralities, "id"), "id").join(
        texts, F.col("id"), "inner"
    )
    shingled = with_computed_columns(
        member_texts,
        F.col("text"),
        "payload array<bigint>",
        lambda batch: [to_shingle_sets(batch).to_arrow()],
    )
    load = F.greatest(
        F.least(F.size("payload") / _SHINGLES_PER_BLOCK, F.lit(0.5)),
        F.lit(1 / block_rows),
    )
    shingled = materialize_to_parquet(
        shingled.drop("text").where(F.size("payload") > 0).withColumn("load", load)
    )
    shingled = _disambiguate_duplicate_ids(shingled, duplicate_ids)
    edges = find_edges_within_groups(
        shingled.drop("payload"),
        shingled.drop("group", "load", "centrality"),
        _similar(threshold),
    )

    grouped = LookupTable(
        connected_components(edges.union(exact_duplicates)), "id"
    ).join(sketches, F.col("id"))
    component_id = F.coalesce("component", "id").alias("component_id")
    is_kept = F.isnull("component").alias("kept")
    return grouped.select(
        F.col("id").alias(id_column), "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept with the same options, preserving all columns."""
    dropped_ids = (
        near_duplicate_groups(docs, id_column=id_column, **options)
        .where("NOT kept")
        .select(id_column)
    )
    return LookupTable(dropped_ids, id_column).join(
        docs, F.col(id_column).cast("bigint"), "left_anti"
    )


def _compute_signatures(
    shingle_sets: Sequences, n_chunks: int, chunk_width: int
) -> Sequences:
    """Compute each set's signature as ``n_chunks`` integers, each packing ``chunk_width`` one-byte symbols."""
    non_empty = np.flatnonzero(shingle_sets.counts)
    shingles = shingle_sets.values.astype(np.uint32)
    starts = shingle_sets.starts[non_empty]
    min_hashes = np.zeros((n_chunks * chunk_width, len(shingle_sets.counts)), np.uint64)
    for row, multiplier in zip(
        min_hashes, odd_hash_multipliers(len(min_hashes)).astype(np.uint32)
    ):
        row[non_empty] = np.minimum.reduceat(shingles * multiplier, starts)
    symbols = np.zeros((len(shingle_sets.counts), n_chunks, 8), np.uint8)
    symbols[..., :chunk_width] = (
        splitmix64(min_hashes).astype(np.uint8).T.reshape(-1, n_chunks, chunk_width)
    )
    return Sequences(
        symbols.view("<u8").ravel(), np.full(len(shingle_sets.counts), n_chunks)
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch for each distinct shingle set, and (``id``, ``original``) pairs for the duplicates."""
    fingerprint_counts = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("rows")
    )
    joined = LookupTable(
        fingerprint_counts.where("rows > 1").drop("rows"), "fingerprint"
    ).join(sketches, F.col("fingerprint"))
    is_original = F.coalesce("original", "id") == F.col("id")
    return joined.where(is_original), joined.where(~is_original).select(
        "id", "original"
    )


def _disambiguate_duplicate_ids(df: DataFrame, duplicate_ids: LookupTable) -> DataFrame:
    """If any id is duplicated, deduplicate its rows and add a ``variant`` key for each distinct ``payload``.

    Joining on the id alone would produce a cross product for each duplicated id. Only those rows are shuffled.
    """
    if not duplicate_ids.bytes:
        return df
    unique_df, duplicate_df = (
        duplicate_ids.join(df, F.col("id"), how) for how in ("left_anti", "left_semi")
    )
    duplicate_df = materialize_to_parquet(
        duplicate_df.distinct().withColumn("variant", F.xxhash64("payload"))
    )
    return duplicate_df.unionByName(unique_df.withColumn("variant", F.lit(0)))


def candidate_groups(signatures: DataFrame, chunk_width: int) -> DataFrame:
    """Assign signatures that share an index key to a common ``group``, keeping all columns except ``payload``.

    Near-duplicates share most of their keys, so buckets with the same minimum id are merged and compared only once.
    ``centrality`` counts a member's buckets within the group. Hot keys are aggregated map-side and never sorted.
    """
    symbol_masks = F.lit(
        (~(np.int64(0xFF) << 8 * np.arange(chunk_width))).tolist()
    ).cast("array<bigint>")
    member_cols = signatures.drop("payload").columns
    chunks = signatures.select(
        *member_cols, F.posexplode("payload").alias("place", "chunk")
    )
    masked = chunks.withColumn("mask", F.explode(symbol_masks))
    keys = masked.select(
        F.xxhash64("place", "mask", F.col("chunk").bitwiseAND(F.col("mask"))).alias(
            "key"
        ),
        *member_cols,
    )
    is_hot = hot_key_test(keys, ["key"])
    key_window = Window.partitionBy("key")
    cold_keys = keys if is_hot is None else keys.where(~is_hot)
    bucketed = cold_keys.withColumns(
        {
            "group": F.min("id").over(key_window),
            "sharers": F.count("*").over(key_window),
        }
    )
    candidates = bucketed.where("sharers > 1").select("group", *member_cols)
    if is_hot is not None:
        # Safe to broadcast because the number of hot keys has a fixed upper bound.
        hot_key_groups = F.broadcast(
            keys.where(is_hot).groupBy("key").agg(F.min("id").alias("group"))
        )
        candidates = candidates.union(
            keys.join(hot_key_groups, "key").select("group", *member_cols)
        )
    return candidates.groupBy("group", *member_cols).agg(
        F.count("*").alias("centrality")
    )


def _make_distance_matcher(max_distance: int) -> Matcher:
    def matcher(signatures: pa.Array):
        symbols = (
            signatures.flatten().to_numpy().view(np.uint8).reshape(len(signatures), -1)
        )
        return (
            lambda pivot, candidates: (symbols[candidates] != symbols[pivot]).sum(
                1, np.uint8
            )
            <= max_distance
        )

    return matcher


def _similar(threshold: float) -> Matcher:
    def matcher(shingle_lists: pa.Array):
        shingle_sets = Sequences.from_arrow(shingle_lists)
        encoded = shingle_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_pivot = np.zeros(len(encoded.dictionary), bool)

        def is_similar(pivot: int, candidates: np.ndarray) -> np.ndarray:
            pivot_codes = codes[
                shingle_sets.offsets[pivot] : shingle_sets.offsets[pivot + 1]
            ]
            sizes = shingle_sets.counts[candidates]
            in_pivot[pivot_codes] = True
            is_shared = in_pivot[
                codes[concat_ranges(shingle_sets.starts[candidates], sizes)]
            ]
            in_pivot[pivot_codes] = False
            intersection_sizes = np.add.reduceat(
                is_shared, np.cumsum(sizes) - sizes, dtype=np.int32
            )
            return (
                intersection_sizes / (len(pivot_codes) + sizes - intersection_sizes)
                >= threshold
            )

        return is_similar

    return matcher
