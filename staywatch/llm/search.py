"""Exact top-k inner-product search over integer vectors, using no-random-access (NRA) aggregation.

Queries and rows are hash-partitioned into blocks, and each task searches one row block for one query block. It builds
a sorted list per dimension and scans every list from both ends, since query weights can be positive or negative.
An unread component lies between the last two values read from its list, which gives lower and upper bounds on every
score. A query terminates as soon as no row outside its top k can outrank one inside it; the final scores of those k
rows are then computed from the rest of the lists. Early termination depends on the data: it happens quickly when a few
dimensions or rows dominate, and only near the end of the scan for uniformly distributed vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.sources.workspace import materialize_to_parquet

# Score bounds are checked when these fractions of each list remain unread.
_UNREAD_FRACTIONS = (1 / 4, 1 / 32, 0)
_QUERY_BATCH_SIZE = 32


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Null, non-finite and 64-bit overflow values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_cells: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, as ``query_id``, 1-based ``rank``, row id and ``score``.

    Both inputs must have integer ids and vectors. Ties are broken by the smaller id, and all rows are returned if there
    are fewer than ``k``. Rows and queries with a null id, vector or component are ignored. Shorter vectors are
    zero-padded. Duplicate rows count once, and queries with the same id share one ranking. Other columns are not read.
    A score that overflows 64 bits raises an error. Each block holds about ``block_cells`` vector components.
    """
    (queries, n_queries, query_dim), (rows, n_rows, row_dim) = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, rows)
    )
    block_size = max(1, block_cells // max(query_dim, row_dim, 2 * k))
    n_query_blocks, n_row_blocks = (
        max(1, math.ceil(count / block_size)) for count in (n_queries, n_rows)
    )
    n_tasks = min(
        n_query_blocks * n_row_blocks,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_tile(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ):
        first_tile = F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)) * stride
        tile = F.explode(
            F.sequence(
                first_tile,
                first_tile + (n_other_blocks - 1) * other_stride,
                F.lit(other_stride),
            )
        )
        # Set the partition count explicitly; otherwise AQE would coalesce these partitions based on their small size.
        return (
            df.withColumn("tile", tile).repartition(2 * n_tasks, "tile").groupBy("tile")
        )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(query_block, row_block.sort_by("id"), k, exclude_self)

    query_tiles = group_by_tile(queries, n_query_blocks, n_row_blocks, n_row_blocks, 1)
    row_tiles = group_by_tile(rows, n_row_blocks, 1, n_query_blocks, n_row_blocks)
    candidates = query_tiles.cogroup(row_tiles).applyInArrow(
        search_tile, "query_id bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return the distinct valid rows, their count and the maximum vector length."""
    df = df.select(
        F.col(id_column).cast("bigint"), F.col(vector_column).cast("array<bigint>")
    ).toDF("id", "vector")
    df = materialize_to_parquet(
        df.where(F.col("id").isNotNull() & F.forall("vector", F.isnotnull)).distinct()
    )
    count, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return df, count, max_dim or 0


def _search_block(
    queries: pa.Table, rows: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    results = [(np.empty(0, np.int64),) * 3]
    if len(queries) and len(rows):
        weights, vectors = _to_matrices(queries["vector"], rows["vector"])
        bounds = list(scan_sorted_lists(vectors))
        # Over-fetch so that ``k`` rows remain after excluding those with the query's own id.
        fetch_k = min(
            len(rows), k + exclude_self * np.unique_counts(row_ids).counts.max()
        )
        for start in range(0, len(weights), _QUERY_BATCH_SIZE):
            batch = weights[start : start + _QUERY_BATCH_SIZE]
            query_idx, row_idx, _ = aggregate_top_k(batch, bounds, fetch_k)
            scores = (batch[query_idx] * bounds[-1][row_idx, : vectors.shape[1]]).sum(1)
            results.append(
                (
                    query_ids[start + query_idx],
                    row_ids[row_idx],
                    scores.astype(np.int64),
                )
            )
    top_k = pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
    )
    return (
        top_k.filter(pc.not_equal(top_k["query_id"], top_k["id"]))
        if exclude_self
        else top_k
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert the query and row vectors to matrices, using the fastest dtype that keeps all sums exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    dim = max(1, *(length.max() for length in lengths))
    matrices = [np.zeros((len(column), dim), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(dim) < length[:, None]] = pc.list_flatten(column).to_numpy()
    abs_weights, abs_vectors = (np.abs(matrix, dtype=float) for matrix in matrices)
    max_magnitude = max(
        (abs_weights @ abs_vectors.max(0)).max(), abs_weights.max(), abs_vectors.max()
    )
    dtype = (
        np.float32
        if max_magnitude < 2**23
        else np.float64 if max_magnitude < 2**52 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def scan_sorted_lists(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """After each scan round, yield every row's per-component lower bounds followed by its upper bounds."""
    order = np.argsort(vectors, axis=0)
    sorted_lists = np.take_along_axis(vectors, order, 0)
    n_rows = len(vectors)
    seen = np.zeros_like(vectors)
    is_seen = np.zeros(vectors.shape, bool)
    prev_depth = 0
    for unread_fraction in _UNREAD_FRACTIONS:
        depth = math.ceil(n_rows * (1 - unread_fraction) / 2)
        for segment in (
            slice(prev_depth, depth),
            slice(n_rows - depth, n_rows - prev_depth),
        ):
            np.put_along_axis(seen, order[segment], sorted_lists[segment], 0)
            np.put_along_axis(is_seen, order[segment], True, 0)
        prev_depth = depth
        yield np.hstack(
            [
                np.where(is_seen, seen, sorted_lists[depth - 1]),
                np.where(is_seen, seen, sorted_lists[n_rows - depth]),
            ]
        )


def aggregate_top_k(
    weights: np.ndarray, bounds: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and row indices of each query's top ``k`` matches, and the number of scan rounds used."""
    positive = np.maximum(weights, 0)
    negative = np.minimum(weights, 0)
    lower_weights = np.hstack([positive, negative])
    upper_weights = np.hstack([negative, positive])
    active_queries = np.arange(len(weights))
    candidates = np.arange(len(bounds[0]))
    query_indices = []
    row_indices = []
    for round_bounds in bounds:
        round_bounds = (
            round_bounds
            if len(candidates) == len(round_bounds)
            else round_bounds[candidates]
        )
        lower, upper = (
            lower_weights[active_queries] @ round_bounds.T,
            upper_weights[active_queries] @ round_bounds.T,
        )
        threshold = np.partition(lower, -k, axis=1)[:, [-k]]
        # Break ties by row order: the tied row filling the last slot ranks k-th, and later rows must exceed the threshold.
        open_slots = k - np.count_nonzero(lower > threshold, axis=1)
        kth_idx = [
            np.flatnonzero(is_tied)[n_slots - 1]
            for is_tied, n_slots in zip(lower == threshold, open_slots)
        ]
        is_candidate = (upper > threshold) | (upper == threshold) & (
            np.arange(len(candidates)) <= np.array(kth_idx)[:, None]
        )
        is_done = np.count_nonzero(is_candidate, axis=1) == k
        query_idx, row_idx = np.nonzero(is_candidate[is_done])
        query_indices.append(active_queries[is_done][query_idx])
        row_indices.append(candidates[row_idx])
        active_queries = active_queries[~is_done]
        candidates = candidates[is_candidate[~is_done].any(0)]
        if not len(active_queries):
            break
    return (
        np.concatenate(query_indices),
        np.concatenate(row_indices),
        len(query_indices),
    )
