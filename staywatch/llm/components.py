"""Edge discovery within groups of any size, and connected components of the resulting graph."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.llm.batches import iter_slices
from staywatch.llm.joins import LookupTable
from staywatch.sources.workspace import materialize_to_parquet

# Maps a row index and candidate row indices to a mask of matching candidates. A matcher builds one from row payloads.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], EdgePredicate]

_EDGES_PER_FILE = 250_000

_PIVOT, _OPEN, _SETTLED = range(3)
_TILE_RESULT_SCHEMA = "group bigint, load double, root bigint, is_settled boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for every node that ``edges`` (pairs of ids) connect to a smaller id.

    ``component`` is the smallest reachable id. In each iteration a node takes its smallest neighbour as its parent,
    the edge to that parent is redirected to the grandparent, and all other edges move to the parents of their
    endpoints. Path lengths shrink geometrically and the edge count never grows. Each iteration is materialized to the
    shared workspace, with the file count sized to the data. Both sides of the joins are plain shuffles, so adaptive
    query execution can split the skewed partition of a high-degree node.
    """
    edges = materialize_to_parquet(_normalize_edges(edges, *map(F.col, edges.columns)))
    num_files = math.ceil(max(edges.count(), 1) / _EDGES_PER_FILE)
    while True:
        endpoints = edges.select(
            F.stack(F.lit(2), "high", "low", "low", F.lit(None)).alias("node", "parent")
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("parent"), F.count("*").alias("degree")
        )
        children = materialize_to_parquet(
            nodes.where("parent IS NOT NULL").coalesce(num_files)
        )
        parents = children.drop("degree")
        if children.where("degree > 1").isEmpty():
            return parents.toDF("id", "component")
        joined = edges.join(parents.toDF("high", "above_high"), "high")
        joined = joined.join(parents.toDF("low", "above_low"), "low", "left")
        src = F.when(F.col("low") == F.col("above_high"), F.col("high")).otherwise(
            F.col("above_high")
        )
        edges = materialize_to_parquet(
            _normalize_edges(joined, src, F.coalesce("above_low", "low")).coalesce(
                num_files
            )
        )


def _normalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.where(src != dst).select(*endpoints).distinct()


def find_edges_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges with the same connected components as all within-group pairs that ``matcher`` accepts.

    ``members`` has ``group``, ``id``, ``load`` (the fraction of a block that the member occupies) and ``centrality``;
    ``payloads`` has ``id`` and ``payload``. If an id has several payloads, both tables have additional integer key
    columns to distinguish them. Pairs are never materialized: a task returns one edge per member.

    A group whose total load exceeds 1 is split into blocks, each with a copy of its most central member, the pivot.
    Members connected to the pivot within their block are settled, since they all share a component. Only the remaining
    (open) members are then compared with the rest of the group, two blocks at a time. As a result, no match is missed,
    no task holds more than about two blocks, and a very large group of near-duplicates takes linear work.
    """
    member_key = F.struct(*_payload_key_columns(payloads))
    pivot = F.max_by(member_key, "centrality").alias("pivot")
    groups = members.groupBy("group").agg(_block_count(F.col("load"), "blocks"), pivot)
    split_groups = LookupTable(groups.where("blocks > 1"), "group")
    joined = split_groups.join(members, F.col("group"))
    is_pivot = member_key == F.col("pivot")
    block_id = F.coalesce(_block(payloads, "blocks"), F.lit(0))
    tiles = F.when(is_pivot, _index_sequence("blocks")).otherwise(F.array(block_id))
    role = F.when(is_pivot, _PIVOT).otherwise(_OPEN)
    edges = materialize_to_parquet(
        _find_tile_components(joined, tiles, role, payloads, matcher)
    )
    if split_groups.bytes:
        edges = edges.unionByName(
            _link_unresolved_members(
                edges.where("is_settled IS NOT NULL"), payloads, matcher
            )
        )
    return edges.select("id", "root")


def _link_unresolved_members(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare each block of open members with every other block in its group, open or settled."""
    is_settled = F.col("is_settled")
    load = F.col("load")
    members = members.drop("root").distinct()
    block_counts = _block_count(F.when(~is_settled, load), "open"), _block_count(
        F.when(is_settled, load), "rest"
    )
    groups = members.groupBy("group").agg(*block_counts)
    open_groups = LookupTable(
        groups.where("open > 0").withColumn("blocks", F.col("open") + F.col("rest")),
        "group",
    )
    block_id = F.when(is_settled, F.col("open") + _block(payloads, "rest")).otherwise(
        _block(payloads, "open")
    )
    other_blocks = F.when(is_settled, _index_sequence("open")).otherwise(
        F.array_remove(_index_sequence("blocks"), block_id)
    )
    tiles = F.transform(
        other_blocks,
        lambda other: F.least(block_id, other) * F.col("blocks")
        + F.greatest(block_id, other),
    )
    role = F.when(is_settled, _SETTLED).otherwise(_OPEN)
    return _find_tile_components(
        open_groups.join(members, F.col("group"), "inner"),
        tiles,
        role,
        payloads,
        matcher,
    )


def _block_count(load: Column, alias: str) -> Column:
    return F.ceil(F.sum(load)).alias(alias)


def _payload_key_columns(payloads: DataFrame) -> list[str]:
    return [name for name in payloads.columns if name != "payload"]


def _block(payloads: DataFrame, count_column: str) -> Column:
    return F.pmod(F.xxhash64(*_payload_key_columns(payloads)), F.col(count_column))


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _find_tile_components(
    members: DataFrame,
    tiles: Column,
    role: Column,
    payloads: DataFrame,
    matcher: Matcher,
) -> DataFrame:
    """Find each tile's components. Tiles with a pivot return all members; others only those linked to a smaller id."""
    key_columns = _payload_key_columns(payloads)

    def label_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            ids = batch["id"].to_numpy()
            roles = batch["role"].to_numpy()
            starts = _tile_start_offsets(batch)
            has_edge = matcher(batch["payload"])
            labels = np.arange(len(ids))
            for start, end in pairwise([*starts.tolist(), len(ids)]):
                labels[start:end] = start + _label_components(
                    ids[start:end], roles[start:end], start, has_edge
                )
            roots = ids.copy()
            np.minimum.at(roots, labels, ids)
            first_rows = np.repeat(starts, np.diff(starts, append=len(ids)))
            has_pivot = roles[first_rows] == _PIVOT
            is_settled = pa.array(labels == labels[first_rows], mask=~has_pivot)
            columns = {
                name: batch[name] for name in (*key_columns, "group", "load")
            } | {"root": roots[labels]}
            yield pa.record_batch(columns | {"is_settled": is_settled}).filter(
                has_pivot | (roots[labels] != ids)
            )

    tiled = members.select(
        "group",
        F.explode(tiles).alias("tile"),
        role.alias("role"),
        *key_columns,
        "load",
    )
    partitioned = tiled.join(payloads, key_columns).repartition("group", "tile")
    schema = ", ".join(
        [*(f"{name} bigint" for name in key_columns), _TILE_RESULT_SCHEMA]
    )
    return partitioned.sortWithinPartitions(
        "group", "tile", "role", *key_columns
    ).mapInArrow(label_tiles, schema)


def _label_components(
    ids: np.ndarray, roles: np.ndarray, offset: int, has_edge: EdgePredicate
) -> np.ndarray:
    """Return a component label for each member of a tile, skipping comparisons between already connected members."""
    num_unsettled = np.count_nonzero(roles != _SETTLED)
    labels = np.minimum(np.arange(len(roles)), num_unsettled)
    if roles[0] == _PIVOT:
        labels[ids == ids[0]] = 0
    for row in range(min(num_unsettled, len(roles) - 1)):
        candidates = (labels[row:] != labels[row]).nonzero()[0] + row
        if not len(candidates):
            break
        should_merge = np.zeros(len(roles), bool)
        should_merge[
            labels[candidates[has_edge(offset + row, offset + candidates)]]
        ] = True
        labels[should_merge[labels]] = labels[row]
    return labels


def _tile_start_offsets(batch: pa.RecordBatch) -> np.ndarray:
    groups = batch["group"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.concatenate(
            [[True], (groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1])]
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches without splitting a tile across batches."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["payload"]):
            chunk = batch[row_slice]
            last_start = _tile_start_offsets(chunk)[-1]
            if (
                last_start
                or pending
                and _tile_start_offsets(
                    pa.concat_batches([pending[-1][-1:], chunk[:1]])
                )[-1]
            ):
                yield pa.concat_batches([*pending, chunk[:last_start]])
                pending = []
            pending.append(chunk[last_start:])
    if pending:
        yield pa.concat_batches(pending)
