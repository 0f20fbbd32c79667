"""Link similar members within groups of any size without enumerating all pairs.

Each task compares the members of a tile (a whole group or a bounded subset of one) and returns only a star graph per
connected component. The most central member of a large group, its pivot, is replicated to all of the group's tiles.
Members connected to the pivot need not be compared with each other, so a large cluster of near duplicates takes one
pass. Only the remaining members are then compared with every tile, so no link is lost. The cost of that second pass
grows with their count times the group size, and is distributed over a proportional number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.arrays import iter_sorted_groups
from caskbook.llm.frames import StagingTables
from caskbook.operators.joins import lookup_join
from caskbook.session import get_shuffle_partitions
from caskbook.sources.scratch import MaterializedTable

TILE_ROWS = 512
TILE_BYTES = 2**20

_EDGES_PER_BATCH = 2**14

SimilarityFn = Callable[[pa.Array], np.ndarray]


class SpanningEdges(NamedTuple):
    """Edges from ``a`` to ``b``: ``stars`` link each group member to one leader, and ``bridges`` connect leaders."""

    stars: MaterializedTable
    bridges: DataFrame


def build_spanning_edges(
    members: DataFrame, similarity_fn: SimilarityFn, staging: StagingTables
) -> SpanningEdges:
    """Build edges with the same connected components as the graph of all similar pairs within each group.

    ``members`` has numeric ``group``, ``node`` and ``centrality`` columns and a string or binary ``payload``.
    ``similarity_fn`` maps an array of payloads to a symmetric boolean matrix.
    """
    members = staging.save(members.withColumn("tile_share", _tile_fraction())).rows
    groups = members.groupBy("group").agg(
        F.ceil(F.sum("tile_share")).alias("tiles"),
        F.max_by("node", "centrality").alias("pivot"),
    )
    large_groups = staging.save(groups.filter("tiles > 1"))
    members = lookup_join(
        members, large_groups.rows, "group", size=large_groups.size, spread="node"
    )

    num_tiles = F.coalesce("tiles", F.lit(1))
    is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
    cells = F.when(is_pivot, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        F.array(_tile_id(num_tiles))
    )
    tiled = members.select(
        "group",
        F.explode(cells).alias("cell"),
        is_pivot.alias("leads"),
        "node",
        "payload",
    )
    stars = staging.save(_build_star_edges(tiled, similarity_fn))
    if not large_groups.size:
        return SpanningEdges(stars, stars.rows.limit(0))
    linked = members.filter("tiles > 1").join(
        stars.rows.withColumnRenamed("a", "node"), ["group", "node"], "left"
    )
    return SpanningEdges(
        stars,
        staging.save(
            _build_star_edges(_build_tile_pairs(linked, staging), similarity_fn)
        ).rows,
    )


def _build_tile_pairs(members: DataFrame, staging: StagingTables) -> DataFrame:
    """Re-tile large groups, loose members first, and create a cell for each pairing of a loose tile with any tile.

    A member is loose if it is not connected to the pivot. Each member takes the id of its star's leader ``b``, so that
    only new edges are returned.
    """
    members = members.withColumn("leader", F.coalesce("b", "node"))
    is_loose = F.col("leader") != F.col("pivot")
    num_loose = F.col("loose_tiles")
    num_tiles = F.col("all_tiles")
    loose_tiles, connected_tiles = (
        F.ceil(F.sum(F.when(condition, F.col("tile_share")).otherwise(0)))
        for condition in (is_loose, ~is_loose)
    )
    tile_counts = (
        loose_tiles.alias("loose_tiles"),
        (loose_tiles + connected_tiles).alias("all_tiles"),
    )
    groups = members.groupBy("group").agg(*tile_counts)
    groups = staging.save(groups.filter(num_loose > 0))

    members = lookup_join(
        members, groups.rows, "group", size=groups.size, spread="node"
    ).filter(num_loose > 0)
    tile_id = F.when(is_loose, _tile_id(num_loose)).otherwise(
        num_loose + _tile_id(num_tiles - num_loose)
    )
    paired = members.withColumn(
        "other",
        F.explode(
            F.sequence(F.lit(0), F.when(is_loose, num_tiles).otherwise(num_loose) - 1)
        ),
    )
    cell = F.least(tile_id, "other") * num_tiles + F.greatest(tile_id, "other")
    return paired.select(
        "group",
        cell.alias("cell"),
        (~is_loose).alias("leads"),
        F.col("leader").alias("node"),
        "payload",
    )


def _tile_fraction() -> Column:
    return F.least(
        F.greatest(F.octet_length("payload") / TILE_BYTES, F.lit(1 / TILE_ROWS)),
        F.lit(1.0),
    )


def _tile_id(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)


def _build_star_edges(tiled: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    """Within each cell, emit an edge from each node ``a`` to the first node ``b`` of its connected component."""

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int, int]] = set()
        for (group, _), chunks in groupby(
            iter_sorted_groups(batches, "group", "cell"), itemgetter(0)
        ):
            cell = pa.concat_batches([chunk for _, chunk in chunks])
            nodes = cell["node"].to_numpy()
            leaders = nodes[_component_roots(similarity_fn(cell["payload"]))]
            edges.update(
                (group, a, b)
                for a, b in zip(nodes.tolist(), leaders.tolist(), strict=True)
                if a != b
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield _edges_to_batch(edges)
                edges.clear()
        yield _edges_to_batch(edges)

    partitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), "group", "cell"
    )
    sorted_df = partitioned.sortWithinPartitions(
        "group", "cell", F.desc("leads"), "node"
    )
    return sorted_df.mapInArrow(emit_edges, "group long, a long, b long")


def _edges_to_batch(edges: set[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(list(edges), np.int64).reshape(-1, 3).T),
        names=["group", "a", "b"],
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a small adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
