"""Connected components by iterative graph contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This shrinks any graph by a
constant factor, so even a long chain converges in a logarithmic number of progressively cheaper iterations (Lacki,
Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). Each iteration is materialized
to scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.operators.joins import can_broadcast, lookup_join
from caskbook.sources.scratch import MaterializedTable, Scratch

# Maximum number of broadcast joins chained in one query plan before the result is materialized.
_JOINS_PER_PLAN = 6


def label_components(
    df: DataFrame, node_column: str, edges: DataFrame, *, spread: str
) -> DataFrame:
    """Add ``component`` to ``df``: a representative node of the connected component containing ``node_column``.

    ``edges`` holds undirected edges in columns ``a`` and ``b``. An isolated node is its own component. ``spread`` is
    a high-cardinality column of ``df``.
    """
    scratch = Scratch(df.sparkSession)
    labelled = df.withColumn("component", F.col(node_column))
    remaining_edges = scratch.save(_simplify_edges(edges))
    iteration = 0
    while remaining_edges.size:
        iteration += 1
        leaders = scratch.save(_select_leaders(remaining_edges.rows, seed=iteration))
        remaining_edges = scratch.save(
            _simplify_edges(
                _relabel(
                    _relabel(remaining_edges.rows, "a", leaders, "b"), "b", leaders, "a"
                )
            )
        )
        labelled = _relabel(labelled, "component", leaders, spread)
        if iteration % _JOINS_PER_PLAN == 0 or not can_broadcast(leaders.size):
            labelled = scratch.save(labelled).rows
    return labelled


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = f"least(struct(xxhash64({seed}, a) AS draw, a AS id), struct(xxhash64({seed}, b) AS draw, b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS lower"
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("_leader"))


def _relabel(
    df: DataFrame, column: str, leaders: MaterializedTable, spread: str
) -> DataFrame:
    leader_lookup = leaders.rows.withColumnRenamed("node", column)
    joined = lookup_join(df, leader_lookup, column, size=leaders.size, spread=spread)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
