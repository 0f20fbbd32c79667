"""Exact neighbor searches on the sphere that scale near-linearly even when points are densely clustered.

A fixed-size grid would compare every pair of points in a dense cell. Both searches instead refine the grid adaptively
in dense areas.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.geo import (
    AXES,
    grid_cell_sql,
    chord_km,
    distance_km_sql,
    cartesian_coordinates,
)
from caskbook.operators.joins import lookup_join
from caskbook.operators.ordered import OrderedGroups
from caskbook.sources.scratch import Scratch

# Maximum number of times the cell size is halved, enough to go from a kilometre to a micrometre.
_MAX_LEVEL = 30
# Floating-point tolerance for bounds used to prune candidates.
_TOLERANCE_KM = 1e-9
# Two cells with at most this many point pairs are compared by brute force.
DIRECT_PAIRS = 4_096

# Shifts and masks that move the 31 low bits of a number to the even bit positions.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def find_nearest_neighbors(points_df: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find the ``k`` nearest neighbors within ``radius_km`` of each point (``id``, ``lon``, ``lat``).

    Returns ``id``, ``rank``, ``neighbor`` and ``distance_km``; ties go to the smaller id. Points with identical
    coordinates share one search. Each search is limited to a radius known to contain enough points, on a grid whose
    cell size matches that radius.
    """
    scratch = Scratch(points_df.sparkSession)
    limit = k + 1
    sites_df = points_df.select("id", F.struct("lon", "lat").alias("site"))

    # Among points with identical coordinates, only those with the smallest ids can be nearest neighbors.
    id_window = Window.partitionBy("site").orderBy("id")
    lowest_ids_df = sites_df.withColumn("nth", F.row_number().over(id_window)).filter(
        F.col("nth") <= limit
    )
    targets = scratch.save(
        lowest_ids_df.select("*", "site.*").withColumns(cartesian_coordinates())
    )
    queries_df = _with_search_radius(targets.rows, k, radius_km).filter("nth = 1")
    queries = scratch.save(queries_df, levels=F.collect_set("level"))

    cell_size = f"({radius_km!r}D / pow(2, level))"
    probes_df = queries.rows
    for axis in AXES:
        cell_range = f"sequence(floor(({axis} - reach) / {cell_size}), floor(({axis} + reach) / {cell_size}))"
        probes_df = probes_df.withColumn(axis, F.explode(F.expr(cell_range)))
    grid_df = targets.rows.withColumn(
        "level", F.explode(F.lit(queries.metrics["levels"] or [0]))
    )
    candidates_df = (
        probes_df.select("site", "reach", "level", F.struct(*AXES).alias("cell"))
        .join(
            grid_df.selectExpr(
                "id", "site AS other", "level", f"{grid_cell_sql(cell_size)} AS cell"
            ),
            ["level", "cell"],
        )
        .withColumn("distance_km", F.expr(distance_km_sql("site", "other")))
        .filter(F.col("distance_km") <= F.least("reach", F.lit(radius_km)))
    )
    distance_window = Window.partitionBy("site").orderBy("distance_km", "id")
    nearest = (
        candidates_df.withColumn("nth", F.row_number().over(distance_window))
        .filter(F.col("nth") <= limit)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list(F.struct("distance_km", "id"))).alias("near"))
    )
    nearest = scratch.save(nearest)

    neighbors_sql = f"slice(filter(near, other -> other.id != id), 1, {k:d})"
    return (
        lookup_join(sites_df, nearest.rows, "site", size=nearest.size, spread="id")
        .selectExpr("id", f"posexplode({neighbors_sql}) AS (position, other)")
        .selectExpr(
            "id", "position + 1 AS rank", "other.id AS neighbor", "other.distance_km"
        )
    )


def _with_search_radius(targets_df: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Add ``reach``, a radius containing ``k`` neighbors but capped at ``radius_km``, and the matching grid ``level``.

    Any ``k`` other points give an upper bound. Adjacent points on a Z-order curve give a tight one.
    """
    morton_code = F.lit(0)
    for offset, (name, span) in enumerate([("lon", 360), ("lat", 180)]):
        bits = F.floor((F.col(name) / span + 0.5) * (2**31 - 1))
        for shift, mask in _BIT_SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask)
        morton_code = morton_code + F.shiftleft(bits, offset)
    z_order_df = targets_df.withColumn("z_order", morton_code)
    z_order_df, window = OrderedGroups(
        z_order_df, keys=[], order=["z_order", "lon", "lat", "id"]
    ).in_chunks(z_order_df)

    # The window frame includes the point itself, which is always the nearest.
    adjacent_df = z_order_df.withColumn(
        "beside", F.collect_list("site").over(window.rowsBetween(-2 * k, 2 * k))
    )
    kth_distance = f"get(array_sort(transform(beside, other -> {distance_km_sql('site', 'other')})), {k:d})"
    search_radius = F.least(F.expr(kth_distance), F.lit(radius_km)) + _TOLERANCE_KM
    level = F.least(
        F.greatest(F.floor(F.log2(radius_km / F.col("reach"))), F.lit(0)),
        F.lit(_MAX_LEVEL),
    )
    return adjacent_df.select(
        "site", "nth", *AXES, search_radius.alias("reach")
    ).withColumn("level", level.cast("int"))


def build_proximity_graph(
    points_df: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Build a compact graph with the same connected components as the radius graph of the points (``lon``, ``lat``).

    Returns the points with a ``cell`` column, and the edges (``a``, ``b``) between cells. Cells are small enough that
    all points in a cell are neighbors; two cells are connected if any of their points are. Where that check would take
    too many comparisons, both cells are subdivided, and subcells whose bounding boxes are too far apart are pruned.
    """
    scratch = Scratch(points_df.sparkSession)
    cell_size = (chord_km(radius_km) - _TOLERANCE_KM) / 3**0.5
    grid_df = points_df.withColumns(cartesian_coordinates()).withColumn(
        "cell", F.expr(grid_cell_sql(f"{cell_size!r}D"))
    )
    sites_df = scratch.save(
        grid_df.select(F.struct("lon", "lat").alias("site"), *AXES, "cell").distinct()
    ).rows

    squared_gap = " + ".join(
        f"pow(greatest(a.min_{k} - b.max_{k}, b.min_{k} - a.max_{k}, 0D), 2)"
        for k in AXES
    )
    boxes_in_range = F.sqrt(F.expr(squared_gap)) <= chord_km(radius_km) + _TOLERANCE_KM
    is_dense = F.col("a.size") * F.col("b.size") > DIRECT_PAIRS
    samples_in_range = F.expr(distance_km_sql("a.sample", "b.sample")) <= radius_km

    edge_dfs, pending_df = [], None
    for level in range(_MAX_LEVEL + 1):
        members_df = sites_df.withColumn(
            "part", F.expr(grid_cell_sql(f"{cell_size / 2**level!r}D"))
        )
        pairs_df = (
            _find_adjacent_cells(_compute_bounding_boxes(members_df))
            if pending_df is None
            else _split(pending_df, _compute_bounding_boxes(members_df))
        )
        needs_split = ~samples_in_range & is_dense & F.lit(level < _MAX_LEVEL)
        candidates = scratch.save(
            pairs_df.filter(boxes_in_range), open=F.count_if(needs_split)
        )

        verified_df = _filter_pairs_within_radius(
            candidates.rows.filter(~samples_in_range & ~needs_split),
            members_df,
            radius_km,
        )
        edge_dfs.append(
            candidates.rows.filter(samples_in_range)
            .unionByName(verified_df)
            .selectExpr("a.cell AS a", "b.cell AS b")
        )
        if not candidates.metrics["open"]:
            break
        edge_dfs[-1] = scratch.save(edge_dfs[-1].distinct()).rows
        has_edge = F.expr("a.cell = linked_a AND b.cell = linked_b")
        pending_df = candidates.rows.filter(needs_split).join(
            edge_dfs[-1].toDF("linked_a", "linked_b"), has_edge, "left_anti"
        )
    return grid_df.drop(*AXES), functools.reduce(DataFrame.unionByName, edge_dfs)


def _compute_bounding_boxes(members_df: DataFrame) -> DataFrame:
    """Return one ``box`` per subcell, with its site count, a sample site and its coordinate bounds."""
    bounds = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in AXES
        for agg_fn in (F.min, F.max)
    ]
    boxes_df = members_df.groupBy("cell", "part").agg(
        F.count("*").alias("size"), F.min("site").alias("sample"), *bounds
    )
    return boxes_df.select(F.struct("*").alias("box"))


def _find_adjacent_cells(boxes_df: DataFrame) -> DataFrame:
    """Return the unique pairs of cells at most two steps apart. The radius is less than two cell widths."""
    expanded_df = boxes_df.toDF("a")
    for axis in AXES:
        expanded_df = expanded_df.withColumn(
            axis, F.expr(f"explode(sequence(a.cell.{axis} - 2, a.cell.{axis} + 2))")
        )
    probes_df = expanded_df.select("a", F.struct(*AXES).alias("probe")).filter(
        "probe > a.cell"
    )
    return probes_df.join(boxes_df.toDF("b"), F.expr("probe = b.cell")).select("a", "b")


def _split(pairs_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Replace both boxes in each pair with their child boxes (at most eight each)."""
    parent_sql = (
        "struct("
        + ", ".join(f"shiftright(box.part.{axis}, 1) AS {axis}" for axis in AXES)
        + ")"
    )
    children_df = pairs_df.selectExpr("a.part AS parent_a", "b.part AS parent_b")
    for side in "ab":
        children_df = children_df.join(
            boxes_df.selectExpr(f"{parent_sql} AS parent_{side}", f"box AS {side}"),
            f"parent_{side}",
        )
    return children_df.select("a", "b")


def _filter_pairs_within_radius(
    pairs_df: DataFrame, members_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return each box pair once for every pair of their sites within ``radius_km``."""
    for side in "ab":
        sites_df = members_df.selectExpr(f"part AS part_{side}", f"site AS site_{side}")
        pairs_df = pairs_df.join(sites_df, F.expr(f"{side}.part = part_{side}"))
    return pairs_df.filter(
        F.expr(distance_km_sql("site_a", "site_b")) <= radius_km
    ).select("a", "b")
