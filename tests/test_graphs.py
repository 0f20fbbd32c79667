"""Test connected components, nearest neighbors and frequent itemsets against brute-force implementations."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

from caskbook.functions.geo import EARTH_RADIUS_KM
from caskbook.operators.components import label_components
from caskbook.operators.itemsets import Baskets
from caskbook.operators.neighbors import find_nearest_neighbors, build_proximity_graph
from tests.support import collect_rows


def compute_expected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def collect_components(node_labels: list[tuple]) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[str(label)].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def distance_km(a: tuple, b: tuple) -> float:
    (_, lon_a, lat_a), (_, lon_b, lat_b) = a, b
    lat_term, lon_term = (
        math.sin(math.radians(delta) / 2) ** 2
        for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def generate_geo_points() -> list[tuple]:
    """Generate sparse, dense and coincident points, plus clusters about 1 km apart, on the antimeridian and at a pole."""
    rng = random.Random(0)
    clusters = [
        (-93.0, 41.0, 1.0, 1.0),
        (-93.6, 41.6, 0.04, 0.04),
        (-93.6, 41.6, 0.0, 0.0),
        *((10.0, 50 + 0.00915 * step**1.02, 0.0001, 0.0001) for step in range(4)),
        (180.0, 0.0, 0.03, 0.03),
        (0.0, 89.98, 180.0, 0.02),
    ]
    coordinates = [
        (
            (lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
            lat + rng.uniform(-lat_jitter, lat_jitter),
        )
        for lon, lat, lon_jitter, lat_jitter in clusters
        for _ in range(25)
    ]
    return [
        (str(point_id), *lon_lat)
        for point_id, lon_lat in enumerate([*coordinates, (100.0, -40.0)])
    ]


def test_labels_components_of_chain_star_and_isolated_nodes(spark, any_size):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((100, leaf) for leaf in range(101, 150)),
        (150, 150),
        (151, 152),
        (152, 151),
    ]
    components_df = label_components(
        spark.range(155),
        "id",
        spark.createDataFrame(edges, "a long, b long"),
        spread="id",
    )
    assert collect_components(
        collect_rows(components_df, "id", "component")
    ) == compute_expected_components(range(155), edges)


def test_nearest_neighbors_match_brute_force(spark, any_size):
    points, expected = generate_geo_points(), []
    for point in points:
        candidates = sorted(
            (distance_km(point, other), other[0]) for other in points if other != point
        )
        expected += [
            (point[0], rank, neighbor_id)
            for rank, (distance, neighbor_id) in enumerate(candidates[:3], 1)
            if distance <= 25
        ]

    neighbors_df = find_nearest_neighbors(
        spark.createDataFrame(points, "id string, lon double, lat double"), 3, 25.0
    )
    assert collect_rows(neighbors_df, "id", "rank", "neighbor") == sorted(expected)


def test_proximity_graph_components_match_brute_force(spark, any_size):
    points = generate_geo_points()
    pairs_within_radius = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if distance_km(a, b) <= 1
    ]

    point_cells_df, edges_df = build_proximity_graph(
        spark.createDataFrame(points, "id string, lon double, lat double"), 1.0
    )
    node_labels = collect_rows(
        label_components(point_cells_df, "cell", edges_df, spread="id"),
        "id",
        "component",
    )
    assert collect_components(node_labels) == compute_expected_components(
        [point[0] for point in points], pairs_within_radius
    )


def test_frequent_itemsets_match_brute_force(spark, any_size):
    rng = random.Random(0)
    raw_baskets = [
        rng.choices("AAAABBBCCDDEFGH", k=rng.choice([1, 3, 4, 9])) for _ in range(120)
    ]
    raw_baskets += [[*"WXYZ", f"rare {i}"] for i in range(4)] + [
        ["only rare"],
        [*"ABCDEFGHIJKLMNOPQRSTUV"],
    ]
    lines = [
        (basket_id, item)
        for basket_id, items in enumerate(raw_baskets)
        for item in items
    ]

    baskets = Baskets(spark.createDataFrame(lines, "basket int, item string"))

    assert baskets.count == len(raw_baskets)
    for size, itemsets in zip(range(1, 5), baskets.frequent_sets(min_baskets=4)):
        support_counts = Counter(
            subset
            for items in raw_baskets
            for subset in itertools.combinations(sorted(set(items)), size)
        )
        assert collect_rows(itemsets.rows) == sorted(
            (*subset, count) for subset, count in support_counts.items() if count >= 4
        )
