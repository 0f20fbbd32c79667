"""Store proximity analysis and entity resolution across store numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import is_non_empty, normalize_text, total
from caskbook.functions.geo import has_valid_coordinates, point_coordinates
from caskbook.operators.components import label_components
from caskbook.operators.joins import lookup_join
from caskbook.operators.neighbors import find_nearest_neighbors, build_proximity_graph
from caskbook.reports.dimensions import recency_sort_key
from caskbook.sources.scratch import materialize


def get_store_locations(facts: DataFrame) -> DataFrame:
    """Return each store's latest valid ``lon`` and ``lat``, with total ``dollars`` across all its rows."""
    # Locations repeat on every line, so aggregate before parsing them.
    locations = (
        facts.filter(is_non_empty("store_number"))
        .groupBy("store_number", "store_location")
        .agg(
            F.max(recency_sort_key()).alias("recency"),
            F.sum("sale_dollars").alias("dollars"),
        )
        .withColumns(point_coordinates("store_location"))
    )
    latest_position = F.max_by(
        F.struct("lon", "lat"), F.when(has_valid_coordinates(), F.col("recency"))
    )
    stores = locations.groupBy("store_number").agg(
        latest_position.alias("position"), total("dollars").alias("dollars")
    )
    return stores.filter("position IS NOT NULL").select(
        "store_number", "position.*", "dollars"
    )


def find_nearest_competitors(
    facts: DataFrame, k: int = 3, radius_km: float = 25.0
) -> DataFrame:
    """Find each store's ``k`` nearest other stores within ``radius_km``."""
    points = materialize(
        get_store_locations(facts).selectExpr("store_number AS id", "lon", "lat")
    ).rows
    neighbors = find_nearest_neighbors(points, k, radius_km)
    return neighbors.toDF(
        "store_number", "neighbor_rank", "neighbor_number", "distance_km"
    )


def cluster_trade_areas(facts: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Cluster stores into trade areas: connected components of the graph linking stores within ``radius_km``."""
    stores, edges = build_proximity_graph(
        materialize(get_store_locations(facts)).rows, radius_km
    )
    grouped = _with_component_totals(
        label_components(stores, "cell", edges, spread="store_number")
    )
    return grouped.toDF("store_number", "area_id", "area_stores", "area_sale_dollars")


def resolve_store_identities(facts: DataFrame) -> DataFrame:
    """Group store numbers into businesses by matching transitively on coordinates, or on zip code and address."""
    locations = facts.filter(is_non_empty("store_number")).groupBy(
        "store_number", "store_location", "zip_code", "address"
    )
    locations = materialize(locations.agg(F.sum("sale_dollars").alias("dollars"))).rows
    match_keys = locations.select(
        "store_number", F.explode(_identity_match_keys()).alias("trace")
    )

    # Linking each store to the smallest store number per match key gives the same components as linking all pairs.
    key_stats = match_keys.groupBy("trace").agg(
        F.min("store_number").alias("first_store"), F.count("*").alias("stores")
    )
    shared_keys = materialize(key_stats.filter("stores > 1"))
    joined = lookup_join(
        match_keys,
        shared_keys.rows,
        "trace",
        size=shared_keys.size,
        spread="store_number",
    )
    edges = joined.selectExpr("store_number AS a", "first_store AS b")

    stores = locations.groupBy("store_number").agg(total("dollars").alias("dollars"))
    grouped = _with_component_totals(
        label_components(stores, "store_number", edges, spread="store_number")
    )
    return grouped.toDF("store_number", "group_id", "group_size", "group_sale_dollars")


def _identity_match_keys() -> Column:
    """Return an array of a row's available match keys: its coordinates, and its zip code with normalized address."""
    point_key = F.struct(
        F.lit("").alias("zip_code"), F.col("store_location").alias("place")
    )
    address_key = F.struct("zip_code", normalize_text("address").alias("place"))
    has_point = F.col("store_location").startswith("POINT (")
    has_address = is_non_empty("zip_code") & (F.trim("address") != "")
    return F.array_compact(
        F.array(F.when(has_point, point_key), F.when(has_address, address_key))
    )


def _with_component_totals(stores: DataFrame) -> DataFrame:
    """Return each store with its component's smallest store number, store count and total sales."""
    members = materialize(stores.select("store_number", "component", "dollars")).rows
    components = members.groupBy("component").agg(
        F.min("store_number").alias("first_store"),
        F.count("*").alias("stores"),
        total("dollars").alias("total"),
    )
    components = materialize(components)
    joined = lookup_join(
        members,
        components.rows,
        "component",
        size=components.size,
        spread="store_number",
    )
    return joined.select("store_number", "first_store", "stores", "total")
