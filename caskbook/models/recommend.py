"""Recommend items to each store based on its peer group: the stores that order a similar mix of categories.

Items are ranked once per peer group. If a store has bought n items, its top k new items must be within the first n + k
of its group's ranking. The result is therefore exact without cross joining stores with the full catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import is_non_empty
from caskbook.models.segments import category_profiles, cluster_profiles
from caskbook.operators.joins import lookup_join, with_join_hint
from caskbook.operators.ordered import OrderedGroups
from caskbook.operators.window import date_literal
from caskbook.session import get_shuffle_partitions
from caskbook.sources.scratch import MaterializedTable, Scratch

_STORE_ITEM_KEY = ["store_number", "item_number"]
# Smooth each group's purchase rates towards the global rates, using a prior worth this many average stores.
_PRIOR_STORES = 10
_CLUSTER_PASSES = 10
_POSITIONS_PER_BLOCK = 100


def recommend_items(
    facts: DataFrame, train_before: date, top_k: int = 10, num_peer_groups: int = 12
) -> DataFrame:
    """Recommend new items to each store with purchases before ``train_before``, with a ``bought_later`` flag.

    ``score`` is the probability that a peer with the same order count as this store carries the item.
    """
    scratch = Scratch(facts.sparkSession)
    sale_date = F.col("sale_date")
    is_purchase = (
        is_non_empty("store_number")
        & is_non_empty("item_number")
        & sale_date.isNotNull()
        & (F.col("bottles_sold") > 0)
    )
    purchases = facts.filter(is_purchase)
    is_training = sale_date < date_literal(train_before)
    store_items = purchases.groupBy(_STORE_ITEM_KEY).agg(
        F.bool_or(is_training).alias("owned"),
        F.bool_or(~is_training).alias("bought_later"),
    )
    store_items = scratch.save(store_items).rows
    purchased_items = store_items.filter("owned").select(_STORE_ITEM_KEY)

    stores = scratch.save(
        _assign_peer_groups(
            purchases.filter(is_training), purchased_items, num_peer_groups
        )
    )
    ranking = scratch.save(
        _rank_items(purchased_items, stores, num_peer_groups, scratch)
    )

    join_key = F.struct("segment", "position").alias("slot")
    candidate_positions = _with_positions(stores.rows, F.col("items") + top_k).select(
        "store_number", "orders", join_key
    )
    ranked_items = ranking.rows.select(join_key, "item_number", "rate")
    rank_window = Window.partitionBy("store_number").orderBy("slot.position")
    return (
        lookup_join(
            candidate_positions,
            ranked_items,
            "slot",
            size=ranking.size,
            spread="store_number",
        )
        .filter("item_number IS NOT NULL")
        .join(store_items, _STORE_ITEM_KEY, "left")
        .filter("owned IS NOT TRUE")
        .select(
            "store_number",
            F.row_number().over(rank_window).alias("item_rank"),
            "item_number",
            (-F.expm1(-F.col("rate") * F.col("orders"))).alias("score"),
            F.coalesce("bought_later", F.lit(False)).alias("bought_later"),
        )
        .filter(F.col("item_rank") <= top_k)
    )


def _with_positions(stores: DataFrame, max_position: Column) -> DataFrame:
    """Explode each store into ``position`` 1 to ``max_position``, splitting long ranges across tasks to avoid skew."""
    blocks = stores.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_BLOCK))),
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(stores.sparkSession), "store_number", "first"
    )
    positions = F.sequence(
        "first", F.least(F.col("first") + _POSITIONS_PER_BLOCK - 1, max_position)
    )
    return repartitioned.withColumn("position", F.explode(positions))


def _assign_peer_groups(
    purchases: DataFrame, purchased_items: DataFrame, num_peer_groups: int
) -> DataFrame:
    """Return each store's ``segment`` with its counts of ``orders`` and distinct ``items``."""
    lines = purchases.selectExpr(
        "store_number", "coalesce(category, '') AS category", "1 AS orders"
    )
    # Take square roots of the shares so a store's main category does not dominate the distance.
    profiles = category_profiles(lines, "orders").withColumn(
        "shares", F.transform("shares", F.sqrt)
    )
    stores = cluster_profiles(profiles, num_peer_groups, max_passes=_CLUSTER_PASSES)
    item_counts = purchased_items.groupBy("store_number").agg(
        F.count("*").alias("items")
    )
    return stores.selectExpr("store_number", "segment", "bigint(total) AS orders").join(
        item_counts, "store_number"
    )


def _rank_items(
    purchased_items: DataFrame,
    stores: MaterializedTable,
    num_peer_groups: int,
    scratch: Scratch,
) -> DataFrame:
    """Assign each item a ``position`` within each segment, by descending adoption ``rate`` per order."""
    items_with_segment = lookup_join(
        purchased_items,
        stores.rows,
        "store_number",
        size=stores.size,
        spread="item_number",
    )
    counts_by_segment = F.array(
        *(F.count_if(F.col("segment") == segment) for segment in range(num_peer_groups))
    )
    buyer_counts = items_with_segment.groupBy("item_number").agg(
        F.count("*").alias("all_buyers"), counts_by_segment.alias("buyers")
    )
    segment_stats = stores.rows.groupBy("segment").agg(
        F.count("*").alias("peers"), F.avg("orders").alias("usual_orders")
    )

    # A pseudocount of one non-buyer keeps the share below 1 and the rate finite.
    smoothed_buyers = F.col("buyers") + _PRIOR_STORES * F.col("all_buyers") / max(
        stores.size, 1
    )
    share = smoothed_buyers / (F.col("peers") + _PRIOR_STORES + 1)
    rates = (
        buyer_counts.selectExpr(
            "item_number", "all_buyers", "posexplode(buyers) AS (segment, buyers)"
        )
        .join(with_join_hint(segment_stats, num_peer_groups), "segment")
        .select(
            "segment",
            "item_number",
            (-F.log1p(-share) / F.col("usual_orders")).alias("rate"),
        )
    )
    rates = scratch.save(rates).rows.withColumn("descending", -F.col("rate"))
    return OrderedGroups(rates, ["segment"], ["descending", "item_number"]).number(
        rates, "position"
    )
