"""Market basket analysis. A basket is the set of items on one invoice."""

from __future__ import annotations

import functools
import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import invoice_number
from caskbook.operators.itemsets import Baskets, item_columns
from caskbook.operators.joins import lookup_join


def build_invoice_baskets(facts: DataFrame) -> Baskets:
    lines = facts.filter("item_number IS NOT NULL")
    return Baskets(
        lines.select(
            invoice_number().alias("basket"), F.col("item_number").alias("item")
        )
    )


def compute_pair_affinity(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute co-occurrence count, confidence and lift for item pairs that share at least ``min_baskets`` baskets."""
    baskets = build_invoice_baskets(facts)
    items, pairs = itertools.islice(baskets.frequent_sets(min_baskets), 2)
    pair_counts = pairs.rows.toDF("item_a", "item_b", "baskets_both")
    for side, other in ("ab", "ba"):
        item_counts = items.rows.toDF(f"item_{side}", f"baskets_{side}")
        pair_counts = lookup_join(
            pair_counts,
            item_counts,
            f"item_{side}",
            size=items.size,
            spread=f"item_{other}",
        )
    joint_count = F.col("baskets_both").cast("double")
    return pair_counts.select(
        "item_a",
        "item_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        (joint_count / F.col("baskets_a")).alias("confidence"),
        (
            joint_count
            * baskets.count
            / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        ).alias("lift"),
    )


def find_frequent_itemsets(
    facts: DataFrame,
    max_size: int = 4,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    baskets = build_invoice_baskets(facts)
    itemsets_by_size = baskets.frequent_sets(
        max(min_baskets, math.ceil(baskets.count * min_support))
    )
    levels = [
        itemsets.rows.withColumn("set_size", F.lit(size))
        for size, itemsets in enumerate(
            itertools.islice(itemsets_by_size, 1, max_size), start=2
        )
    ]
    combined = functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), levels
    )
    return combined.select(
        *item_columns(max_size), "set_size", F.col("baskets").alias("basket_count")
    )
