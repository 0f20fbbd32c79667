"""Frequent itemset mining with exact support counts.

Itemsets are extended one item at a time, and infrequent ones are pruned (Apriori; Agrawal and Srikant, "Fast Algorithms
for Mining Association Rules", 1994). Regular baskets are stored as short sorted arrays and enumerate their own
itemsets. A wide basket is never collected into one array. Its pairs are enumerated tile by tile as long as that is
cheaper than looking up every candidate in it. Its larger itemsets, and the pairs of an oversized basket, are counted by
candidate lookup, starting from each candidate's rarest item.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.operators.joins import lookup_join, many_to_many_join, with_join_hint
from caskbook.operators.ordered import OrderedGroups
from caskbook.session import get_shuffle_partitions
from caskbook.sources.scratch import MaterializedTable, Scratch

# A basket with more lines than this is considered wide.
MAX_BASKET_LINES = 512
# Pairs are always enumerated for baskets up to this multiple of MAX_BASKET_LINES.
_ALWAYS_LISTED = 4
_BASKETS_PER_TASK = 1_000_000


def item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


class Baskets:
    """Mine itemsets from the ``count`` baskets in ``lines`` (non-null ``basket`` and ``item``; duplicates allowed)."""

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self._scratch = Scratch(lines.sparkSession)
        is_wide = F.col("lines") > MAX_BASKET_LINES
        sizes = self._scratch.save(
            lines.groupBy("basket").agg(F.count("*").alias("lines")),
            wide=F.count_if(is_wide),
        )
        self._wide_baskets = sizes.rows.filter(is_wide)
        self._wide_count = sizes.metrics["wide"]
        self.count = sizes.size

    def frequent_sets(self, min_baskets: int) -> Iterator[MaterializedTable]:
        """Lazily yield the itemsets of size 1, 2 and so on that occur in at least ``min_baskets`` baskets.

        Each table has the columns ``item_1`` ... (items in ascending order) and ``baskets`` (the support count).
        """
        # Each ``itemsets_df`` row has an itemset, its basket's ``items`` and the ``position`` of its last item.
        baskets_df, wide_lines = self._split(self._without_rare_items(min_baskets))
        itemsets_df = baskets_df.withColumn("position", F.lit(0))
        frequent = None
        for item_cols in map(item_columns, itertools.count(1)):
            itemsets_df = _extend_itemsets(itemsets_df, item_cols)
            candidates_df = (
                _filter_frequent(itemsets_df, frequent, item_cols[1:])
                if len(item_cols) > 2
                else itemsets_df
            )
            counts_df = candidates_df.groupBy(*item_cols).count()
            if wide_lines:
                counts_df = self._add_wide_baskets(
                    counts_df, wide_lines, frequent, min_baskets
                )
            frequent = self._scratch.save(
                counts_df.filter(F.col("count") >= min_baskets).toDF(
                    *item_cols, "baskets"
                )
            )
            yield frequent
            if len(item_cols) > 1:
                itemsets_df = _filter_frequent(itemsets_df, frequent, item_cols)

    def _without_rare_items(self, min_baskets: int) -> DataFrame:
        """Filter out the lines of items that occur too rarely to be in any frequent itemset."""
        common_items = self._scratch.save(
            self._lines.groupBy("item").count().filter(F.col("count") >= min_baskets)
        )
        joined_df = lookup_join(
            self._lines,
            common_items.rows,
            "item",
            size=common_items.size,
            spread="basket",
        )
        return joined_df.filter("count IS NOT NULL").drop("count")

    def _split(self, lines: DataFrame) -> tuple[DataFrame, MaterializedTable | None]:
        """Return regular baskets as sorted ``items`` arrays, and the distinct lines of wide baskets, if any."""
        wide_lines = None
        if self._wide_count:
            joined_df = lookup_join(
                lines,
                self._wide_baskets,
                "basket",
                size=self._wide_count,
                spread="item",
            )
            wide_lines = self._scratch.save(
                joined_df.filter("lines IS NOT NULL").distinct()
            )
            lines = joined_df.filter("lines IS NULL")
        # Baskets are compute-heavy relative to their size in bytes, so set the partition count explicitly.
        num_partitions = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            self.count // _BASKETS_PER_TASK,
        )
        items = F.sort_array(F.collect_set("item")).alias("items")
        baskets_df = (
            lines.repartition(num_partitions, "basket")
            .groupBy("basket")
            .agg(items)
            .drop("basket")
        )
        return self._scratch.save(baskets_df).rows, wide_lines

    def _add_wide_baskets(
        self,
        counts_df: DataFrame,
        wide_lines: MaterializedTable,
        prev_frequent: MaterializedTable | None,
        min_baskets: int,
    ) -> DataFrame:
        """Add the support from wide baskets to the counts of all potentially frequent itemsets."""
        item_cols = counts_df.columns[:-1]
        lines = wide_lines.rows
        if len(item_cols) == 1:
            return _increment_counts(counts_df, lines.select("item"))
        if len(item_cols) > 2:
            return _increment_counts(
                counts_df,
                self._look_up(
                    _generate_candidates(prev_frequent, item_cols), wide_lines
                ),
            )

        regular_counts = self._scratch.save(counts_df)
        is_oversized = F.col("lines") > max(
            math.isqrt(2 * regular_counts.size), _ALWAYS_LISTED * MAX_BASKET_LINES
        )
        counts_df = _increment_counts(
            regular_counts.rows, _generate_tiled_pairs(lines.filter(~is_oversized))
        )
        oversized = self._scratch.save(lines.filter(is_oversized))
        if not oversized.size:
            return counts_df
        counts_df = self._scratch.save(counts_df).rows
        candidates_df = (
            counts_df.select(*item_cols)
            .union(_generate_tiled_pairs(_prefix_filter(oversized.rows, min_baskets)))
            .distinct()
        )
        return _increment_counts(counts_df, self._look_up(candidates_df, oversized))

    def _look_up(self, candidates_df: DataFrame, lines: MaterializedTable) -> DataFrame:
        """Return each candidate itemset once per basket in ``lines`` that contains all of its items."""
        item_cols = candidates_df.columns
        basket_items_df = lines.rows.select("basket", "item")
        support = self._scratch.save(basket_items_df.groupBy("item").count())
        candidates_df = self._scratch.save(candidates_df).rows.withColumn(
            "spread", F.xxhash64(*item_cols)
        )
        for name in item_cols:
            support_df = support.rows.toDF(name, f"{name}_baskets")
            candidates_df = lookup_join(
                candidates_df, support_df, name, size=support.size, spread="spread"
            ).dropna()

        item_counts = F.array(
            *(
                F.expr(f"struct({name}_baskets AS baskets, {name} AS item)")
                for name in item_cols
            )
        )
        by_rarity = F.sort_array(item_counts)["item"]
        matches_df = candidates_df.select(
            *item_cols, by_rarity.alias("by_rarity"), by_rarity[0].alias("item")
        )
        matches_df = many_to_many_join(
            matches_df, basket_items_df, ["item"], size=lines.size
        )
        for i in range(1, len(item_cols)):
            matches_df = matches_df.withColumn("item", F.col("by_rarity")[i])
            matches_df = matches_df.join(
                with_join_hint(basket_items_df, lines.size),
                ["basket", "item"],
                "left_semi",
            )
        return matches_df.select(*item_cols)


def _increment_counts(counts_df: DataFrame, itemsets_df: DataFrame) -> DataFrame:
    """Increment each itemset's count once per occurrence in ``itemsets_df``."""
    combined_df = counts_df.union(itemsets_df.withColumn("count", F.lit(1)))
    return combined_df.groupBy(*counts_df.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def _extend_itemsets(itemsets_df: DataFrame, item_cols: list[str]) -> DataFrame:
    """Extend each itemset with each subsequent item in its basket."""
    *prefix_cols, last_col = item_cols
    next_positions = "explode(sequence(position + 1, size(items))) AS position"
    extended_df = itemsets_df.filter("position < size(items)").selectExpr(
        *prefix_cols, "items", next_positions
    )
    return extended_df.withColumn(last_col, F.element_at("items", F.col("position")))


def _filter_frequent(
    df: DataFrame, frequent: MaterializedTable, item_cols: list[str]
) -> DataFrame:
    """Keep the rows whose ``item_cols`` form a frequent itemset."""
    return df.join(
        with_join_hint(frequent.rows.drop("baskets").toDF(*item_cols), frequent.size),
        item_cols,
        "left_semi",
    )


def _generate_candidates(
    frequent: MaterializedTable, item_cols: list[str]
) -> DataFrame:
    """Generate the next-size itemsets whose subsets without the first, second or last item are all ``frequent``."""
    itemsets_df = frequent.rows.drop("baskets")
    joined_df = many_to_many_join(
        itemsets_df.toDF(*item_cols[:-1]),
        itemsets_df.toDF(*item_cols[1:]),
        item_cols[1:-1],
        size=frequent.size,
    )
    return _filter_frequent(joined_df, frequent, [item_cols[0], *item_cols[2:]]).select(
        *item_cols
    )


def _prefix_filter(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Keep the lines needed to enumerate every pair that is frequent within these baskets alone.

    Both items of such a pair occur in at least ``min_baskets - 1`` baskets larger than the smallest one they share, so
    that many of each item's largest baskets can be skipped (the prefix filter used in similarity joins). A single
    oversized basket therefore yields no candidates.
    """
    lines = lines.withColumn("negated_lines", -F.col("lines"))
    largest_first = OrderedGroups(lines, ["item"], ["negated_lines", "basket"])
    return largest_first.number(lines, "nth").filter(F.col("nth") >= min_baskets)


def _generate_tiled_pairs(lines: DataFrame) -> DataFrame:
    """Generate each basket's item pairs by splitting it into small tiles and distributing tile pairs across tasks."""
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("lines") / MAX_BASKET_LINES)).alias(
        "tile"
    )
    tiles_df = lines.groupBy("basket", tile).agg(F.collect_list("item").alias("items"))
    other_tiles_df = tiles_df.toDF("basket", "other_tile", "others")
    tile_pairs_df = tiles_df.join(other_tiles_df.hint("merge"), "basket").filter(
        "tile <= other_tile"
    )
    # Repartition explicitly: sizing partitions by bytes would put all tiles in one task.
    repartitioned_df = tile_pairs_df.repartition(
        num_partitions, "basket", "tile", "other_tile"
    )
    pairs_df = repartitioned_df.withColumn("item", F.explode("items")).withColumn(
        "other", F.explode("others")
    )
    unique_pairs_df = pairs_df.filter("tile < other_tile OR item < other")
    return unique_pairs_df.selectExpr(
        "least(item, other) AS item_1", "greatest(item, other) AS item_2"
    )
