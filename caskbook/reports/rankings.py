"""Sales rankings, market shares and subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import (
    WHOLE_NUMBER_TYPE,
    is_non_empty,
    normalize_text,
    safe_divide,
    total,
)
from caskbook.operators.ordered import OrderedGroups
from caskbook.sources.scratch import materialize


def rollup_sales_by_location(facts: DataFrame) -> DataFrame:
    """Roll up sales by year, county and city (case-insensitive), with subtotals and a grand total."""
    # Pre-aggregate by store so that text normalization and the rollup's row expansion run on fewer rows.
    store_sales = facts.groupBy(
        F.year("sale_date").alias("sale_year"), "county", "city", "store_number"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("sale_dollars").alias("dollars"),
        F.sum("volume_sold_liters").alias("liters"),
    )
    normalized = store_sales.withColumns(
        {name: F.nullif(normalize_text(name), F.lit("")) for name in ("county", "city")}
    )
    grain = F.get(
        F.lit(["city", "county", "year", "total"]), F.bit_count(F.grouping_id())
    )
    # A rollup of empty input has no grand total, so add a placeholder row with a line count of zero.
    padded = normalized.unionByName(
        facts.sparkSession.sql("SELECT 0L AS lines"), allowMissingColumns=True
    )
    rolled_up = padded.rollup("sale_year", "county", "city").agg(
        grain.alias("grain"),
        F.sum("lines").alias("transaction_count"),
        F.count_distinct(F.nullif("store_number", F.lit(""))).alias("store_count"),
        total("dollars").alias("total_sale_dollars"),
        total("liters").alias("total_volume_liters"),
    )
    return rolled_up.filter("transaction_count > 0 OR grain = 'total'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def rank_top_county_items(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` best-selling items per county and year. Spark applies the group limit before the shuffle."""
    aggs = {
        "total_sale_dollars": total("sale_dollars"),
        "total_bottles_sold": total("bottles_sold", WHOLE_NUMBER_TYPE),
    }
    item_sales = (
        _filter_not_null(
            facts, "sale_date", "county_number", "item_number", "sale_dollars"
        )
        .groupBy(F.year("sale_date").alias("sale_year"), "county_number", "item_number")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    rank_window = Window.partitionBy("sale_year", "county_number").orderBy(
        F.desc("total_sale_dollars"), "item_number"
    )
    ranked = item_sales.withColumn(
        "item_rank", F.row_number().over(rank_window)
    ).filter(F.col("item_rank") <= top_n)
    return ranked.select(
        "sale_year", "county_number", "item_rank", "item_number", *aggs
    )


def compute_vendor_margins(facts: DataFrame) -> DataFrame:
    """Compute each vendor's sales, gross margin and market share per category and year."""
    margin = F.col("sale_dollars") - F.col("bottles_sold") * F.col("state_bottle_cost")
    vendor_sales = (
        _filter_not_null(
            facts, "sale_date", "sale_dollars", "bottles_sold", "state_bottle_cost"
        )
        .groupBy(F.year("sale_date").alias("sale_year"), "category", "vendor_number")
        .agg(
            total("sale_dollars").alias("total_sale_dollars"),
            total(margin).alias("gross_margin"),
        )
    )
    dollars = F.col("total_sale_dollars")
    # Each window partition has one row per vendor, regardless of how many lines the category has.
    market_total = F.sum(dollars).over(Window.partitionBy("sale_year", "category"))
    rates = {
        "margin_rate": safe_divide(F.col("gross_margin"), dollars),
        "market_share": safe_divide(dollars, market_total),
    }
    return vendor_sales.withColumns(rates)


def assign_abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each store's items by cumulative sales share: A until ``a_percent``, B until ``b_percent``, then C."""
    dollars = F.col("total_sale_dollars")
    item_sales = (
        facts.filter(is_non_empty("store_number") & is_non_empty("item_number"))
        .groupBy("store_number", "item_number")
        .agg(total("sale_dollars").alias("total_sale_dollars"))
        .filter(dollars > 0)
    )
    item_sales = materialize(item_sales).rows.withColumn("descending", -dollars)
    ranked = OrderedGroups(
        item_sales, ["store_number"], ["descending", "item_number"]
    ).annotate(
        item_sales,
        running={"item_rank": F.lit(1), "so_far": dollars},
        totals={"overall": dollars},
    )

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("so_far") - dollars) * 100 < F.col("overall") * percent

    return ranked.select(
        "store_number",
        "item_number",
        dollars,
        "item_rank",
        safe_divide(F.col("so_far"), F.col("overall")).alias("cumulative_share"),
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-load category summary with each category's previous sales and its rank before and after."""
    previous_ranks = _rank_categories(before).selectExpr(
        "category_name AS name_before",
        "total_sale_dollars AS dollars_before",
        "rank AS rank_before",
    )
    return (
        _rank_categories(after)
        .join(previous_ranks, F.expr("category_name <=> name_before"), "left")
        .selectExpr(
            *after.columns,
            "dollars_before",
            "int(rank_before) AS rank_before",
            "int(rank) AS rank_after",
        )
    )


def _rank_categories(summary: DataFrame) -> DataFrame:
    """Rank categories by sales descending, then by name, with nulls last in both."""
    sort_keys = {
        "lacks_dollars": F.isnull("total_sale_dollars"),
        "descending": -F.col("total_sale_dollars"),
        "lacks_name": F.isnull("category_name"),
    }
    sortable = summary.withColumns(sort_keys)
    return OrderedGroups(sortable, keys=[], order=[*sort_keys, "category_name"]).number(
        sortable, "rank"
    )


def _filter_not_null(facts: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return facts.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
