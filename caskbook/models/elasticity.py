"""Estimate the price elasticity of demand from order quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_elasticities(facts: DataFrame) -> DataFrame:
    """Estimate each category's elasticity by regressing log bottles sold on log price with item fixed effects.

    The regression needs only per-item variance and covariance, so one aggregation avoids joining rows to item means.
    Items with a constant price are excluded from both sums because they only add floating-point noise.
    """
    sales = facts.filter("bottles_sold > 0 AND state_bottle_retail > 0")
    valid_sales = sales.filter("category IS NOT NULL AND item_number IS NOT NULL")
    log_price = F.log("state_bottle_retail")
    log_bottles = F.log("bottles_sold")
    item_stats = valid_sales.groupBy("category", "item_number").agg(
        F.count("*").alias("lines"),
        F.covar_pop(log_price, log_bottles).alias("covariance"),
        F.var_pop(log_price).alias("variance"),
        (F.min("state_bottle_retail") < F.max("state_bottle_retail")).alias("repriced"),
    )
    weight = F.when(F.col("repriced"), F.col("lines"))
    return item_stats.groupBy("category").agg(
        F.sum("lines").alias("row_count"),
        F.count("*").alias("item_count"),
        F.try_divide(
            F.sum(weight * F.col("covariance")), F.sum(weight * F.col("variance"))
        ).alias("elasticity"),
    )
