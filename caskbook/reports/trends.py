"""Sales trends. Each report pre-aggregates so that its window partitions have only one row per day or month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import is_non_empty, month_start, safe_divide, total
from caskbook.operators.window import DateWindow


def compute_category_growth(facts: DataFrame) -> DataFrame:
    """Compute sales, year-to-date sales and year-over-year growth per category and month."""
    monthly_sales = (
        facts.filter("sale_date IS NOT NULL")
        .groupBy("category", month_start().alias("sale_month"))
        .agg(total("sale_dollars").alias("total_sale_dollars"))
    )
    dollars = F.col("total_sale_dollars")
    prior_dollars = F.col("prior_year_dollars")
    prior_year_window = (
        Window.partitionBy("category")
        .orderBy(_month_number("sale_month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("category", F.year("sale_month")).orderBy(
        "sale_month"
    )
    return monthly_sales.withColumn(
        "prior_year_dollars", F.max(dollars).over(prior_year_window)
    ).select(
        "category",
        "sale_month",
        dollars,
        F.sum(dollars).over(ytd_window).alias("year_to_date_dollars"),
        prior_dollars,
        safe_divide(dollars - prior_dollars, prior_dollars).alias("growth"),
    )


def compute_rolling_store_sales(facts: DataFrame) -> DataFrame:
    """Compute sales, rolling 7-day and 30-day totals, and days since the previous order per store and sale date."""
    daily_sales = (
        facts.filter(is_non_empty("store_number") & F.col("sale_date").isNotNull())
        .groupBy("store_number", "sale_date")
        .agg(total("sale_dollars").alias("day_dollars"))
        .withColumn("day", F.unix_date("sale_date"))
    )
    window = Window.partitionBy("store_number").orderBy("day")
    return daily_sales.select(
        "store_number",
        "sale_date",
        "day_dollars",
        *(
            F.sum("day_dollars")
            .over(window.rangeBetween(1 - days, 0))
            .alias(f"dollars_{days}d")
            for days in (7, 30)
        ),
        (F.col("day") - F.lag("day").over(window)).alias("days_since_previous"),
    )


def compute_cohort_retention(facts: DataFrame, window: DateWindow) -> DataFrame:
    """Compute monthly store retention, with cohorts defined by each store's first order month within ``window``."""
    store_months = (
        facts.filter(is_non_empty("store_number") & window.holds(F.col("sale_date")))
        .groupBy("store_number", month_start().alias("month"))
        .agg(F.sum("sale_dollars").alias("dollars"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("store_number"))
        )
    )
    months_since = (_month_number("month") - _month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = store_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_stores"),
        total("dollars").alias("total_sale_dollars"),
    )
    # Every store is active in its cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_stores").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_stores",
        cohort_size.alias("cohort_stores"),
        (F.col("active_stores") / cohort_size).alias("retention"),
        "total_sale_dollars",
    )


def _month_number(month_col: str) -> Column:
    return F.year(month_col) * 12 + F.month(month_col)
