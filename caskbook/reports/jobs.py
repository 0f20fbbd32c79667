"""Report jobs that run against the fact table in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caskbook.defaults import FIRST_SALE_DATE, YESTERDAY
from caskbook.operators.window import DateWindow
from caskbook.reports import (
    baskets,
    dimensions,
    gap_filling,
    rankings,
    restatements,
    stores,
    trends,
    views,
)
from caskbook.sources.scratch import Scratch
from caskbook.sources.store import Store
from caskbook.sources.tables import invoice_facts, source_records

REPORT_DATES = DateWindow(date(2019, 4, 1), date(2020, 4, 1))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dollars, bottles, liters and line count per sale date, newest first, and register ``v_daily_sales``."""
    return views.replace_view(invoice_facts(spark, data_dir), views.DAILY_VIEW)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dollars and bottles per category name, highest sales first, and register ``v_top_categories``."""
    return views.replace_view(invoice_facts(spark, data_dir), views.CATEGORY_VIEW)


def latest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent sale dates from the daily view."""
    return views.get_latest_days(invoice_facts(spark, data_dir))


def category_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category sales with year-to-date totals and year-over-year growth."""
    return trends.compute_category_growth(invoice_facts(spark, data_dir))


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily sales with trailing 7-day and 30-day totals."""
    return trends.compute_rolling_store_sales(invoice_facts(spark, data_dir))


def store_cohort_retention(
    spark: SparkSession, data_dir: str, until: date = YESTERDAY
) -> DataFrame:
    """Return monthly store retention by first-order cohort, excluding placeholder dates."""
    return trends.compute_cohort_retention(
        invoice_facts(spark, data_dir), DateWindow(FIRST_SALE_DATE, until)
    )


def county_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, county and city, with subtotals."""
    return rankings.rollup_sales_by_location(invoice_facts(spark, data_dir))


def top_items_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per county and year."""
    return rankings.rank_top_county_items(invoice_facts(spark, data_dir))


def vendor_margin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's sales, gross margin and market share by category and year."""
    return rankings.compute_vendor_margins(invoice_facts(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's items by cumulative sales share: top (A), middle (B) and long tail (C)."""
    return rankings.assign_abc_classes(invoice_facts(spark, data_dir))


def star_schema_build(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write store and item dimensions and a narrow fact table, and return all lines with current attributes."""
    star_schema = dimensions.write_star_schema(
        invoice_facts(spark, data_dir), store or Store.fresh(spark)
    )
    return dimensions.join_current_dimensions(star_schema)


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's name and address history."""
    return dimensions.build_store_history(invoice_facts(spark, data_dir))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's list-price periods."""
    return dimensions.build_price_history(invoice_facts(spark, data_dir))


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that share at least three invoices, with confidence and lift."""
    return baskets.compute_pair_affinity(invoice_facts(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four items that frequently appear on the same invoice."""
    return baskets.find_frequent_itemsets(invoice_facts(spark, data_dir))


def nearest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's three nearest competitors within 25 km."""
    return stores.find_nearest_competitors(invoice_facts(spark, data_dir))


def store_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores linked by walking distance into trade areas, with each area's sales."""
    return stores.cluster_trade_areas(invoice_facts(spark, data_dir))


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve store numbers to businesses across renumberings and relocations, with each group's sales."""
    return stores.resolve_store_identities(invoice_facts(spark, data_dir))


def sales_as_reported(
    spark: SparkSession, data_dir: str, report_dates: DateWindow = REPORT_DATES
) -> DataFrame:
    """Return monthly sales as of each month-end close, with the amount restated by each report."""
    raw = source_records(spark, data_dir)
    facts = invoice_facts(spark, data_dir)
    return restatements.compute_monthly_sales_as_of(raw, facts, *report_dates)


def fill_missing_attributes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return ``filled_facts``: all lines, with missing stores, locations, categories and vendors imputed."""
    with Scratch(spark) as scratch:
        filled = gap_filling.fill_attributes(invoice_facts(spark, data_dir), scratch)
        return (
            (store or Store.fresh(spark))
            .write(filled_facts=filled)
            .read("filled_facts")
        )
