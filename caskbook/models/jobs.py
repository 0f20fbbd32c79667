"""Jobs that run approximate aggregations and models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.defaults import FIRST_SALE_DATE
from caskbook.functions.common import is_non_empty
from caskbook.models import (
    categorize,
    elasticity,
    forecast,
    recommend,
    segments,
    sketches,
    suspects,
)
from caskbook.models.key_filter import build_key_filter, probe_key_filter
from caskbook.operators.window import DateWindow
from caskbook.schema import KEY, RAW_KEY
from caskbook.sources.scratch import new_folder
from caskbook.sources.store import Store
from caskbook.sources.tables import invoice_facts, source_records


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write ``monthly_sketches`` and use it to estimate distinct stores, items and invoices per category and period."""
    monthly_sketches = sketches.monthly_sketches(invoice_facts(spark, data_dir))
    written = (store or Store.fresh(spark)).write(monthly_sketches=monthly_sketches)
    return sketches.distinct_estimates(written.read("monthly_sketches"))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ``sale_dollars`` per category and year, for use as range check thresholds."""
    return sketches.sale_quantiles(invoice_facts(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, items, vendors and categories that each account for at least 1% of the raw records."""
    raw = source_records(spark, data_dir, for_parsing=False)
    return sketches.find_heavy_hitters(
        raw, ["store", "itemno", "vendor_no", "category"]
    )


def approx_known_keys(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the ``key_filter`` Bloom filter and use it alone to identify incoming keys that are definitely new."""
    written = (store or Store.fresh(spark)).write(
        key_filter=build_key_filter(invoice_facts(spark, data_dir), KEY)
    )
    keyed_records = source_records(spark, data_dir, for_parsing=False).filter(
        is_non_empty(RAW_KEY)
    )
    incoming_keys = keyed_records.groupBy(RAW_KEY).agg(
        F.count("*").alias("record_count")
    )
    return probe_key_filter(written.read("key_filter"), incoming_keys, RAW_KEY)


def fact_sample(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a deterministic sample of 1,000 invoice lines and write it to ``folder`` as CSV."""
    sample = sketches.sample_lines(invoice_facts(spark, data_dir))
    sketches.write_csv(sample, folder or new_folder(spark, "sample").path + "/csv")
    return sample


def category_sales_forecast(
    spark: SparkSession, data_dir: str, train_until: date = date(2018, 12, 30)
) -> DataFrame:
    """Forecast weekly bottles sold per category for the quarter after ``train_until``, alongside the actuals."""
    return forecast.forecast_categories(
        invoice_facts(spark, data_dir), DateWindow(FIRST_SALE_DATE, train_until)
    )


def expected_daily_volume(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2018, 12, 31),
    horizon: date = date(2019, 4, 30),
) -> DataFrame:
    """Forecast daily row counts after ``train_until`` and flag days with unusually high or low volume."""
    return forecast.expected_volumes(
        invoice_facts(spark, data_dir),
        DateWindow(FIRST_SALE_DATE, train_until),
        horizon,
    )


def category_from_description(
    spark: SparkSession, data_dir: str, train_before: date = date(2018, 7, 1)
) -> DataFrame:
    """Predict each item's category, training on the descriptions of items sold before ``train_before``."""
    return categorize.predict_categories(invoice_facts(spark, data_dir), train_before)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into up to five segments by the mix of categories they buy."""
    return segments.segment_stores(invoice_facts(spark, data_dir))


def store_item_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = date(2019, 1, 1)
) -> DataFrame:
    """Recommend ten items each store had not ordered before ``train_before``, and flag those it ordered later."""
    return recommend.recommend_items(invoice_facts(spark, data_dir), train_before)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the percentage change in orders for a 1% increase in item price."""
    return elasticity.category_elasticities(invoice_facts(spark, data_dir))


def suspect_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incoming lines by their deviation from the item and store baselines."""
    return suspects.score_lines(
        source_records(spark, data_dir), invoice_facts(spark, data_dir)
    )
