"""Current and historical store and item dimensions, derived from invoice lines.

The histories first aggregate to one row per store or item and day, so window partition size is bounded by the number
of dates, regardless of how many lines a store or item has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from caskbook.functions.common import WHOLE_NUMBER_TYPE, is_non_empty, total
from caskbook.operators.joins import lookup_join
from caskbook.schema import KEY
from caskbook.sources.store import Snapshot, Store

STORE_COLUMNS = (
    "store_name",
    "address",
    "city",
    "zip_code",
    "store_location",
    "county_number",
    "county",
)
ITEM_COLUMNS = (
    "item_description",
    "category",
    "category_name",
    "vendor_number",
    "vendor_name",
    "pack",
    "bottle_volume_ml",
)


def recency_sort_key() -> Column:
    """Return a sort key that orders fact rows from oldest to latest: by sale date (nulls first), then by key."""
    return F.struct("sale_date", KEY)


def build_current_dimension(
    facts: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``key_col`` value with its ``line_count`` and the ``columns`` of its latest line."""
    latest = F.max_by(F.struct(*columns), recency_sort_key()).alias("latest")
    grouped = (
        facts.filter(is_non_empty(key_col))
        .groupBy(key_col)
        .agg(latest, F.count("*").alias("line_count"))
    )
    return grouped.select(key_col, "latest.*", "line_count")


def write_star_schema(facts: DataFrame, store: Store) -> Snapshot:
    """Split the wide fact table into ``dim_store``, ``dim_item`` and a narrow ``fact_sales``."""
    return store.write(
        dim_store=build_current_dimension(facts, "store_number", STORE_COLUMNS),
        dim_item=build_current_dimension(facts, "item_number", ITEM_COLUMNS),
        fact_sales=facts.drop(*STORE_COLUMNS, *ITEM_COLUMNS),
    )


def join_current_dimensions(star_schema: Snapshot) -> DataFrame:
    """Enrich every ``fact_sales`` row with the current attributes of its store and item."""
    fact_cols = [KEY, "sale_date", "store_number", "item_number", "sale_dollars"]
    store_cols = ["store_name", "city", "county"]
    item_cols = ["item_description", "category_name", "vendor_name"]
    lines = star_schema.read("fact_sales").select(*fact_cols)
    for table, join_key, columns in [
        ("dim_store", "store_number", store_cols),
        ("dim_item", "item_number", item_cols),
    ]:
        dimension = star_schema.read(table).select(join_key, *columns)
        lines = lookup_join(
            lines, dimension, join_key, size=dimension.count(), spread=KEY
        )
    return lines.select(*fact_cols, *store_cols, *item_cols)


def build_store_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of store names and addresses, using each day's line with the greatest key."""
    lines = facts.filter(is_non_empty("store_number")).filter(
        "sale_date IS NOT NULL AND address IS NOT NULL"
    )
    state = F.max_by(F.struct("store_name", "address", "city", "zip_code"), KEY)
    daily_states = lines.groupBy("store_number", "sale_date").agg(state.alias("state"))

    periods = _group_consecutive_values(daily_states, "store_number", "state").agg(
        F.min("sale_date").alias("valid_from"), F.count("*").alias("sale_days")
    )
    valid_to = F.date_sub(
        F.lead("valid_from").over(Window.partitionBy("store_number").orderBy("run")), 1
    )
    return periods.select(
        "store_number", "valid_from", valid_to.alias("valid_to"), "state.*", "sale_days"
    )


def build_price_history(facts: DataFrame) -> DataFrame:
    """Build each item's list-price periods, using each day's most frequent price so outliers don't start a period."""
    lines = facts.filter(
        "item_number IS NOT NULL AND sale_date IS NOT NULL AND state_bottle_retail IS NOT NULL"
    )
    price_counts = lines.groupBy(
        "item_number", "sale_date", F.col("state_bottle_retail").alias("price")
    ).agg(F.count("*").alias("lines"), F.sum("bottles_sold").alias("bottles"))
    daily_prices = price_counts.groupBy("item_number", "sale_date").agg(
        F.max(F.struct("lines", "price"))["price"].alias("price"),
        F.sum("bottles").alias("bottles"),
    )
    periods = _group_consecutive_values(daily_prices, "item_number", "price").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        total("bottles", WHOLE_NUMBER_TYPE).alias("total_bottles_sold"),
    )
    previous_price = (
        F.lag("price")
        .over(Window.partitionBy("item_number").orderBy("run"))
        .alias("previous_price")
    )
    return periods.select(
        "item_number",
        "first_date",
        "last_date",
        "price",
        previous_price,
        "total_bottles_sold",
    )


def _group_consecutive_values(
    daily_values: DataFrame, key_col: str, value_col: str
) -> GroupedData:
    """Group each key's successive sale dates with the same ``value_col``; ``run`` numbers the groups in date order."""
    window = Window.partitionBy(key_col).orderBy("sale_date")
    flagged = daily_values.withColumn(
        "changed", F.col(value_col) != F.lag(value_col).over(window)
    )
    return flagged.withColumn("run", F.count_if("changed").over(window)).groupBy(
        key_col, "run", value_col
    )
