"""The two standard views over the fact table, exposed as DataFrames and SQL temp views."""

from __future__ import annotations

from pyspark.sql import DataFrame

DAILY_VIEW = "v_daily_sales"
CATEGORY_VIEW = "v_top_categories"

VIEW_QUERIES = {
    DAILY_VIEW: """
        SELECT sale_date,
               CAST(sum(sale_dollars) AS decimal(38,2)) AS total_sale_dollars,
               CAST(sum(bottles_sold) AS decimal(38,0)) AS total_bottles_sold,
               CAST(sum(volume_sold_liters) AS decimal(38,2)) AS total_volume_liters,
               count(*) AS transaction_count
        FROM {facts}
        GROUP BY sale_date
        ORDER BY sale_date DESC NULLS LAST""",
    CATEGORY_VIEW: """
        SELECT category_name,
               CAST(sum(sale_dollars) AS decimal(38,2)) AS total_sale_dollars,
               CAST(sum(bottles_sold) AS decimal(38,0)) AS total_bottles_sold
        FROM {facts}
        GROUP BY category_name
        ORDER BY total_sale_dollars DESC NULLS LAST, category_name NULLS LAST""",
}


def replace_view(facts: DataFrame, name: str) -> DataFrame:
    """Create or replace the named temp view over ``facts`` and return its DataFrame."""
    view = facts.sparkSession.sql(VIEW_QUERIES[name], facts=facts)
    view.createOrReplaceTempView(name)
    return view


def get_latest_days(facts: DataFrame, days: int = 30) -> DataFrame:
    """Return the latest ``days`` rows of the daily view, with null sale dates last."""
    replace_view(facts, DAILY_VIEW)
    query = f"SELECT * FROM {DAILY_VIEW} ORDER BY sale_date DESC NULLS LAST LIMIT :days"
    return facts.sparkSession.sql(query, {"days": days})
