"""Post-load quality checks on the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import MONEY_TYPE, normalize_text
from caskbook.operators.window import date_literal
from caskbook.schema import KEY, LOADED_AT

MAX_NULL_PERCENT = 5

# Each rule's stored column and the SQL expression for its expected value. A liter is 0.264172 US gallons.
AMOUNT_RULES = {
    "dollars": ("sale_dollars", "bottles_sold * state_bottle_retail"),
    "liters": ("volume_sold_liters", "bottles_sold * bottle_volume_ml * 0.001"),
    "gallons": ("volume_sold_gallons", "volume_sold_liters * 0.264172"),
}


def has_too_many_nulls(
    null_count_column: str, row_count_column: str, max_percent: int = MAX_NULL_PERCENT
) -> Column:
    """Check whether the null count exceeds ``max_percent`` of the row count, using integer arithmetic."""
    return F.col(null_count_column) * 100 > F.col(row_count_column) * max_percent


def check_table(facts_df: DataFrame, watermark: date | None) -> DataFrame:
    """Return a one-row summary: row and key counts, date range, and rows that a failed run left past the watermark.

    ``lookalike_keys`` counts keys that differ only in case or surrounding spaces, which a merge treats as distinct.
    """
    sale_date = F.col("sale_date")
    # Partition by normalized key so that one shuffle serves both distinct counts.
    normalized_df = facts_df.select(
        KEY, sale_date, LOADED_AT, normalize_text(KEY).alias("spelling")
    ).repartition("spelling")
    key_stats_df = normalized_df.groupBy("spelling").agg(
        F.count("*").alias("rows"),
        F.count_distinct(KEY).alias("keys"),
        F.count_if(sale_date.isNull()).alias("undated"),
        F.count_if(sale_date > date_literal(watermark)).alias("after_mark"),
        F.min(sale_date).alias("first"),
        F.max(sale_date).alias("last"),
        F.max(LOADED_AT).alias("loaded"),
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return key_stats_df.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero("keys").alias("distinct_keys"),
        (sum_or_zero("rows") - F.count("spelling")).alias("lookalike_keys"),
        sum_or_zero("undated").alias("undated_rows"),
        F.min("first").alias("first_sale_date"),
        F.max("last").alias("last_sale_date"),
        F.max("loaded").alias("last_loaded_at"),
        date_literal(watermark).alias("mark"),
        sum_or_zero("after_mark").alias("rows_after_mark"),
    )


def compute_null_rates(
    facts_df: DataFrame, max_percent: int = MAX_NULL_PERCENT
) -> DataFrame:
    """Compute the null rate of ``sale_dollars`` per load date and flag rates above ``max_percent``."""
    load_stats_df = facts_df.groupBy(
        F.col(LOADED_AT).cast("date").alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("sale_dollars")).alias("null_dollars"),
    )
    failed = has_too_many_nulls("null_dollars", "row_count", max_percent)
    return load_stats_df.withColumns(
        {"null_rate": F.col("null_dollars") / F.col("row_count"), "failed": failed}
    )


def count_known_issues(facts_df: DataFrame) -> DataFrame:
    """Count rows with known source issues per sale date: missing store numbers and zero-dollar sales."""
    is_null_store = F.isnull("store_number")
    is_empty_store = F.col("store_number") == ""
    is_zero_sale = F.col("sale_dollars") == 0
    return facts_df.groupBy("sale_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_null_store).alias("null_store_rows"),
        F.count_if(is_empty_store).alias("empty_store_rows"),
        F.count_if(is_zero_sale).alias("zero_dollar_rows"),
        F.count_if(is_null_store | is_empty_store | is_zero_sale).alias("issue_rows"),
    )


def find_inconsistent_amounts(facts_df: DataFrame) -> DataFrame:
    """Return one row per invoice line and violated rule in :data:`AMOUNT_RULES`, with a tolerance of 0.01."""
    stack_args = ", ".join(
        f"'{rule}', CAST({column} AS decimal(12,2)), CAST({expected} AS {MONEY_TYPE})"
        for rule, (column, expected) in AMOUNT_RULES.items()
    )
    amounts_df = facts_df.selectExpr(
        KEY,
        f"stack({len(AMOUNT_RULES)}, {stack_args}) AS (rule_name, stored_value, expected_value)",
    )
    return amounts_df.filter(
        "expected_value NOT BETWEEN stored_value - 0.01 AND stored_value + 0.01"
    )
