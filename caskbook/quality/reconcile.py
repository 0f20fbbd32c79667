"""Reconcile the fact table against the latest source records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.defaults import FIRST_SALE_DATE
from caskbook.functions.common import month_start, total
from caskbook.operators.changes import join_latest_with_facts
from caskbook.operators.window import date_literal
from caskbook.schema import INSERT_ONLY_COLUMNS, KEY


def reconcile_by_day(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Count matching, mismatched, source-only and fact-only keys per day, with dollar totals for each side.

    A key that exists in the source is counted under the source's sale date.
    """
    source, stored = F.col("source"), F.col("stored")
    sale_date = F.coalesce(source, stored)["sale_date"].alias("sale_date")
    return (
        join_latest_with_facts(raw, facts, "full")
        .groupBy(sale_date)
        .agg(
            F.count_if(source == stored).alias("equal_keys"),
            F.count_if(source != stored).alias("differing_keys"),
            F.count_if(stored.isNull()).alias("source_only_keys"),
            F.count_if(source.isNull()).alias("fact_only_keys"),
            total("source.sale_dollars").alias("source_dollars"),
            total("stored.sale_dollars").alias("fact_dollars"),
        )
    )


def find_dropped_corrections(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Find fact rows whose latest source record differs in an insert-only column, which merges never update."""
    diff_sql = ", ".join(
        f"IF(source.{name} <=> stored.{name}, NULL, '{name}')"
        for name in INSERT_ONLY_COLUMNS
    )
    compared = join_latest_with_facts(
        raw, facts, "inner", [*INSERT_ONLY_COLUMNS, "sale_dollars"]
    ).selectExpr(
        KEY,
        "record_id",
        f"concat_ws(',', {diff_sql}) AS differing_columns",
        "stored.sale_dollars AS stored_sale_dollars",
    )
    differing_count = F.size(F.split("differing_columns", ",")).alias("differing_count")
    return compared.filter("differing_columns != ''").select(
        KEY, "record_id", "differing_columns", differing_count, "stored_sale_dollars"
    )


def is_stale(watermark: date | None, dated_by: str = "source") -> Column:
    """Check that ``source`` and ``stored`` differ and the watermark covers the ``dated_by`` side's sale date."""
    is_within_watermark = F.col(dated_by)["sale_date"].between(
        date_literal(FIRST_SALE_DATE), date_literal(watermark)
    )
    return is_within_watermark & ~F.col("source").eqNullSafe(F.col("stored"))


def find_stale_windows(
    raw: DataFrame, facts: DataFrame, watermark: date | None
) -> DataFrame:
    """Find backfill windows: consecutive days up to the watermark with missing or stale rows, split by month."""
    stale = join_latest_with_facts(raw, facts, "left").filter(is_stale(watermark))
    daily_counts = stale.groupBy(F.col("source.sale_date").alias("sale_date")).agg(
        F.count_if(F.isnull("stored")).alias("missing_keys"),
        F.count("stored").alias("changed_keys"),
    )
    # Gaps and islands: day of month minus row number is constant across consecutive days.
    island_id = F.dayofmonth("sale_date") - F.row_number().over(
        Window.partitionBy("month").orderBy("sale_date")
    )
    return (
        daily_counts.withColumn("month", month_start())
        .withColumn("streak", island_id)
        .groupBy("month", "streak")
        .agg(
            F.min("sale_date").alias("since_date"),
            F.max("sale_date").alias("until_date"),
            F.sum("missing_keys").alias("missing_keys"),
            F.sum("changed_keys").alias("changed_keys"),
        )
        .drop("month", "streak")
    )
