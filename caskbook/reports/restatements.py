"""Point-in-time monthly sales as of each month-end close, and restatements caused by later records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import MONEY_TYPE, WHOLE_NUMBER_TYPE, month_start, total
from caskbook.operators.normalize import valid_records
from caskbook.operators.window import date_literal
from caskbook.schema import KEY


def compute_monthly_sales_as_of(
    raw: DataFrame, facts: DataFrame, first_report: date, last_report: date
) -> DataFrame:
    """Compute monthly totals as of the first of each month, from ``facts`` merged with records landed before that day.

    To avoid duplicating every line for each report, line versions are aggregated by validity range and sale month,
    and only those aggregates are exploded across the report dates.
    """
    versions = _build_line_versions(
        raw, facts, date_literal(first_report), date_literal(last_report)
    )
    version_totals = versions.groupBy("sale_month", "known_from", "known_until").agg(
        F.count("*").alias("lines"),
        F.sum("sale_dollars").alias("dollars"),
        F.sum("bottles_sold").alias("bottles"),
    )
    report_date = F.col("report_date")
    next_report = F.least(F.add_months("known_until", 1), date_literal(last_report))
    report_dates = F.sequence("known_from", next_report, F.expr("INTERVAL 1 MONTH"))
    exploded = version_totals.withColumn("report_date", F.explode(report_dates))

    def as_of_report(measure: str) -> Column:
        return F.when(report_date <= F.col("known_until"), F.col(measure))

    def sum_or_zero(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0))

    change = sum_or_zero(as_of_report("dollars")) - sum_or_zero(
        F.when(report_date > F.col("known_from"), F.col("dollars"))
    )
    return exploded.groupBy(report_date, "sale_month").agg(
        sum_or_zero(as_of_report("lines")).alias("transaction_count"),
        total(as_of_report("dollars")).alias("total_sale_dollars"),
        total(as_of_report("bottles"), WHOLE_NUMBER_TYPE).alias("total_bottles_sold"),
        F.when(report_date > date_literal(first_report), change.cast(MONEY_TYPE)).alias(
            "dollar_change"
        ),
    )


def _build_line_versions(
    raw: DataFrame, facts: DataFrame, first_report: Column, last_report: Column
) -> DataFrame:
    """Return each line version's sale month and amounts, valid from report ``known_from`` through ``known_until``.

    Records are first deduplicated by line and report date, so a window partition has at most one row per report.
    """

    def build_state(record_id: Column) -> Column:
        fields = (
            record_id.alias("record_id"),
            month_start().alias("sale_month"),
            "sale_dollars",
            "bottles_sold",
        )
        return F.struct(*fields).alias("state")

    known_from = F.greatest(
        F.add_months(F.trunc(F.col("landed_at").cast("date"), "month"), 1), first_report
    )
    records = valid_records(
        raw.filter(known_from <= last_report), "record_id", "landed_at"
    )
    source_versions = records.select(
        KEY, known_from.alias("known_from"), build_state(F.col("record_id"))
    )
    fact_versions = facts.select(
        KEY, first_report.alias("known_from"), build_state(F.lit(None).cast("bigint"))
    )
    latest = (
        source_versions.union(fact_versions)
        .groupBy(KEY, "known_from")
        .agg(F.max("state").alias("state"))
    )

    window = Window.partitionBy(KEY).orderBy("known_from")
    known_until = F.coalesce(
        F.add_months(F.lead("known_from").over(window), -1), last_report
    )
    versions = latest.withColumns(
        {"known_until": known_until, "state": F.max("state").over(window)}
    )
    return versions.select("known_from", "known_until", "state.*")
