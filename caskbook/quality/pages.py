"""Checks on landed pages: per-page validation and per-pull pagination audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.conversion import (
    date_text_sql,
    is_blank_sql,
    outside_window_sql,
)
from caskbook.schema import RAW_KEY
from caskbook.sources.pages import parse_pages
from caskbook.sources.scratch import materialize


def check_pages(pages_df: DataFrame) -> DataFrame:
    """Validate each page without a shuffle. A missing key rejects the page; an out-of-window date is only a warning."""

    def count_records_sql(condition: str) -> str:
        return f"bigint(array_size(filter(records, record -> {condition})))"

    page_stats_df = parse_pages(pages_df, [RAW_KEY, "date"]).selectExpr(
        "page_id",
        "pull_id",
        "bigint(array_size(records)) AS record_count",
        f"{count_records_sql(is_blank_sql(f'record.{RAW_KEY}'))} AS missing_keys",
        f"{count_records_sql(outside_window_sql(date_text_sql('record.date')))} AS out_of_window",
    )
    verdict = (
        F.when(F.isnull("record_count"), "unreadable")
        .when(F.col("missing_keys") > 0, "rejected")
        .when(F.col("out_of_window") > 0, "warned")
        .otherwise("passed")
    )
    return page_stats_df.withColumn("verdict", verdict)


def audit_paging(pages_df: DataFrame) -> DataFrame:
    """Check each pull for missing, duplicate or overlapping pages, and that its last page is below the page limit.

    If a page landed more than once, the latest copy is used.
    """
    page_content = F.struct("page_limit", F.col(f"records.{RAW_KEY}").alias("keys"))
    grouped_pages = parse_pages(pages_df, [RAW_KEY]).groupBy("pull_id", "page_no")
    latest_df = grouped_pages.agg(
        F.max_by(page_content, "page_id").alias("page"), F.count("*").alias("copies")
    )
    unique_pages_df = materialize(
        latest_df.selectExpr(
            "* EXCEPT (page)", "page.*", "array_size(page.keys) AS records"
        )
    ).rows

    keys_df = unique_pages_df.select(
        "pull_id", F.explode(F.array_distinct("keys")).alias("key")
    ).filter("key != ''")
    duplicate_keys_df = keys_df.groupBy("pull_id", "key").count().filter("count > 1")
    overlaps_df = duplicate_keys_df.groupBy("pull_id").agg(
        F.count("*").alias("doubled_keys")
    )

    is_partial_page = F.coalesce(F.col("records") < F.col("page_limit"), F.lit(False))
    pull_stats_df = unique_pages_df.groupBy("pull_id").agg(
        F.count("*").alias("pages"),
        F.sum(F.col("copies") - 1).alias("repeated_pages"),
        F.count_if(F.isnull("records")).alias("unreadable_pages"),
        (
            F.greatest(F.max("page_no"), F.lit(0)) - F.count_if(F.col("page_no") >= 1)
        ).alias("missing_pages"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("record_count"),
        F.max_by(is_partial_page, "page_no").alias("ended"),
    )
    audit_df = pull_stats_df.join(overlaps_df, "pull_id", "left").fillna(
        0, "doubled_keys"
    )
    is_complete = "ended AND unreadable_pages + missing_pages + doubled_keys = 0"
    return audit_df.selectExpr(
        "* EXCEPT (ended)", "ended", f"{is_complete} AS complete"
    )
