"""Detect duplicates that a key-based merge cannot prevent: renumbered invoices, and codes with multiple names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import (
    WHOLE_NUMBER_TYPE,
    invoice_number,
    normalize_text,
    total,
)
from caskbook.operators.joins import lookup_join
from caskbook.sources.scratch import materialize

LINE_CONTENT = ("sale_date", "store_number", "item_number", "bottles_sold")

# The code and name columns of each entity referenced by a fact row.
ENTITIES = {
    "store": ("store_number", "store_name"),
    "county": ("county_number", "county"),
    "category": ("category", "category_name"),
    "vendor": ("vendor_number", "vendor_name"),
    "item": ("item_number", "item_description"),
}


def find_duplicate_invoices(facts_df: DataFrame) -> DataFrame:
    """Return invoices whose lines duplicate a lower-numbered invoice, along with the lowest matching invoice number.

    An invoice's fingerprint is its line count and two sums of independent 64-bit line hashes. Sums ignore line order,
    count repeated lines, and allow partial aggregation before the shuffle, so an invoice's lines are never collected in
    one task. The probability of a collision among a trillion invoices is below one in 10^14.
    """
    # xxhash64 skips nulls, so add a null flag per column to distinguish the same value in adjacent columns.
    hash_inputs = [
        expr for name in LINE_CONTENT for expr in (F.isnull(name), F.col(name))
    ]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast(WHOLE_NUMBER_TYPE)).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    ]
    invoices_df = facts_df.groupBy(invoice_number().alias("invoice")).agg(
        F.struct(F.count("*").alias("line_count"), *hash_sums).alias("fingerprint"),
        total("sale_dollars").alias("total_sale_dollars"),
    )
    invoices_df = materialize(invoices_df).rows
    fingerprint_counts_df = invoices_df.groupBy("fingerprint").agg(
        F.min("invoice").alias("original_invoice"), F.count("*").alias("copies")
    )
    duplicates = materialize(fingerprint_counts_df.filter("copies > 1"))
    matched_df = lookup_join(
        invoices_df,
        duplicates.rows,
        "fingerprint",
        size=duplicates.size,
        spread="invoice",
    )
    return matched_df.filter("invoice != original_invoice").select(
        "invoice", "original_invoice", "fingerprint.line_count", "total_sale_dollars"
    )


def find_name_conflicts(facts_df: DataFrame) -> DataFrame:
    """Return all names of each code that has several. Prefer the most frequent name, breaking ties by sort order."""
    stack_args = ", ".join(
        f"'{entity}', {code}, {name}" for entity, (code, name) in ENTITIES.items()
    )
    unpivoted_df = facts_df.selectExpr(
        f"stack({len(ENTITIES)}, {stack_args}) AS (entity, code, name)", "sale_date"
    )
    names_df = (
        unpivoted_df.filter("code IS NOT NULL AND name IS NOT NULL")
        .groupBy("entity", "code", "name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )
    names_df = materialize(names_df).rows.withColumn(
        "subject", F.struct("entity", "code")
    )

    preferred_name = F.min(F.struct((-F.col("row_count")).alias("rarity"), "name"))[
        "name"
    ]
    codes_df = names_df.groupBy("subject").agg(
        preferred_name.alias("preferred_name"), F.count("*").alias("names")
    )
    conflicts = materialize(codes_df.filter("names > 1"))
    joined_df = lookup_join(
        names_df, conflicts.rows, "subject", size=conflicts.size, spread="name"
    )
    return joined_df.filter("preferred_name IS NOT NULL").select(
        "entity",
        "code",
        "name",
        "row_count",
        "first_date",
        "last_date",
        (F.col("name") == F.col("preferred_name")).alias("preferred"),
        (normalize_text("name") == normalize_text("preferred_name")).alias(
            "same_spelling"
        ),
    )
