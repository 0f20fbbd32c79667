"""Build a reporting copy of the facts, imputing missing stores, locations, categories and vendors from related lines.

Only incomplete lines are joined. Fill values are first aggregated to one row per invoice, or per store or item and
day, so window partition size is bounded by the number of dates, regardless of how many lines a store has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import invoice_number, is_non_empty
from caskbook.operators.joins import lookup_join, with_join_hint
from caskbook.schema import KEY
from caskbook.sources.scratch import MaterializedTable, Scratch

_STORE_ATTRIBUTES = ("city", "county")
_ITEM_ATTRIBUTES = ("category_name", "vendor_name")
_COLUMNS = (
    KEY,
    "sale_date",
    "store_number",
    *_STORE_ATTRIBUTES,
    "item_number",
    *_ITEM_ATTRIBUTES,
    "sale_dollars",
)


def fill_attributes(facts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all lines, filling null or empty attributes and counting the filled values in ``filled_count``.

    A missing store number is taken from the line's invoice if that has exactly one store. City and county are then
    forward-filled per store, and category and vendor per item, from the latest value on or before the sale date. Lines
    with a null sale date are neither sources nor targets of the forward fill.
    """
    lines = facts.select(*_COLUMNS, F.lit(0).alias("filled_count"))
    is_incomplete = _is_any_missing(
        ["store_number", *_STORE_ATTRIBUTES, *_ITEM_ATTRIBUTES]
    )
    filled = scratch.save(
        _fill_store_from_invoice(
            scratch.save(lines.filter(is_incomplete)), lines, scratch
        )
    ).rows
    for key_col, columns in (
        ("store_number", _STORE_ATTRIBUTES),
        ("item_number", _ITEM_ATTRIBUTES),
    ):
        lookup = scratch.save(
            _get_latest_values(filled, lines, key_col, columns), bytes=F.sum("bytes")
        )
        keyed = filled.withColumn("owner_day", F.struct(key_col, "sale_date"))
        joined = lookup_join(
            keyed,
            lookup.rows,
            "owner_day",
            size=lookup.size,
            spread=KEY,
            payload_bytes=lookup.bytes,
        )
        filled = _fill_missing_values(joined, columns)
    return lines.filter(~is_incomplete).unionByName(filled)


def _fill_store_from_invoice(
    incomplete: MaterializedTable, lines: DataFrame, scratch: Scratch
) -> DataFrame:
    df = incomplete.rows.withColumn("invoice", invoice_number())
    invoices = with_join_hint(
        df.filter(_is_any_missing(["store_number"])).select("invoice").distinct(),
        incomplete.size,
    )
    stores = lines.filter(is_non_empty("store_number")).groupBy(
        invoice_number().alias("invoice")
    )
    stores = stores.agg(
        F.min("store_number").alias("store_number"),
        F.max("store_number").alias("highest"),
    )
    lookup = stores.filter("store_number = highest").join(
        invoices, "invoice", "left_semi"
    )
    lookup = scratch.save(
        lookup.select("invoice", F.struct("store_number").alias("offer"))
    )
    return _fill_missing_values(
        lookup_join(df, lookup.rows, "invoice", size=lookup.size, spread=KEY),
        ["store_number"],
    )


def _get_latest_values(
    incomplete: DataFrame, lines: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return an ``offer`` struct of the latest non-empty values as of each ``owner_day`` that needs filling."""
    has_key_and_date = is_non_empty(key_col) & F.col("sale_date").isNotNull()
    latest_exprs = (
        F.max_by(name, F.when(is_non_empty(name), F.col(KEY))).alias(name)
        for name in columns
    )
    daily_values = (
        lines.filter(has_key_and_date).groupBy(key_col, "sale_date").agg(*latest_exprs)
    )
    targets = incomplete.filter(has_key_and_date & _is_any_missing(columns)).select(
        key_col, "sale_date", F.lit(True).alias("is_wanted")
    )

    fill_window = Window.partitionBy(key_col).orderBy("sale_date", "is_wanted")
    forward_filled = daily_values.unionByName(
        targets.distinct(), allowMissingColumns=True
    ).withColumns(
        {name: F.last(name, ignorenulls=True).over(fill_window) for name in columns}
    )
    return forward_filled.filter("is_wanted").select(
        F.struct(key_col, "sale_date").alias("owner_day"),
        F.struct(*columns).alias("offer"),
        F.octet_length(F.concat_ws("", *columns)).alias("bytes"),
    )


def _fill_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in ``columns`` from the ``offer`` struct and increment ``filled_count`` for each."""
    fill_values = {
        name: F.when(_is_any_missing([name]), F.col("offer")[name]) for name in columns
    }
    filled_count = sum(
        (value.isNotNull().cast("int") for value in fill_values.values()),
        F.col("filled_count"),
    )
    exprs = (
        F.coalesce(fill_values[name], name).alias(name) if name in fill_values else name
        for name in _COLUMNS
    )
    return df.select(*exprs, filled_count.alias("filled_count"))


def _is_any_missing(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() | (F.col(name) == "") for name in columns))
