"""Full refresh of the fact table, which also picks up corrections to columns that a merge never updates."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.defaults import FEED
from caskbook.functions.common import as_utc, utc_timestamp
from caskbook.operators.key_sets import KeySet
from caskbook.operators.marks import upsert_watermark
from caskbook.operators.window import add_days
from caskbook.plans.load import InvalidRecordsError
from caskbook.plans.warehouse import (
    FACTS,
    WATERMARKS,
    SUMMARIES,
    Warehouse,
    import_facts,
)
from caskbook.schema import FACT_NAMES, KEY, LOADED_AT
from caskbook.sources.scratch import Scratch


def reload_facts(
    warehouse: Warehouse, lines: DataFrame, run_at: datetime, feed: str = FEED
) -> int:
    """Overwrite the fact table with ``lines``, set the watermark to yesterday, and return the row count.

    ``lines`` must have the 24 typed fact columns. The facts, materialized summaries and watermark are committed
    atomically. Nothing changes if the input is unreadable or contains null or duplicate keys. Columns added by schema
    evolution are preserved and set to null.
    """
    with warehouse.begin() as transaction:
        new_facts = lines.select(*FACT_NAMES, utc_timestamp(run_at).alias(LOADED_AT))
        import_facts(
            transaction,
            transaction.read(FACTS)
            .limit(0)
            .unionByName(new_facts, allowMissingColumns=True),
        )

        facts = transaction.read(FACTS)
        row_count, key_count = facts.agg(F.count("*"), F.count_distinct(KEY)).first()
        if key_count < row_count:
            message = (
                f"{row_count - key_count} of {row_count} lines lack a key or repeat one"
            )
            raise InvalidRecordsError(
                message, window_records=row_count, invalid_records=row_count - key_count
            )
        for table_name, summary in SUMMARIES.items():
            if table_name in transaction:
                transaction.replace(table_name, summary.build(facts))
        yesterday = add_days(as_utc(run_at).date(), -1)
        transaction.replace(
            WATERMARKS,
            upsert_watermark(
                transaction.read(WATERMARKS), feed, yesterday, run_at, row_count
            ),
        )
    return row_count


def with_change_type(facts: DataFrame, previous_facts: DataFrame) -> DataFrame:
    """Label each row ``inserted``, ``changed`` or ``same`` by comparing all 24 columns with ``previous_facts``.

    Rows are compared by SHA-256 hash to avoid shuffling either table in full.
    """
    scratch = Scratch(facts.sparkSession)
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*FACT_NAMES)), 256))
    existing, inserted = KeySet(previous_facts, previous_facts.count(), scratch).split(
        facts.select(*FACT_NAMES, LOADED_AT)
    )
    hashes = existing.select(KEY, row_hash.alias("now")).join(
        previous_facts.select(KEY, row_hash.alias("then")).hint("merge"), KEY
    )
    changed_keys = scratch.save(
        hashes.filter(F.col("now") != F.col("then")).select(KEY)
    )
    changed, unchanged = KeySet(changed_keys.rows, changed_keys.size, scratch).split(
        existing
    )
    dfs_by_type = {"inserted": inserted, "changed": changed, "same": unchanged}
    return reduce(
        DataFrame.union,
        (
            df.withColumn("change_type", F.lit(label))
            for label, df in dfs_by_type.items()
        ),
    )
