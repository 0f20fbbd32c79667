"""Upsert by key: insert new keys in full, and overwrite only the updatable columns of existing keys, even with null."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import quoted_sql, struct_sql
from caskbook.operators.joins import can_broadcast, with_join_hint
from caskbook.operators.key_sets import KeySet, split_by_join
from caskbook.schema import (
    UPDATABLE_COLUMNS,
    FACT_NAMES,
    INSERT_ONLY_COLUMNS,
    KEY,
    LOADED_AT,
)
from caskbook.sources.scratch import MaterializedTable, Scratch

# Columns to update for an existing key, each mapped to its SQL condition over the ``stored`` and ``batch`` aliases.
DEFAULT_UPDATE_CONDITIONS = dict.fromkeys((*UPDATABLE_COLUMNS, LOADED_AT), "true")

# Keys with more records than this are partially aggregated map-side, so no single task receives all their records.
HOT_KEY_THRESHOLD = 256


def deduplicate_records(
    records: DataFrame,
    order_by: str = "record_id",
    *,
    sparse: Sequence[str] = (),
    counted: Sequence[str] = (),
    keep_neighbours: bool = False,
) -> DataFrame:
    """Deduplicate typed records to one row per key, as if upserting them one at a time in ``order_by`` order.

    Insert-only columns come from the first record; updatable columns, and ``_loaded_at`` if present, from the last.
    Columns in ``sparse`` take their last non-null value, and the flags in ``counted`` become counts. Adds
    ``first_arrival``, ``last_arrival`` and ``record_count``. This uses an aggregate rather than a window, so hot keys
    are partially aggregated before the shuffle. Records with a null key remain separate rows.

    When there are no hot keys, ``keep_neighbours`` reduces shuffle size: it skips map-side aggregation and instead
    partitions by key prefix to co-locate adjacent keys.
    """
    audit_cols = [LOADED_AT] if LOADED_AT in records.columns else []
    extra_aggs = {
        **{
            name: f"max_by({name}, _arrival) FILTER (WHERE {name} IS NOT NULL)"
            for name in sparse
        },
        **{name: f"count_if({name})" for name in counted},
        "first_arrival": "min(_arrival)",
        "last_arrival": "max(_arrival)",
        "record_count": "count(*)",
    }
    aggs = {
        "_first": "min_by(_kept, _arrival)",
        "_last": "max_by(_amendable, _arrival)",
        **extra_aggs,
    }
    # Aggregating strings forces a sort-based aggregate. A leading hash avoids comparing keys, which share a prefix, and
    # pre-packed structs are copied as one block. Together these halve the cost.
    key_hash = F.xxhash64(_key_prefix(KEY) if keep_neighbours else KEY)
    hashed_df = records.withColumn(
        "_hash", F.when(F.isnull(KEY), F.xxhash64(F.expr(order_by))).otherwise(key_hash)
    )
    packed_df = hashed_df.selectExpr(
        "_hash",
        KEY,
        f"{order_by} AS _arrival",
        f"{struct_sql(INSERT_ONLY_COLUMNS)} AS _kept",
        f"{struct_sql([*UPDATABLE_COLUMNS, *audit_cols])} AS _amendable",
        *sparse,
        *counted,
    )
    if keep_neighbours:
        packed_df = packed_df.repartition("_hash")
    deduped_df = packed_df.groupBy("_hash", KEY).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )
    value_cols = [
        f"_first.{name}" if name in INSERT_ONLY_COLUMNS else f"_last.{name}"
        for name in [*FACT_NAMES, *audit_cols]
        if name != KEY
    ]
    return deduped_df.selectExpr(KEY, *value_cols, *extra_aggs)


def deduplicate_with_scratch(
    records: DataFrame,
    scratch: Scratch,
    order_by: str = "record_id",
    *,
    sparse: Sequence[str] = (),
    counted: Sequence[str] = (),
    check: Callable[[MaterializedTable], None] | None = None,
) -> DataFrame:
    """Like :func:`deduplicate_records`, but stage the records in ``scratch`` first.

    For large inputs, only records with duplicate keys are shuffled. ``check`` is called with the staged table and its
    ``keyless`` metric before any shuffle, and may raise.
    """
    value_cols = [
        *FACT_NAMES,
        *([LOADED_AT] if LOADED_AT in records.columns else []),
        *sparse,
    ]
    null_key_count = F.count_if(F.isnull(KEY))
    staged = scratch.save(
        records.selectExpr(*value_cols, *counted, f"{order_by} AS arrival"),
        keyless=null_key_count,
    )
    if check:
        check(staged)
    if can_broadcast(staged.size):
        return deduplicate_records(
            staged.rows, "arrival", sparse=sparse, counted=counted
        )
    duplicate_keys = _find_duplicate_keys(staged.rows, scratch)
    candidates_df, unique_df = _split_by_duplicate_keys(
        staged.rows, duplicate_keys, scratch
    )
    deduped_df = unique_df.selectExpr(
        *value_cols,
        *(f"bigint({name} IS TRUE) AS {name}" for name in counted),
        *("arrival AS first_arrival", "arrival AS last_arrival", "1L AS record_count"),
    )
    if hot_key_count := duplicate_keys.metrics["frequent"]:
        hot_df, candidates_df = split_by_join(
            candidates_df, duplicate_keys.rows.filter("is_frequent"), hot_key_count
        )
        deduped_df = deduped_df.unionByName(
            deduplicate_records(hot_df, "arrival", sparse=sparse, counted=counted)
        )
    return deduplicate_records(
        candidates_df, "arrival", sparse=sparse, counted=counted, keep_neighbours=True
    ).unionByName(deduped_df)


def split_duplicate_candidates(
    records: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split materialized records into those with a possibly duplicate or null key, and those with a unique key."""
    return _split_by_duplicate_keys(
        records, _find_duplicate_keys(records, scratch), scratch
    )


def _find_duplicate_keys(records: DataFrame, scratch: Scratch) -> MaterializedTable:
    counts_df = (
        records.filter(F.isnotnull(KEY)).groupBy(KEY).count().filter("count > 1")
    )
    keys_df = counts_df.select(
        KEY, (F.col("count") > HOT_KEY_THRESHOLD).alias("is_frequent")
    )
    return scratch.save(keys_df, frequent=F.count_if("is_frequent"))


def _split_by_duplicate_keys(
    records: DataFrame, duplicate_keys: MaterializedTable, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    candidates_df, unique_df = KeySet(
        duplicate_keys.rows, duplicate_keys.size, scratch
    ).sift(records.filter(F.isnotnull(KEY)))
    return candidates_df.union(records.filter(F.isnull(KEY))), unique_df


def get_latest_records(
    records: DataFrame, columns: Sequence[str] = UPDATABLE_COLUMNS
) -> DataFrame:
    """Return ``record_id`` and ``columns`` from the latest typed record for each key."""
    packed_df = records.selectExpr(
        KEY, "record_id", f"{struct_sql(['record_id', *columns])} AS record"
    )
    return (
        packed_df.groupBy(KEY)
        .agg(F.max_by("record", "record_id").alias("latest"))
        .select(KEY, "latest.*")
    )


def merge(
    stored_df: DataFrame,
    batch_df: DataFrame,
    *,
    known_keys: DataFrame,
    known_count: int,
    known_bytes: int = 0,
    updates: Mapping[str, str] = DEFAULT_UPDATE_CONDITIONS,
    sparse: Collection[str] = (),
    key_set: KeySet | None = None,
) -> DataFrame:
    """Upsert ``batch_df``, which has one row per key, into ``stored_df`` and return the result.

    ``known_keys`` holds the ``known_count`` batch keys that are already stored, whose new values take at most
    ``known_bytes``. They split the batch into updates and inserts, which avoids a full outer join: however large the
    batch, the stored rows are not shuffled as long as the updates can be broadcast. ``sparse`` columns, which may have
    any name, are only updated with non-null values. Stored columns missing from the batch are null in inserted rows.
    Passing the known keys as ``key_set`` splits the batch without a shuffle even if they are too many to broadcast.
    """

    def merge_column(name: str) -> Column:
        if name in updates:
            should_update = f"batch.{KEY} IS NOT NULL AND ({updates[name]})"
            return F.expr(f"IF({should_update}, batch.{name}, stored.{name}) AS {name}")
        stored_col = F.col(f"stored.{quoted_sql(name)}")
        return (
            F.coalesce(f"batch.{quoted_sql(name)}", stored_col).alias(name)
            if name in sparse
            else stored_col
        )

    columns = stored_df.columns
    join_cond = F.expr(f"stored.{KEY} = batch.{KEY}")
    source_df = batch_df.drop(*set(batch_df.columns) - set(columns))
    updates_df, inserts_df = (
        key_set.split(source_df)
        if key_set
        else split_by_join(source_df, known_keys, known_count)
    )
    if key_set and not can_broadcast(known_count, known_bytes):
        stored_df, updates_df = (
            df.repartition(_key_prefix(KEY)) for df in (stored_df, updates_df)
        )
        join_cond &= _key_prefix(f"stored.{KEY}") == _key_prefix(f"batch.{KEY}")
    joined_df = stored_df.alias("stored").join(
        with_join_hint(updates_df, known_count, known_bytes).alias("batch"),
        join_cond,
        "left",
    )
    return joined_df.select(*map(merge_column, columns)).unionByName(
        inserts_df, allowMissingColumns=True
    )


def _key_prefix(key: str) -> Column:
    """Drop the key's last two characters. Rows with adjacent keys are similar and compress well when co-located."""
    return F.expr(f"substring({key}, 1, greatest(length({key}) - 2, 2))")
