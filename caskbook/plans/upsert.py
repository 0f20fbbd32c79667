"""Stage and merge batches into the stored fact table.

1. :func:`stage_batch` deduplicates the records by key and writes them. It is the only pass over the source.
2. :func:`upsert` scans the keys and dates of the fact table to find which staged keys exist, and in which files. It
   joins on the key alone, because a correction may move a line to any other date.
3. It rewrites only the files that contain a changed row, and compacts the small files of the months it adds to.
   Unless the merge is small, unaffected rows in those files and new rows that are already clustered by month
   skip the shuffle.
4. Stored summaries are updated incrementally from the matched rows before and after the merge.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import month_start
from caskbook.operators.joins import can_broadcast, with_join_hint
from caskbook.operators.key_ranges import build_key_range_filter
from caskbook.operators.key_sets import KeySet
from caskbook.operators.merge import (
    DEFAULT_UPDATE_CONDITIONS,
    deduplicate_with_scratch,
    merge,
)
from caskbook.plans.warehouse import (
    FACTS,
    MIN_FILE_ROWS,
    SUMMARIES,
    update_fact_files,
    rewrite_facts,
)
from caskbook.schema import UPDATABLE_COLUMNS, FACT_COLUMNS, INSERT_ONLY_COLUMNS, KEY
from caskbook.session import tuned_for_wide_rows
from caskbook.sources.files import uri_to_hadoop_path
from caskbook.sources.scratch import MaterializedTable, Scratch
from caskbook.sources.store import Transaction, partition_name

# Per-value overhead in a broadcast row, excluding string data.
_BYTES_PER_VALUE = 16

# Changed files up to this total size are reshuffled with the batch, which produces the fewest output files.
SMALL_MERGE_BYTES = 8 * 2**20


class TextSize(NamedTuple):
    """Size in bytes of a set of string columns in a batch: the total and the per-row maximum."""

    total: int
    largest: int

    @staticmethod
    def of(row_bytes: Column) -> Column:
        """Return an aggregate expression for the sum and maximum of ``row_bytes``."""
        return F.array(
            F.coalesce(F.sum(row_bytes), F.lit(0)),
            F.coalesce(F.max(row_bytes), F.lit(0)),
        )

    def at_most_in(self, row_count: int) -> int:
        return min(self.total, row_count * self.largest)


@dataclass(frozen=True)
class StagedBatch:
    """A batch staged as Parquet: valid records deduplicated by key, and ``rejected`` records unmodified.

    ``sparse`` lists extra columns, outside the declared schema, in which a null preserves the stored value. Rows with
    the same ``_file`` belong to the same month and were written by the same task.
    """

    rows: DataFrame
    rejected: DataFrame | None
    key_set: KeySet
    keys: int
    amendable_text: TextSize
    kept_text: TextSize
    months: Collection[str]
    valid_records: int
    invalid_records: int
    out_of_window: int = 0
    sparse: Collection[str] = ()
    sparse_text: TextSize = TextSize(0, 0)

    @property
    def records(self) -> int:
        return self.valid_records + self.invalid_records

    def most_bytes(self, row_count: int, columns: Collection[str]) -> int:
        """Return an upper bound in bytes for ``row_count`` rows with the key, ``columns`` and the sparse columns."""
        text_sizes = [
            self.amendable_text,
            self.sparse_text,
            *([self.kept_text] if set(INSERT_ONLY_COLUMNS) & set(columns) else []),
        ]
        value_count = row_count * (1 + len(columns) + len(self.sparse))
        return value_count * _BYTES_PER_VALUE + sum(
            size.at_most_in(row_count) for size in text_sizes
        )


@dataclass(frozen=True)
class MergeResult:
    """The result of an upsert. ``before`` holds the pre-merge values of the tracked columns for the matched keys."""

    batch: StagedBatch
    before: DataFrame
    known: KeySet
    matched_keys: int = 0
    matched_months: Collection[str] = ()
    changed_files: Collection[str] = ()
    changed_bytes: int = 0

    @property
    def inserted(self) -> int:
        return self.batch.keys - self.matched_keys

    @property
    def updated(self) -> int:
        """The number of records that matched an existing key, as if the batch had been merged record by record."""
        return self.batch.valid_records - self.inserted

    @property
    def touched_months(self) -> set[str]:
        """The month partitions that contain a merged key, before or after the merge."""
        return {*self.matched_months, *self.batch.months}

    def changes(self) -> DataFrame:
        """Return the staged rows with a ``stored`` struct of pre-merge tracked values, null for inserted keys."""
        return self.with_stored(self.batch.rows)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct of pre-merge tracked values to ``df``, null for unmatched keys.

        Rows that are known to have no match are not shuffled.
        """
        stored_df = self.before.selectExpr(KEY, f"struct(* EXCEPT ({KEY})) AS stored")
        stored_df = with_join_hint(stored_df, self.matched_keys)
        if can_broadcast(self.matched_keys):
            return df.join(stored_df, KEY, "left")
        candidates_df, unmatched_df = self.known.sift(df)
        return candidates_df.join(stored_df, KEY, "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )


def stage_batch(
    records_df: DataFrame,
    scratch: Scratch,
    order_by: str = "record_id",
    *,
    check: Callable[[MaterializedTable], None] | None = None,
) -> StagedBatch:
    """Deduplicate typed records and write them to ``scratch``.

    Two optional columns are supported: ``rejected``, which is set on invalid records instead of a key (see
    :func:`caskbook.operators.normalize.convert_or_reject`), and the ``out_of_window`` flag, which is counted.
    ``check`` can reject the batch before deduplication; see :func:`caskbook.operators.merge.deduplicate_with_scratch`.
    """
    sparse_columns = [name for name in records_df.columns if name == "rejected"]
    flag_columns = [name for name in records_df.columns if name == "out_of_window"]
    has_key = F.col(KEY).isNotNull()

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    with tuned_for_wide_rows(records_df.sparkSession):
        deduplicated_df = deduplicate_with_scratch(
            records_df,
            scratch,
            order_by,
            sparse=sparse_columns,
            counted=flag_columns,
            check=check,
        )
        staged = scratch.save(
            deduplicated_df.withColumn(
                "_file", F.xxhash64(F.spark_partition_id(), month_start())
            ),
            keys=F.count(KEY),
            amendable_text=_text_size([KEY, *UPDATABLE_COLUMNS]),
            kept_text=_text_size(INSERT_ONLY_COLUMNS),
            months=F.collect_set(F.when(has_key, _month_partition())),
            valid_records=sum_if("record_count", has_key),
            invalid_records=sum_if("record_count", ~has_key),
            **{flag: sum_if(flag, has_key) for flag in flag_columns},
        )
    rejected_df = (
        staged.rows.filter(~has_key).select("rejected.*") if sparse_columns else None
    )
    text_sizes = {
        name: TextSize(*staged.metrics[name])
        for name in ("amendable_text", "kept_text")
    }
    valid_df = staged.rows.filter(has_key).drop("rejected")
    return StagedBatch(
        valid_df,
        rejected_df,
        KeySet(valid_df, staged.metrics["keys"], scratch),
        **staged.metrics | text_sizes,
    )


def upsert(
    transaction: Transaction,
    batch: StagedBatch,
    scratch: Scratch,
    *,
    updates: Mapping[str, str] = DEFAULT_UPDATE_CONDITIONS,
    track: Sequence[str] = (),
) -> MergeResult:
    """Merge a staged batch into the transaction's fact table.

    ``track`` lists the columns, in addition to ``sale_date``, whose pre-merge values are included in the result.
    """
    summaries = {
        name: summary for name, summary in SUMMARIES.items() if name in transaction
    }
    summary_inputs = [
        column for summary in summaries.values() for column in summary.inputs
    ]
    stored_df = transaction.read(FACTS)
    tracked_columns = list(dict.fromkeys([KEY, "sale_date", *track, *summary_inputs]))
    empty_df = stored_df.select(*tracked_columns).limit(0)
    result = MergeResult(batch, empty_df, KeySet(empty_df, 0, scratch))
    if not batch.keys:
        return result
    if transaction.folders(FACTS):
        result = _match_batch_keys(batch, stored_df, tracked_columns, updates, scratch)

    def merge_batch(target_df: DataFrame, key_set: KeySet | None = None) -> DataFrame:
        return merge(
            target_df,
            batch.rows,
            known_keys=result.before,
            known_count=result.matched_keys,
            known_bytes=batch.most_bytes(result.matched_keys, updates),
            updates=updates,
            sparse=batch.sparse,
            key_set=key_set,
        )

    def merge_and_split(target_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        candidates_df, unmatched_df = result.known.sift(target_df)
        merged_df = merge_batch(
            candidates_df.withColumn("_file", F.lit(None).cast("long")), result.known
        )
        large_groups = (
            batch.rows.groupBy("_file")
            .count()
            .filter(F.col("count") >= MIN_FILE_ROWS)
            .collect()
        )
        is_clustered = F.isnotnull("_file") & F.col("_file").isin(
            [group_id for group_id, _ in large_groups]
        )
        return merged_df.filter(~is_clustered).drop("_file"), unmatched_df.union(
            merged_df.filter(is_clustered).drop("_file")
        )

    small_files = {
        file for month in batch.months for file in transaction.small_files(FACTS, month)
    }
    if result.changed_bytes <= SMALL_MERGE_BYTES and can_broadcast(result.matched_keys):
        rewrite_facts(transaction, {*result.changed_files, *small_files}, merge_batch)
    else:
        update_fact_files(transaction, result.changed_files, merge_and_split)
        if files_to_compact := small_files.difference(result.changed_files):
            rewrite_facts(transaction, files_to_compact, lambda df: df)
    if summaries:
        with tuned_for_wide_rows(stored_df.sparkSession):
            after_df = merge_batch(result.before, result.known)
            for name, summary in summaries.items():
                transaction.replace(
                    name,
                    summary.refresh(transaction.read(name), result.before, after_df),
                )
    return result


def _match_batch_keys(
    batch: StagedBatch,
    stored_df: DataFrame,
    tracked_columns: Sequence[str],
    updates: Mapping[str, str],
    scratch: Scratch,
) -> MergeResult:
    """Find the batch's keys in the table. The join carries only the key, tracked and update-condition columns."""
    file_info = F.expr("array(_metadata.file_path, string(_metadata.file_size))")
    candidates_df = stored_df.withColumn("_file", file_info).filter(
        build_key_range_filter(batch.rows, batch.keys)
    )
    if not can_broadcast(batch.keys):
        candidates_df, _ = batch.key_set.sift(candidates_df)
    joined_df = candidates_df.alias("stored").join(
        with_join_hint(batch.rows, batch.keys).alias("batch"), KEY
    )
    needs_update = " OR ".join(
        f"({condition})" for condition in dict.fromkeys(updates.values())
    )
    tracked_df = joined_df.selectExpr(
        *(f"stored.{name}" for name in tracked_columns),
        f"IF({needs_update}, stored._file, NULL) AS _file",
    )
    matched = scratch.save(
        tracked_df,
        months=F.collect_set(_month_partition()),
        files=F.collect_set("_file"),
    )
    file_sizes = {
        uri_to_hadoop_path(uri): int(size) for uri, size in matched.metrics["files"]
    }
    months = matched.metrics["months"]
    before_df = matched.rows.drop("_file")
    key_set = KeySet(matched.rows, matched.size, scratch)
    return MergeResult(
        batch,
        before_df,
        key_set,
        matched.size,
        months,
        list(file_sizes),
        sum(file_sizes.values()),
    )


def _text_size(column_names: Collection[str]) -> Column:
    text_columns = (
        column.name
        for column in FACT_COLUMNS
        if column.limit and column.name in column_names
    )
    return TextSize.of(
        F.expr(
            " + ".join(f"coalesce(octet_length({name}), 0)" for name in text_columns)
        )
    )


def _month_partition() -> Column:
    return partition_name(month_start())
