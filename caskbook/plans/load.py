"""Incremental load: read the watermark, select a date window, validate and upsert its records, update the watermark."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.defaults import FEED
from caskbook.functions.common import as_utc, utc_timestamp
from caskbook.functions.conversion import (
    date_text_sql,
    is_blank_sql,
    outside_window_sql,
)
from caskbook.operators.marks import get_watermark, upsert_watermark
from caskbook.operators.normalize import convert_or_reject, with_validation_errors
from caskbook.operators.window import DateWindow, filter_to_window, get_next_window
from caskbook.plans.history import record_uncommitted_run
from caskbook.plans.upsert import MergeResult, stage_batch, upsert
from caskbook.plans.warehouse import (
    FACTS,
    WATERMARKS,
    QUARANTINE,
    Warehouse,
    read_facts,
)
from caskbook.quality.gates import audit_days, get_audit_window
from caskbook.schema import LOADED_AT, RAW_KEY
from caskbook.sources.api import PagedApi
from caskbook.sources.pull import Pull
from caskbook.sources.scratch import MaterializedTable, Scratch, new_folder
from caskbook.sources.store import Transaction

log = logging.getLogger(__name__)


class LoadError(ValueError):
    """The batch was rejected and none of it was committed. ``counts`` holds the metrics for the run summary."""

    def __init__(self, message: str, **counts: int):
        super().__init__(message)
        self.counts = counts


class InvalidRecordsError(LoadError):
    """The batch contains records that failed validation."""


class AuditError(LoadError):
    """The batch would push a day's row count or dollar-amount null rate above the audit threshold."""


@dataclass(frozen=True)
class LoadRequest:
    """Parameters for a load run.

    Attributes:
        run_at: Run time in UTC. Used as the load timestamp of merged rows and to determine yesterday's date.
        since: First date to load. Defaults to the day after the watermark.
        until: Last date to load. Defaults to yesterday.
        feed: Name of the feed whose watermark is read and updated.
        overlap_days: Number of previously loaded days to reprocess to pick up corrections.
        quarantine: Quarantine invalid records instead of failing.
        audit: Check the volume and null rate of each merged day, and fail before the commit on an anomaly.
        forward_only: Prevent a backfill from rewinding the watermark, which would make the next run reload later days.
        prefiltered: The source has already filtered the records to this window. All are loaded, and out-of-window
            dates only log a warning.
        on_failure: Callback invoked with the error message and elapsed seconds before the error is re-raised.
    """

    run_at: datetime
    since: date | None = None
    until: date | None = None
    feed: str = FEED
    overlap_days: int = 0
    quarantine: bool = False
    audit: bool = False
    forward_only: bool = False
    prefiltered: bool = False
    on_failure: Callable[[str, float], None] | None = None


@dataclass(frozen=True)
class RunSummary:
    """Status and metrics of a load run.

    ``missing_key_records`` is only populated for failed runs; successful runs quarantine their invalid records.
    ``gap_days`` is the number of days skipped between the watermark and the start of an explicit window.
    """

    status: str
    since_date: date
    until_date: date
    window_records: int = 0
    invalid_records: int = 0
    missing_key_records: int = 0
    records_loaded: int = 0
    inserted: int = 0
    updated: int = 0
    out_of_window: int = 0
    gap_days: int = 0
    elapsed_seconds: float = field(default=0.0, compare=False)


def run_load(
    warehouse: Warehouse, raw_df: DataFrame, request: LoadRequest
) -> RunSummary:
    """Load one date window from ``raw_df``, using ``record_id`` as the arrival order.

    Facts and watermark are committed atomically, so a failed run is safe to retry. Raises :class:`LoadError` for a
    rejected batch and ``ConcurrentWriteError`` if another run committed first. Every outcome is recorded for
    :func:`caskbook.plans.history.load_history`.
    """
    return LoadRun(warehouse, request).complete(raw_df)


def load_from_api(
    warehouse: Warehouse,
    api: PagedApi,
    request: LoadRequest,
    landing: str | None = None,
) -> RunSummary:
    """Like :func:`run_load`, but fetch the window's records from the source API.

    If a ``landing`` directory is given, fetched pages are persisted there. While the warehouse version is unchanged,
    a rerun for the same window fetches only the missing pages.
    """
    spark = warehouse.spark
    run = LoadRun(warehouse, replace(request, prefiltered=True))
    pages_dir = (
        f"{landing}/after-version-{warehouse.version()}"
        if landing
        else new_folder(spark, "pull").path
    )
    pull = Pull(spark, api, run.window, pages_dir)
    with run.noting_failure():
        pull.fetch()
    return run.complete(pull.records(request.run_at))


def attempt_load(
    warehouse: Warehouse, raw_df: DataFrame, request: LoadRequest
) -> RunSummary:
    """Like :func:`run_load`, but log a :class:`LoadError` and return a ``failed`` summary instead of raising."""
    return LoadRun(warehouse, request).attempt(raw_df)


def backfill(
    warehouse: Warehouse,
    df: DataFrame,
    start: date,
    end: date,
    run_at: datetime,
    **options,
) -> RunSummary:
    """Reload the dates from ``start`` to ``end``. Repeated runs never create duplicate keys."""
    return run_load(warehouse, df, LoadRequest(run_at, start, end, **options))


def merge_valid_records(
    warehouse: Warehouse, raw_df: DataFrame, loaded_at: datetime
) -> None:
    """Upsert valid records and quarantine the rest, without filtering by date or updating the watermark."""
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as transaction:
        load_records(transaction, raw_df, loaded_at, scratch, quarantine=True)


class LoadRun:
    """The individual steps of :func:`run_load`, for callers that need to inspect the merge or act before the commit.

    The constructor initializes the store and resolves the load window. With ``keep_scratch``, ``merge`` and
    ``audited_days`` stay readable until the application ends. ``track`` lists the target columns whose existing values
    the merge captures.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        request: LoadRequest,
        *,
        keep_scratch: bool = False,
        track: Sequence[str] = (),
    ):
        self._started = time.monotonic()
        self._warehouse = warehouse
        self._request = request
        self._scratch = Scratch(warehouse.spark)
        self._keep_scratch = keep_scratch
        self._track = track
        warehouse.set_up()
        self._transaction = warehouse.begin()
        self._mark = get_watermark(self._transaction.read(WATERMARKS), request.feed)
        self.window: DateWindow = get_next_window(
            self._mark,
            as_utc(request.run_at).date(),
            since=request.since,
            until=request.until,
            overlap_days=request.overlap_days,
        )
        self.merge: MergeResult | None = None
        self.audited_days: DataFrame | None = None

    def complete(self, raw_df: DataFrame) -> RunSummary:
        """Write the facts and commit the run."""
        try:
            self.write_facts(raw_df)
        finally:
            if not self._keep_scratch:
                self._scratch.remove()
        return self.finish()

    def attempt(self, raw_df: DataFrame) -> RunSummary:
        """Like :meth:`complete`, but log a :class:`LoadError` and return a ``failed`` summary instead of raising."""
        try:
            return self.complete(raw_df)
        except LoadError as error:
            log.error("%s failed: %s", self._request.feed, error)
            return self.summary("failed", **error.counts)

    def write_facts(self, raw_df: DataFrame) -> None:
        """Validate the window's records and write the merged files, which stay uncommitted until :meth:`finish`."""
        if self.window.is_empty:
            return
        request = self._request
        with self.noting_failure():
            self.merge = load_records(
                self._transaction,
                (
                    raw_df
                    if request.prefiltered
                    else filter_to_window(raw_df, self.window)
                ),
                request.run_at,
                self._scratch,
                quarantine=request.quarantine,
                expected=self.window if request.prefiltered else None,
                track=self._track,
            )
            if request.audit:
                self._audit()

    def finish(self) -> RunSummary:
        """Update the watermark, even if the window had no records, and commit it atomically with the facts."""
        if self.window.is_empty:
            summary = self.summary("skipped")
            self._note_idle_run(summary)
        else:
            with self.noting_failure():
                summary = self._commit()
        log.info("%s: %s", self._request.feed, summary)
        return summary

    @contextmanager
    def noting_failure(self) -> Iterator[None]:
        """Wrap a load step. On an error before the commit, roll back, alert, record the failure and re-raise."""
        start_version = self._transaction.version
        try:
            yield
        except Exception as error:
            if self._transaction.version == start_version:
                self._transaction.roll_back()
                self._report(error)
            raise

    def summary(self, status: str, **counts: int) -> RunSummary:
        """Build a summary of this run, including its window and the elapsed time so far."""
        return RunSummary(
            status,
            *self.window,
            **counts,
            elapsed_seconds=round(time.monotonic() - self._started, 2),
        )

    def _report(self, error: Exception) -> None:
        """Alert and record the failure. Callback and store errors are only logged, so they cannot mask ``error``."""
        summary = self.summary(
            "failed", **(error.counts if isinstance(error, LoadError) else {})
        )
        message = str(error) or type(error).__name__
        callback = self._request.on_failure
        if callback:
            try:
                callback(message, summary.elapsed_seconds)
            except Exception:
                log.exception("the alert was not delivered")
        try:
            self._note_idle_run(
                summary, error_text=message, alert_count=int(callback is not None)
            )
        except Exception:
            log.exception("the failed run could not be noted")

    def _note_idle_run(self, summary: RunSummary, **details: object) -> None:
        snapshot = self._warehouse.begin()
        history_entry = self._note(
            summary,
            get_watermark(snapshot.read(WATERMARKS), self._request.feed),
            snapshot,
        )
        record_uncommitted_run(
            self._warehouse, snapshot.version, history_entry | details
        )

    def _note(
        self, summary: RunSummary, watermark: date | None, transaction: Transaction
    ) -> dict[str, object]:
        run_metadata = {
            "feed_name": self._request.feed,
            "run_at": as_utc(self._request.run_at),
            "alert_count": 0,
        }
        return {
            **run_metadata,
            **asdict(summary),
            "mark_after": watermark,
            "fact_rows": transaction.read(FACTS).count(),
        }

    def _audit(self) -> None:
        """Audit the sale dates present in the batch. Other stored dates serve only as the baseline."""
        audit_df = audit_days(
            read_facts(self._transaction, get_audit_window(self.window)), self.window
        )
        audit_df = audit_df.join(
            self.merge.batch.rows.select("sale_date").distinct(),
            "sale_date",
            "left_semi",
        )
        finding = F.concat("finding", F.lit(" on "), F.col("sale_date").cast("string"))
        audited = self._scratch.save(
            audit_df, failed=F.count("finding"), example=F.min(finding)
        )
        self.audited_days = audited.rows if audited.size else None
        if failed_count := audited.metrics["failed"]:
            message = f"{failed_count} of {audited.size} days fail the audit, such as for {audited.metrics['example']}"
            raise AuditError(message, window_records=self.merge.batch.records)

    def _commit(self) -> RunSummary:
        request, (since, until), batch = self._request, self.window, self.merge.batch
        watermark = (
            max(until, self._mark) if request.forward_only and self._mark else until
        )
        with self._transaction as transaction:
            watermarks_df = upsert_watermark(
                transaction.read(WATERMARKS),
                request.feed,
                watermark,
                request.run_at,
                batch.valid_records,
            )
            transaction.replace(WATERMARKS, watermarks_df)
            summary = self.summary(
                "success",
                window_records=batch.records,
                invalid_records=batch.invalid_records,
                records_loaded=batch.valid_records,
                inserted=self.merge.inserted,
                updated=self.merge.updated,
                out_of_window=batch.out_of_window,
                gap_days=max((since - self._mark).days - 1, 0) if self._mark else 0,
            )
            transaction.note = self._note(summary, watermark, transaction)
        return summary


def load_records(
    transaction: Transaction,
    raw_df: DataFrame,
    loaded_at: datetime,
    scratch: Scratch,
    *,
    quarantine: bool = False,
    expected: DateWindow | None = None,
    track: Sequence[str] = (),
) -> MergeResult:
    """Upsert ``raw_df`` in ``record_id`` order, warning on dates outside ``expected``. The watermark is unchanged."""
    flag_exprs = []
    if expected:
        flag_exprs.append(
            outside_window_sql(date_text_sql(), *(f"'{day}'" for day in expected))
            + " AS out_of_window"
        )
    typed_df = convert_or_reject(raw_df, "record_id", *flag_exprs).withColumn(
        LOADED_AT, utc_timestamp(loaded_at)
    )
    batch = stage_batch(
        typed_df, scratch, check=None if quarantine else _raise_on_invalid_records
    )
    if batch.invalid_records:
        quarantine_records(transaction, batch.rejected)
    if batch.out_of_window:
        log.warning(
            "%d loaded records are not dated from %s to %s",
            batch.out_of_window,
            *expected,
        )
    result = upsert(transaction, batch, scratch, track=track)
    log.info(
        "%d source records: %d inserted, %d updated, %d quarantined",
        batch.records,
        result.inserted,
        result.updated,
        batch.invalid_records,
    )
    return result


def _raise_on_invalid_records(typed: MaterializedTable) -> None:
    if invalid_count := typed.metrics["keyless"]:
        rejected_df = typed.rows.filter("rejected IS NOT NULL").select("rejected.*")
        missing_key_count = (
            rejected_df.filter(is_blank_sql(RAW_KEY))
            .select("record_id")
            .distinct()
            .count()
        )
        raise InvalidRecordsError(
            f"{invalid_count} of {typed.size} records are invalid; {missing_key_count} of them lack {RAW_KEY}",
            window_records=typed.size,
            invalid_records=invalid_count,
            missing_key_records=missing_key_count,
        )


def quarantine_records(transaction: Transaction, rejected_df: DataFrame) -> None:
    """Append raw records and their validation errors to the quarantine table, skipping any already quarantined."""
    if QUARANTINE in transaction:
        new_df = rejected_df.join(
            transaction.read(QUARANTINE), ["record_id", "landed_at"], "left_anti"
        )
        rejected_df = new_df.selectExpr(*rejected_df.columns)
    transaction.append(QUARANTINE, with_validation_errors(rejected_df))
