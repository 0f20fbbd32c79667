"""Resumable extraction of a date window from the source API into a landing directory, run on the executors.

Sequential pagination would leave the cluster idle, so record counts are fetched first. The counts determine every
page up front, which allows the pages to be fetched in parallel::

    <landing_dir>/<since>_<until>/plan/                 one row per page to fetch
    <landing_dir>/<since>_<until>/answers/call=<n>/     one row per page attempted in a call, with its body on success
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskbook.functions.common import total, utc_timestamp
from caskbook.operators.normalize import convert
from caskbook.operators.window import DateWindow, date_literal
from caskbook.schema import KEY, RAW_FIELDS
from caskbook.sources.api import PagedApi, SourceError
from caskbook.sources.files import FileSystem
from caskbook.sources.pages import explode_page_records, parse_pages
from caskbook.sources.scratch import Scratch
from caskbook.sources.store import no_rows
from caskbook.sources.tables import repartition_small_input

# Commit results after this many pages per connection to limit how much is refetched after an executor failure.
PAGES_PER_TASK = 50

_PLAN_SCHEMA = "page_no int, since date, until date, offset bigint, records int"
_FETCH_RESULT_SCHEMA = "page_no int, requests int, body string, error string"
_FETCH_RESULT_FIELDS = {
    "page_no": pa.int32(),
    "requests": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
}

# Each body is several megabytes. By default, the Parquet writer buffers 100 rows before checking their size, and the
# reader batches up to thousands of rows per row group. Small row groups bound memory use and keep files splittable.
_FETCH_RESULT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**20,
    "parquet.block.row.count.limit": 4,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#body": False,
}


class Pull:
    """Extraction of one date window. All state is stored in ``landing_dir``, so another process can resume it."""

    def __init__(
        self, spark: SparkSession, api: PagedApi, window: DateWindow, landing_dir: str
    ):
        self._spark = spark
        self._api = api
        self._window = window
        self._files = FileSystem(spark, landing_dir)
        self._plan, self._answers = (
            f"{landing_dir}/{window.since}_{window.until}/{name}"
            for name in ("plan", "answers")
        )

    def fetch(self) -> None:
        """Fetch and land all pending pages. Raises :class:`SourceError` if a page fails; landed pages are kept."""
        if not self._files.exists(f"{self._plan}/_SUCCESS"):
            self._planned_pages().write.mode("append").parquet(self._plan)
        plan_df = self._spark.read.schema(_PLAN_SCHEMA).parquet(self._plan).distinct()
        call_no = len(self._files.matching(f"{self._answers}/call=*")) + 1
        api = self._api

        with Scratch(self._spark) as scratch:
            batch_col = F.floor(
                (F.col("page_no") - 1) / (api.connections * PAGES_PER_TASK)
            )
            landed_df = self._tried().filter("error IS NULL").select("page_no")
            pending = scratch.save(
                plan_df.join(landed_df, "page_no", "left_anti"),
                waves=F.collect_set(batch_col),
            )
            for batch_no in sorted(pending.metrics["waves"]):
                requests_df = pending.rows.filter(
                    batch_col == batch_no
                ).repartitionById(api.connections, F.col("page_no"))
                results_df = requests_df.mapInArrow(
                    partial(_fetch_pages, api=api), _FETCH_RESULT_SCHEMA
                )
                results_df.write.mode("append").options(
                    **_FETCH_RESULT_WRITE_OPTIONS
                ).parquet(f"{self._answers}/call={call_no}")
                if (
                    failed := self._tried()
                    .filter(F.col("call") == call_no)
                    .select("page_no", "error")
                    .dropna()
                    .first()
                ):
                    raise SourceError(
                        f"page {failed.page_no} could not be fetched: {failed.error}"
                    )

    def records(self, fetched_at: datetime) -> DataFrame:
        """Return the landed raw records, with a ``record_id`` that increases in source order."""
        return self._page_records().select(
            F.expr("shiftleft(bigint(page_no), 32) + row_no").alias("record_id"),
            F.lit(None).cast("bigint").alias("run_id"),
            utc_timestamp(fetched_at).alias("landed_at"),
            *RAW_FIELDS,
        )

    def report(self) -> DataFrame:
        """Summarize each landed page: landing call, total requests, record count, first and last key, and sales."""
        fetch_stats = self._tried().groupBy("page_no")
        fetch_stats = fetch_stats.agg(
            F.max("call").alias("landed_in_call"),
            F.sum("requests").cast("int").alias("request_count"),
        )
        record_stats = convert(self._page_records(), "page_no", "row_no").groupBy(
            "page_no"
        )
        record_stats = record_stats.agg(
            F.count("*").alias("record_count"),
            F.min_by(KEY, "row_no").alias("first_key"),
            F.max_by(KEY, "row_no").alias("last_key"),
            total(F.when(F.col("is_valid"), F.col("sale_dollars"))).alias(
                "total_sale_dollars"
            ),
        )
        return fetch_stats.join(record_stats, "page_no")

    def _planned_pages(self) -> DataFrame:
        """Plan the pages for each queried date range. The unpartitioned running sum only processes one row per range.

        Each range ends with a partial (possibly empty) page, so records added after the count are detected.
        """
        api, (since, until) = self._api, self._window
        step_days = api.days_per_query or max((until - since).days + 1, 1)
        starts_df = self._window.days(self._spark, "since", api.connections)
        starts_df = starts_df.filter(
            F.datediff("since", date_literal(since)) % step_days == 0
        )
        spans_df = starts_df.withColumn(
            "until", F.least(F.date_add("since", step_days - 1), date_literal(until))
        )
        counts_df = spans_df.mapInArrow(
            partial(_fetch_span_counts, api=api), "since date, until date, size bigint"
        )
        spans_df = counts_df.filter("size > 0")

        record_count = F.col("size")
        page_count = F.floor(F.col("size") / api.page_size) + 1
        spans_df = spans_df.withColumn(
            "pages_before", F.sum(page_count).over(Window.orderBy("since")) - page_count
        )
        offsets = F.posexplode(
            F.sequence(F.lit(0), record_count, F.lit(api.page_size))
        ).alias("number", "offset")
        return spans_df.select("*", offsets).select(
            (F.col("pages_before") + F.col("number") + 1).cast("int").alias("page_no"),
            "since",
            "until",
            "offset",
            F.least(record_count - F.col("offset"), F.lit(api.page_size))
            .cast("int")
            .alias("records"),
        )

    def _tried(self) -> DataFrame:
        schema = f"{_FETCH_RESULT_SCHEMA}, call int"
        if not self._files.exists(self._answers):
            return no_rows(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._answers)

    def _page_records(self) -> DataFrame:
        """Parse landed pages into records, repartitioning so parallelism is not limited by the connection count."""
        pages_df = self._tried().filter("error IS NULL").select("page_no", "body")
        if self._files.exists(self._answers):
            pages_df = repartition_small_input(pages_df, self._answers, "page_no")
        return explode_page_records(parse_pages(pages_df), "page_no")


def _fetch_span_counts(
    batches: Iterable[pa.RecordBatch], api: PagedApi
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "size",
            pa.array([api.count(**span) for span in batch.to_pylist()], pa.int64()),
        )


def _fetch_pages(
    batches: Iterable[pa.RecordBatch], api: PagedApi
) -> Iterator[pa.RecordBatch]:
    """Yield one fetch result per page. Stop at the partition's first failure, since the source is likely down."""
    for page in sorted(
        (page for batch in batches for page in batch.to_pylist()),
        key=lambda page: page["page_no"],
    ):
        page_no = page.pop("page_no")
        result = api.page(**page)
        yield pa.RecordBatch.from_pylist(
            [{"page_no": page_no, **result._asdict()}], pa.schema(_FETCH_RESULT_FIELDS)
        )
        if result.error:
            return
