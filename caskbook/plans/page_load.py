"""Load landed pages. Each pull is loaded independently, up to but not including its first bad page."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.conversion import date_text_sql, outside_window_sql
from caskbook.operators.joins import lookup_join
from caskbook.operators.normalize import convert
from caskbook.plans.upsert import stage_batch, upsert
from caskbook.plans.warehouse import Warehouse
from caskbook.schema import LOADED_AT
from caskbook.sources.pages import explode_page_records, parse_pages
from caskbook.sources.scratch import Scratch

log = logging.getLogger(__name__)

FAILED_PULLS = "failed_pulls"
PAGE_ARRIVAL_ORDER = "struct(page_id, row_no)"
PAGE_ERROR_SQL = "IF(row_no IS NULL, 'unreadable', 'invalid_record')"


@dataclass(frozen=True)
class PageLoadSummary:
    records_loaded: int
    inserted: int
    updated: int
    out_of_window: int
    failed_pulls: int


def convert_page_records(pages: DataFrame) -> DataFrame:
    """Parse ``pages`` into typed records. An unreadable page produces one invalid row with a null ``row_no``."""
    page_columns = ("page_id", "pull_id", "fetched_at", "since_date", "until_date")
    non_empty_pages = parse_pages(pages).filter("records IS NULL OR size(records) > 0")
    return convert(
        explode_page_records(non_empty_pages, *page_columns, keep_empty=True),
        "page_id",
        "row_no",
        "pull_id",
        f"fetched_at AS {LOADED_AT}",
        f"{outside_window_sql(date_text_sql())} AS out_of_window",
    )


def load_pages(warehouse: Warehouse, pages: DataFrame) -> PageLoadSummary:
    """Merge the pages of all pulls in arrival order, and append each failed pull to the ``failed_pulls`` table.

    A page is bad if it is unreadable or contains an invalid record. Records outside their page's requested window are
    loaded with a warning.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as transaction:
        records = scratch.save(convert_page_records(pages)).rows
        failures = scratch.save(_find_failed_pulls(records))
        cutoffs = failures.rows.select("pull_id", "first_bad_page")
        records_with_cutoff = lookup_join(
            records, cutoffs, "pull_id", size=failures.size, spread="page_id"
        )
        records_to_load = records_with_cutoff.filter(
            "first_bad_page IS NULL OR page_id < first_bad_page"
        )

        result = upsert(
            transaction,
            stage_batch(records_to_load, scratch, PAGE_ARRIVAL_ORDER),
            scratch,
        )
        transaction.append(FAILED_PULLS, failures.rows)

    out_of_window = result.batch.out_of_window
    if failures.size:
        log.warning(
            "%d pulls stopped at a bad page; see table %s", failures.size, FAILED_PULLS
        )
    if out_of_window:
        log.warning(
            "%d loaded records lie outside the window of their page", out_of_window
        )
    return PageLoadSummary(
        result.batch.valid_records,
        result.inserted,
        result.updated,
        out_of_window,
        failures.size,
    )


def _find_failed_pulls(records: DataFrame) -> DataFrame:
    first_error = f"min(struct(page_id AS first_bad_page, {PAGE_ERROR_SQL} AS reason)) FILTER (WHERE NOT is_valid)"
    pulls = records.groupBy("pull_id").agg(
        F.expr(first_error).alias("fault"), F.count("row_no").alias("pull_records")
    )
    return pulls.filter("fault IS NOT NULL").select(
        "pull_id", "fault.*", "pull_records"
    )
