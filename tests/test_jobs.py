"""Test each job against its reference SQL query on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from caskbook.catalog import all_jobs, sql_definition
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]
# These jobs return one row per day or per run, regardless of the input data.
NEVER_EMPTY_JOBS = ["expected_daily_volume", "run_outcome_log"]
WATERMARK_JOBS = [
    "audited_load",
    "extract_and_load",
    "failed_load_summary",
    "overlap_load",
    "restart_after_stop",
]
SIZE_DEPENDENT_JOBS = [
    "code_name_conflicts",
    "double_posted_invoices",
    "fill_missing_attributes",
    "invoice_line_history",
    "item_abc_classes",
    "item_pair_affinity",
    "merge_counts_per_run",
    "overlap_load",
    "refresh_top_categories",
    "star_schema_build",
    "store_identity_groups",
    "stream_correction_alerts",
    "upsert_with_quarantine",
]


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[name](spark, data_dir), sql_definition(JOBS[name]), data_dir
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
@pytest.mark.parametrize("any_size", ["large"], indirect=True)
def test_job_matches_reference_sql_on_large_table_code_paths(
    spark, odd_dir, any_size, name
):
    compare(spark, name, odd_dir)


@pytest.mark.parametrize("name", WATERMARK_JOBS)
@pytest.mark.parametrize("mark", [None, "2099-12-31"])
def test_failed_or_skipped_load_matches_reference_sql(spark, tmp_path, mark, name):
    tables = generate_edge_case_tables(seed=1) | {
        "load_marks": [{"feed_name": "wholesale_daily", "last_loaded_date": mark}]
    }
    tables["source_records"][0] |= {"date": "2019-04-02", "pack": "six"}
    compare(spark, name, write_tables(tmp_path, **tables))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, each in a new session, since query planning dominates at this size."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    # The first streaming query would start the callback server itself, but could race with a second query.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, spark.newSession(), name, data_dir)
        for name in JOBS_WITH_SQL
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_SQL + NEVER_EMPTY_JOBS]
)
def test_estimation_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
