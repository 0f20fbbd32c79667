"""Query plan tests for code where a small change could cause a large performance regression."""

from __future__ import annotations

import re
from datetime import date

import pytest

from caskbook import DateWindow
from caskbook.operators.joins import BROADCAST_THRESHOLD_BYTES, BROADCAST_ROWS
from caskbook.operators.merge import deduplicate_records, merge
from caskbook.operators.normalize import convert_or_reject, valid_records
from caskbook.operators.window import filter_to_window
from caskbook.plans.page_load import convert_page_records
from caskbook.quality.columns import build_constraint_report
from caskbook.reports import jobs as reports
from caskbook.sources.tables import invoice_facts, landed_pages, source_records
from tests.support import setting

# The JVM does not JIT-compile methods above this bytecode size; they are always interpreted.
JIT_METHOD_LIMIT = 8_000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield explain


@pytest.fixture
def raw(spark, sample_dir):
    return source_records(spark, sample_dir, for_parsing=False)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_date_window_filter_is_pushed_down_to_raw_scan(plan_of, raw):
    plan = plan_of(
        filter_to_window(raw, DateWindow(date(2019, 4, 1), date(2019, 4, 7)))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2019-04-\),LessThanOrEqual\(date,2019-04\.\)",
        plan,
    )


def test_records_are_converted_once_and_shuffled_once(plan_of, raw):
    plan = plan_of(deduplicate_records(valid_records(raw, "record_id")))
    assert (plan.count("as decimal(12,2))"), count_shuffles(plan)) == (1, 1)
    assert "partial_min_by" in plan


def test_conversion_codegen_stays_below_jit_method_limit(
    spark, sample_dir, plan_of, raw
):
    year_df = filter_to_window(raw, DateWindow(date(2019, 1, 1), date(2019, 12, 31)))
    steps = {
        "staging": deduplicate_records(
            convert_or_reject(year_df, "record_id"), sparse=["rejected"]
        ),
        "pages": convert_page_records(landed_pages(spark, sample_dir)),
        "constraints": build_constraint_report(raw),
    }
    for name, df in steps.items():
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT, name


def test_merge_broadcasts_updates_only_within_thresholds(spark, sample_dir, plan_of):
    def explain_merge(known_count: int, known_bytes: int = 0) -> str:
        target_df, batch_df, known_keys_df = (
            invoice_facts(spark, sample_dir) for _ in range(3)
        )
        return plan_of(
            merge(
                target_df,
                batch_df,
                known_keys=known_keys_df,
                known_count=known_count,
                known_bytes=known_bytes,
            )
        )

    assert count_shuffles(explain_merge(BROADCAST_ROWS)) == 0
    assert "Broadcast" not in explain_merge(BROADCAST_ROWS + 1)
    assert "SortMergeJoin LeftOuter" in explain_merge(10, BROADCAST_THRESHOLD_BYTES + 1)


def test_latest_daily_sales_prunes_columns_and_avoids_full_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.latest_daily_sales(spark, sample_dir))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4
    assert ("TakeOrderedAndProject" in plan, count_shuffles(plan)) == (True, 1)
