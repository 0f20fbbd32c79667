"""Test data quality checks and reports on small inputs, with hand-computed results for each rule's edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from caskbook.catalog import all_jobs
from tests.support import (
    LANDED_AT,
    LOADED_AT,
    make_fact,
    make_line,
    make_source_records,
    collect_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        name: str, facts=(), records=(), watermark: str | None = None, columns: str = ""
    ) -> list[tuple]:
        watermarks = [{"feed_name": "wholesale_daily", "last_loaded_date": watermark}]
        data_dir = write_tables(
            tmp_path,
            invoice_facts=facts,
            source_records=make_source_records(records),
            load_marks=watermarks,
        )
        return collect_rows(all_jobs()[name](spark, data_dir), *columns.split())

    return run_job


def make_facts(columns: str, *rows: tuple) -> list[dict]:
    """Build fact rows with ascending keys from space-separated column names and tuples of values."""
    return [
        make_fact(f"K-{index:03d}") | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    ]


def test_volume_anomaly_flags_counts_over_three_times_trailing_30_day_average_of_active_days(
    run,
):
    counts = {
        "2019-01-01": 1,
        "2019-01-31": 3,
        "2019-02-01": 10,
        "2019-03-04": 50,
        None: 9,
    }
    days = [(day,) for day, count in counts.items() for _ in range(count)]
    assert run("volume_anomaly", make_facts("sale_date", *days)) == [
        ("2019-01-01", 1, 0, None, False),
        ("2019-01-31", 3, 1, 1.0, False),
        ("2019-02-01", 10, 1, 3.0, True),
        ("2019-03-04", 50, 0, None, False),
    ]


def test_null_rate_check_passes_at_exactly_five_percent(run):
    rows = [
        (datetime(2019, 1, day, 23), dollars)
        for day in (18, 19)
        for dollars in [None] + ["0"] * day
    ]
    assert run("null_rate_check", make_facts("_loaded_at sale_dollars", *rows)) == [
        ("2019-01-18", 19, 1, 1 / 19, True),
        ("2019-01-19", 20, 1, 0.05, False),
    ]


def test_row_with_multiple_known_issues_is_counted_once(run):
    rows = [
        (None, None, "0"),
        (None, "", "1"),
        (None, " ", None),
        (None, "1", "-1"),
        ("2019-01-01", "1", "1"),
    ]
    result = run(
        "known_issue_profile", make_facts("sale_date store_number sale_dollars", *rows)
    )
    assert result == [(None, 4, 1, 1, 1, 2), ("2019-01-01", 1, 0, 0, 0, 0)]


def test_value_range_bounds_are_inclusive(run):
    rows = [(1, "0.00"), (500, "0.01"), (None, "10000.00"), (None, "10000.01")]
    result = {
        column: metrics
        for column, *metrics in run(
            "value_range_check", make_facts("pack sale_dollars", *rows)
        )
    }
    assert result["pack"] == ["1.00", "500.00", 0, 0, 2, True]
    assert result["sale_dollars"] == ["0.00", "10000.01", 1, 1, 0, False]
    assert result["bottles_sold"] == [None, None, 0, 0, 4, True]


def test_fact_table_check_counts_near_duplicate_keys_and_rows_after_watermark(run):
    facts = [
        make_fact("A-1", "2019-01-07"),
        make_fact("a-1", "2019-01-08"),
        make_fact("A-1 ", None),
        make_fact("B", "2018-01-01"),
    ]
    expected = (4, 4, 2, 1, "2018-01-01", "2019-01-08", LOADED_AT, "2019-01-07", 1)
    assert run("fact_table_check", facts, watermark="2019-01-07") == [expected]


def test_each_column_is_validated_against_its_own_constraint(run):
    records = [
        make_line("", "soon", "1e10"),
        make_line("K" * 51, None, "x"),
        make_line("K" * 50, "", ""),
    ]
    result = {
        column: metrics
        for column, *metrics in run("column_constraint_report", records=records)
    }
    assert result["invoice_item_number"] == [1, 1, 0, 0, 1, 51, False]
    assert result["sale_date"] == [2, 0, 0, 0, 0, 4, True]
    assert result["sale_dollars"] == [1, 0, 1, 1, 0, 4, False]
    assert result["city"] == [3, 0, 0, 0, 0, None, True]


def test_column_profile_distinguishes_nulls_empty_strings_and_case_variants(run):
    cities = [("Ames",), ("Ames",), ("ames",), ("",), (" ",), (None,), (None,), (None,)]
    result = {
        column: metrics
        for column, *metrics in run("column_profile", make_facts("city", *cities))
    }
    assert (result["city"], result["pack"], result["sale_dollars"]) == (
        [8, 3, 1, 4, 2],
        [8, 8, 0, 0, 0],
        [8, 0, 0, 1, 8],
    )


def test_amount_consistency_allows_tolerance_of_one_hundredth(run):
    columns = "bottles_sold state_bottle_retail sale_dollars bottle_volume_ml volume_sold_liters volume_sold_gallons"
    rows = [
        (2, "5", "10.01", 750, "1.51", "0.41"),
        (-1, "5", "-5.02", 375, "-0.36", None),
        (None, "5", "1", 1, "10", "2.62"),
    ]
    assert run("amount_consistency", make_facts(columns, *rows)) == [
        ("K-001", "dollars", "-5.02", "-5.00"),
        ("K-001", "liters", "-0.36", "-0.38"),
        ("K-002", "gallons", "2.62", "2.64"),
    ]


def test_sale_date_gaps_include_both_ends_of_loaded_range(run):
    days = [("2012-01-02",), ("2012-01-06",), ("2012-01-09",), ("2012-01-20",), (None,)]
    assert run(
        "sale_date_gaps", make_facts("sale_date", *days), watermark="2012-01-10"
    ) == [
        ("2012-01-01", "2012-01-01", 1, 0),
        ("2012-01-03", "2012-01-05", 3, 3),
        ("2012-01-07", "2012-01-08", 2, 0),
        ("2012-01-10", "2012-01-10", 1, 1),
    ]


def test_duplicate_invoices_require_same_lines_with_same_counts(run):
    items = {
        "B-1": "x",
        "B-2": None,
        "a-7": None,
        "a-9": "x",
        "C-1": "x",
        "C-2": "x",
        "C-3": None,
        "D": "x",
    }
    assert run(
        "double_posted_invoices",
        [make_fact(key, item_number=item) for key, item in items.items()],
    ) == [("a", "B", 2, "20.00")]


def test_preferred_name_ties_are_broken_lexicographically(run):
    rows = [
        ("1", "oak "),
        ("1", "Oak"),
        ("1", "Pine"),
        ("1", None),
        ("2", "Elm"),
        (None, "A"),
        (None, "B"),
    ]
    facts = make_facts("vendor_number vendor_name", *rows)
    assert run(
        "code_name_conflicts", facts, columns="name preferred same_spelling"
    ) == [
        ("Oak", True, True),
        ("Pine", False, False),
        ("oak ", False, True),
    ]


CORRECTIONS = [
    make_line("A", dollars="10.0", city="Eastport"),
    make_line("B", "2019-05-30"),
    make_line("B", "2019-05-30", None),
    make_line("A", dollars="x", run_id=2),
    make_line("C", None, run_id=2),
    make_line("D", dollars="7", run_id=2),
    make_line("D", run_id=2),
]
EXISTING_FACTS = [make_fact(key) for key in "ACDE"]


def test_merge_counts(run):
    assert run("merge_counts_per_run", EXISTING_FACTS, CORRECTIONS) == [
        (1, 3, 0, 1, 2, 1, 5),
        (2, 4, 1, 0, 3, 0, 5),
    ]


def test_change_feed_contains_only_net_changes(run):
    columns = "invoice_item_number change_type record_id old_sale_date new_sale_date new_sale_dollars"
    assert run("merge_change_feed", EXISTING_FACTS, CORRECTIONS, columns=columns) == [
        ("B", "insert", 3, None, "2019-05-30", None),
        ("C", "update", 5, "2019-01-07", None, "10.00"),
    ]


def test_reverting_to_earlier_values_creates_new_version(run):
    columns = "invoice_item_number version_no record_id valid_from valid_to is_current"
    assert [
        row
        for row in run(
            "invoice_line_history", EXISTING_FACTS, CORRECTIONS, columns=columns
        )
        if row[0] in "AD"
    ] == [
        ("A", 1, None, LOADED_AT, None, True),
        ("D", 1, None, LOADED_AT, LANDED_AT, False),
        ("D", 2, 6, LANDED_AT, LANDED_AT, False),
        ("D", 3, 7, LANDED_AT, None, True),
    ]


@pytest.mark.parametrize(
    ("mark", "expected"),
    [
        (None, (6, 1, 1, 2, "failed")),
        ("2019-01-07", (2, 0, 1, 0, "success")),
        ("2020-02-29", (0, 0, 0, 0, "skipped")),
    ],
)
def test_pending_load_plan_depends_on_watermark(run, mark, expected):
    assert [
        row[3:] for row in run("pending_load_plan", EXISTING_FACTS, CORRECTIONS, mark)
    ] == [expected]


def test_reconciliation_groups_keys_by_source_date_even_when_null(run):
    assert run("source_fact_reconciliation", EXISTING_FACTS, CORRECTIONS) == [
        (None, 0, 1, 0, 0, "10.00", "10.00"),
        ("2019-01-07", 2, 0, 0, 1, "20.00", "30.00"),
        ("2019-05-30", 0, 0, 1, 0, None, None),
    ]


def test_correction_to_insert_only_column_is_reported_as_ignored(run):
    records = [*CORRECTIONS, make_line("E", pack="6", address="")]
    result = run("ignored_corrections", EXISTING_FACTS, records)
    assert result == [
        ("A", 1, "city", 1, "10.00"),
        ("E", 8, "address,pack", 2, "10.00"),
    ]


def test_late_arrival_profile_counts_dated_inserts_and_effective_updates(run):
    assert run("late_arrival_profile", EXISTING_FACTS, CORRECTIONS) == [
        (2, 1, 1, 0.5),
        (145, 0, 2, 1.0),
    ]


def test_yoy_growth_requires_positive_total_in_same_month_of_prior_year(run):
    rows = [
        ("2018-01-31", "4"),
        ("2018-03-01", "0"),
        ("2019-01-01", "5"),
        ("2019-02-01", None),
        ("2019-03-31", "2"),
    ]
    assert [
        row[1:]
        for row in run(
            "category_growth_monthly", make_facts("sale_date sale_dollars", *rows)
        )
    ] == [
        ("2018-01-01", "4.00", "4.00", None, None),
        ("2018-03-01", "0.00", "4.00", None, None),
        ("2019-01-01", "5.00", "5.00", "4.00", 0.25),
        ("2019-02-01", None, "5.00", None, None),
        ("2019-03-01", "2.00", "7.00", "0.00", None),
    ]


def test_rolling_sums_span_calendar_days(run):
    rows = [
        ("1", f"2019-01-{day:02d}", dollars)
        for day, dollars in ((1, "1"), (7, "2"), (8, "4"), (31, None))
    ]
    assert [
        row[2:]
        for row in run(
            "store_rolling_sales",
            make_facts("store_number sale_date sale_dollars", *rows),
        )
    ] == [
        ("1.00", "1.00", "1.00", None),
        ("2.00", "3.00", "3.00", 6),
        ("4.00", "6.00", "7.00", 1),
        (None, None, "6.00", 23),
    ]


def test_reactivated_store_stays_in_original_cohort(run):
    rows = [
        ("1", "1970-01-01"),
        ("1", "2018-12-31"),
        ("2", "2018-12-01"),
        ("2", "2019-02-01"),
        ("", "2019-01-01"),
    ]
    assert run(
        "store_cohort_retention", make_facts("store_number sale_date", *rows)
    ) == [
        ("2018-12-01", 0, 2, 2, 1.0, "20.00"),
        ("2018-12-01", 2, 1, 2, 0.5, "10.00"),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    rows = [("polk ", "Zürich", "1"), ("POLK", "ZÜRICH", "1"), ("Polk", " ", "")]
    assert [
        row[:6]
        for row in run(
            "county_city_rollup", make_facts("county city store_number", *rows)
        )
    ] == [
        ("city", 2019, "POLK", None, 1, 0),
        ("city", 2019, "POLK", "ZÜRICH", 2, 1),
        ("county", 2019, "POLK", None, 3, 1),
        ("total", None, None, None, 3, 1),
        ("year", 2019, None, None, 3, 1),
    ]


def test_top_items_tie_at_cutoff_is_broken_by_lowest_item_number(run):
    rows = [
        *(("1", item, "5") for item in "abcdefghiJ"),
        ("1", "z", "9"),
        ("1", "z", "-3"),
        (None, "y", "99"),
    ]
    facts = make_facts("county_number item_number sale_dollars", *rows)
    result = run("top_items_per_county", facts, columns="item_rank item_number")
    assert result == list(enumerate("zJabcdefgh", 1))


def test_margin_and_share_require_positive_denominator(run):
    rows = [("a", "30", 2, "9"), (None, "-10", -1, "8"), ("b", "99", None, "1")]
    facts = make_facts(
        "vendor_number sale_dollars bottles_sold state_bottle_cost", *rows
    )
    assert [row[2:] for row in run("vendor_margin_share", facts)] == [
        (None, "-10.00", "-2.00", None, -0.5),
        ("a", "30.00", "12.00", 0.4, 1.5),
    ]


def test_abc_cumulative_share_thresholds_are_inclusive(run):
    rows = [
        ("1", item, dollars)
        for item, dollars in zip("abcde", ("40", "40", "15", "5", "0"))
    ]
    assert [
        row[1:]
        for row in run(
            "item_abc_classes",
            make_facts("store_number item_number sale_dollars", *rows),
        )
    ] == [
        ("a", "40.00", 1, 0.4, "A"),
        ("b", "40.00", 2, 0.8, "A"),
        ("c", "15.00", 3, 0.95, "B"),
        ("d", "5.00", 4, 1.0, "C"),
    ]


def test_dimension_uses_latest_row_including_nulls(run):
    rows = [
        ("1", "2019-01-02", "Old", "Ames"),
        ("1", "2019-01-02", "New", None),
        ("1", None, "Undated", "Ames"),
    ]
    facts = make_facts(
        "store_number sale_date store_name city",
        *rows,
        ("", None, "Unnumbered", "Ames"),
    )
    result = run("star_schema_build", facts, columns="store_number store_name city")
    assert result == [("", None, None)] + [("1", "New", None)] * 3


def test_store_returning_to_previous_address_starts_new_validity_period(run):
    rows = [
        ("1", f"2019-01-0{day}", address)
        for day, address in zip("133568", ["A", "B", "A", "B", None, "A"])
    ]
    facts = make_facts("store_number sale_date address", *rows)
    assert run(
        "store_history", facts, columns="valid_from valid_to address sale_days"
    ) == [
        ("2019-01-01", "2019-01-04", "A", 2),
        ("2019-01-05", "2019-01-07", "B", 1),
        ("2019-01-08", None, "A", 1),
    ]


def test_daily_price_is_mode_with_ties_broken_by_highest_price(run):
    rows = [
        ("x", f"2019-01-0{day}", price, 1)
        for day, price in ((1, 5), (1, 5), (1, 9), (4, 5), (6, 5), (6, 7))
    ]
    assert run(
        "item_price_history",
        make_facts("item_number sale_date state_bottle_retail bottles_sold", *rows),
    ) == [
        ("x", "2019-01-01", "2019-01-04", "5.00", None, "4"),
        ("x", "2019-01-06", "2019-01-06", "7.00", "5.00", "2"),
    ]


def test_price_elasticity_uses_only_within_item_variation(run):
    rows = zip("aaabbb", "xxyxyy", [1, 2, 50, 1, 2, 3], [8, 2, 90, 1, 5, -1])
    result = run(
        "price_elasticity",
        make_facts("category item_number state_bottle_retail bottles_sold", *rows),
    )
    assert result == [("a", 3, 2, pytest.approx(-2)), ("b", 2, 2, None)]


def test_value_with_exactly_one_percent_frequency_is_heavy_hitter(run):
    records = (
        [make_line("K", store="two")] * 2
        + [make_line(None, store="one")]
        + [make_line("K", category="")] * 197
    )
    assert run("approx_heavy_keys", records=records) == [
        ("category", "", 197),
        ("store", "two", 2),
    ]
