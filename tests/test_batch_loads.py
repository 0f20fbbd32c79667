"""Tests for batch loads of multiple pulls or runs, and the audit tables that record what was rejected."""

from __future__ import annotations

from caskbook.plans.evolution import (
    HALTED_PULLS,
    unpivot_added_columns,
    load_with_schema_evolution,
)
from caskbook.plans.gated_load import ALERTS, load_passing_runs
from caskbook.plans.jobs import run_metrics, scheduled_run_history
from caskbook.plans.page_load import FAILED_PULLS, PageLoadSummary, load_pages
from caskbook.quality.gates import evaluate_quality_gates
from caskbook.schema import RAW_FIELDS
from caskbook.sources import tables
from caskbook.sources.scratch import Scratch
from tests.support import (
    make_line,
    page,
    create_pages_df,
    create_records_df,
    collect_rows,
)


def make_complete_line(key: str, **fields) -> dict:
    return dict.fromkeys(RAW_FIELDS, "1") | make_line(key, **fields)


def test_pull_stops_at_first_bad_page(spark, warehouse, any_size):
    pages_df = create_pages_df(
        spark,
        page(
            1,
            [
                make_line("A"),
                make_line("A", dollars="2.00"),
                make_line("B", "2019-02-01"),
            ],
        ),
        page(2, [make_line("C"), make_line("D", dollars="x")]),
        page(3, [make_line("E")]),
        page(4, "[{", pull_id=2),
        page(5, None, pull_id=3),
        page(6, [], pull_id=4),
        page(7, [make_line("B", dollars="3.00")], pull_id=4),
    )
    summary = load_pages(warehouse, pages_df)

    assert summary == PageLoadSummary(
        records_loaded=4, inserted=2, updated=2, out_of_window=1, failed_pulls=3
    )
    assert collect_rows(warehouse.facts(), "invoice_item_number", "sale_dollars") == [
        ("A", "2.00"),
        ("B", "3.00"),
    ]
    assert collect_rows(
        warehouse.read(FAILED_PULLS), "pull_id", "first_bad_page", "reason"
    ) == [
        (1, 2, "invalid_record"),
        (2, 4, "unreadable"),
        (3, 5, "unreadable"),
    ]


def test_added_columns_are_preserved_across_loads(spark, warehouse):
    initial_lines = [
        make_complete_line("A", promo="spring", City="odd"),
        make_complete_line("A"),
        make_complete_line("B", promo=7),
    ]
    load_with_schema_evolution(
        warehouse,
        create_pages_df(
            spark,
            page(1, initial_lines),
            page(2, [make_complete_line("C", pack=6)], pull_id=2),
        ),
    )
    load_with_schema_evolution(
        warehouse,
        create_pages_df(
            spark, page(3, [make_complete_line("B", promo="fall", rejected=True)])
        ),
    )
    load_pages(
        warehouse,
        create_pages_df(
            spark, page(4, [make_line("A", dollars="1.00"), make_line("D")])
        ),
    )

    assert collect_rows(unpivot_added_columns(warehouse.facts())) == [
        ("A", "City", "odd", "1.00"),
        ("A", "promo", "spring", "1.00"),
        ("B", "promo", "fall", "10.00"),
        ("B", "rejected", "true", "10.00"),
    ]
    assert collect_rows(warehouse.facts(), "invoice_item_number", "city") == [
        ("A", "1"),
        ("B", "1"),
        ("D", None),
    ]
    assert collect_rows(warehouse.read(HALTED_PULLS)) == [(2, "pack", "retyped", 1)]


def test_added_column_names_preserve_special_characters(spark, warehouse):
    names = ["${env:HOME}", "a.`b` 'c'", "price_${usd}", "{facts}"]
    load_with_schema_evolution(
        warehouse,
        create_pages_df(
            spark, page(1, [make_complete_line("A") | {name: name for name in names}])
        ),
    )
    load_pages(
        warehouse, create_pages_df(spark, page(2, [make_line("A", dollars="1.00")]))
    )
    assert warehouse.facts().columns[-len(names) :] == names
    assert collect_rows(unpivot_added_columns(warehouse.facts())) == [
        ("A", name, name, "1.00") for name in names
    ]


def test_schema_evolution_handles_over_1000_new_fields(spark, warehouse):
    fields = {f"extra_{index:04d}": str(index) for index in range(1_001)}
    load_with_schema_evolution(
        warehouse,
        create_pages_df(
            spark, page(1, [make_complete_line("A", **fields), make_complete_line("B")])
        ),
    )
    assert collect_rows(
        unpivot_added_columns(warehouse.facts()), "column_name", "cell_value"
    ) == list(fields.items())


def test_rejected_runs_record_alerts_and_load_no_rows(spark, warehouse, any_size):
    raw_df = create_records_df(
        spark,
        make_line("A", "2019-01-01", "2.00", run_id=5),
        make_line("A", "2019-01-01", "1.00", run_id=1),
        make_line("B", dollars="x", run_id=2),
        *(make_line(key, "2019-01-02", run_id=3) for key in "CDEF"),
        make_line("G", dollars=None, run_id=4),
    )
    with Scratch(spark) as scratch:
        run_results_df = load_passing_runs(
            warehouse,
            raw_df,
            evaluate_quality_gates(raw_df, warehouse.facts(), scratch),
        )

    rejected_runs = [(2, 1, "invalid"), (3, 4, "volume"), (4, 1, "null_rate")]
    assert collect_rows(run_results_df) == [
        (1, 1, "loaded", 1),
        *((*run, 0) for run in rejected_runs),
        (5, 1, "loaded", 0),
    ]
    assert collect_rows(warehouse.read(ALERTS)) == rejected_runs
    assert collect_rows(warehouse.facts(), "invoice_item_number", "sale_dollars") == [
        ("A", "2.00")
    ]
