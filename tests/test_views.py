"""Tests for view freshness after each load type, full reloads and the run log."""

from __future__ import annotations

import itertools
from datetime import date, datetime

import pytest

from caskbook import LoadError, LoadRequest, read_export, reload_facts, repair, run_load
from caskbook.plans.drills import run_outcome_log, views_follow_loads
from caskbook.plans.evolution import load_with_schema_evolution
from caskbook.plans.page_load import load_pages
from caskbook.plans.reload import with_change_type
from caskbook.plans.warehouse import DAILY_SUMMARY
from caskbook.schema import FACT_NAMES
from caskbook.sources.export import write_export
from caskbook.streaming.loads import merge_records
from caskbook.streaming.runner import Replay
from tests.support import (
    make_fact,
    create_facts_df,
    make_line,
    make_source_records,
    page,
    create_pages_df,
    create_records_df,
    collect_rows,
    setting,
    write_tables,
)

RUN_AT = datetime(2019, 1, 20, 6)


def test_session_and_published_views_reflect_every_load_type(spark, warehouse):
    replay = Replay(spark, deliveries=1)
    other_session = spark.newSession()
    stream_df = replay.records(create_records_df(spark, make_line("E")))
    loads = [
        (
            "20.00",
            lambda: run_load(
                warehouse,
                create_records_df(spark, make_line("A"), make_line("B")),
                LoadRequest(RUN_AT),
            ),
        ),
        (
            "11.00",
            lambda: load_pages(
                warehouse,
                create_pages_df(spark, page(1, [make_line("B", dollars="1")])),
            ),
        ),
        (
            "21.00",
            lambda: load_with_schema_evolution(
                warehouse, create_pages_df(spark, page(2, [make_line("C")]))
            ),
        ),
        (
            "31.00",
            lambda: repair(warehouse, create_records_df(spark, make_line("D")), RUN_AT),
        ),
        (
            "41.00",
            lambda: replay.run(merge_records(stream_df, warehouse, replay.checkpoint)),
        ),
        (
            "10.00",
            lambda: reload_facts(
                warehouse, create_facts_df(spark, make_fact("F")), RUN_AT
            ),
        ),
    ]
    warehouse.publish("following")
    for expected_dollars, load in loads:
        with setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
            load()
        for view in ("v_daily_sales", "v_top_categories"):
            for view_df in (
                spark.table(view),
                other_session.table(f"following.{view}"),
            ):
                assert collect_rows(view_df, "total_sale_dollars") == [
                    (expected_dollars,)
                ]


def test_view_drill_reports_both_views_at_each_stage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        invoice_facts=[make_fact("A", category_name="Gin")],
        source_records=make_source_records(
            [make_line("A", "2019-04-02", "2"), make_line("B", None, "5")]
        ),
        landed_pages=[page(1, [make_line("A", "2019-04-03", "3")])],
    )
    columns = (
        "view_name",
        "stage",
        "sale_date",
        "category_name",
        "total_sale_dollars",
        "transaction_count",
    )
    assert collect_rows(views_follow_loads(spark, data_dir), *columns) == [
        ("category", 0, None, "Gin", "10.00", None),
        ("category", 1, None, "Gin", "2.00", None),
        ("category", 2, None, "Gin", "3.00", None),
        ("category", 3, None, None, "5.00", None),
        ("category", 3, None, "Gin", "2.00", None),
        ("daily", 0, "2019-01-07", None, "10.00", 1),
        ("daily", 1, "2019-04-02", None, "2.00", 1),
        ("daily", 2, "2019-04-03", None, "3.00", 1),
        ("daily", 3, None, None, "5.00", 1),
        ("daily", 3, "2019-04-02", None, "2.00", 1),
    ]


def test_run_log_records_every_outcome(spark, tmp_path):
    records = make_source_records(
        [
            make_line("A", "2019-04-07"),
            make_line("B", "2019-12-31"),
            make_line("C", "2020-01-01", "x"),
        ]
    )
    columns = (
        "started_at",
        "status",
        "since_date",
        "invalid_records",
        "mark_after",
        "fact_rows",
        "alert_count",
    )
    log_df = run_outcome_log(spark, write_tables(tmp_path, source_records=records))
    assert [row[1:] for row in collect_rows(log_df, *columns)] == [
        ("success", "2012-01-01", 0, "2019-04-07", 1, 0),
        ("skipped", "2019-04-08", 0, "2019-04-07", 1, 0),
        ("failed", "2019-04-08", 1, "2019-04-07", 1, 1),
        ("success", "2019-04-08", 0, "2019-12-31", 2, 0),
    ]


def test_export_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "\t",
        "\x00",
        "\ufeff",
        "\U0001f377",
        "null",
    ]
    texts = sorted(
        {"".join(combination) for combination in itertools.product(tokens, repeat=3)}
    )
    rows = [make_fact(text, "1500-02-28", "-0.01", city=text) for text in texts]
    facts_df = create_facts_df(spark, *rows, make_fact("none", None, None))
    write_export(facts_df, f"{tmp_path}/export")
    assert collect_rows(read_export(spark, f"{tmp_path}/export")) == collect_rows(
        facts_df, *FACT_NAMES
    )


def test_reload_replaces_all_columns_and_rows(spark, warehouse):
    records_df = create_records_df(
        spark, make_line("same"), make_line("moved", city="Eastport"), make_line("gone")
    )
    run_load(warehouse, records_df, LoadRequest(RUN_AT))
    warehouse.keep_summary(DAILY_SUMMARY)
    before_df = warehouse.facts()

    export_df = create_facts_df(
        spark, make_fact("same"), make_fact("moved"), make_fact("new", dollars="1")
    )
    reload_facts(warehouse, export_df, datetime(2019, 3, 1))

    changes = collect_rows(
        with_change_type(warehouse.facts(), before_df),
        "invoice_item_number",
        "city",
        "change_type",
    )
    assert changes == [
        ("moved", None, "changed"),
        ("new", None, "inserted"),
        ("same", None, "same"),
    ]
    assert collect_rows(warehouse.read(DAILY_SUMMARY), "total_sale_dollars") == [
        ("21.00",)
    ]
    assert warehouse.mark() == date(2019, 2, 28)


@pytest.mark.parametrize(
    "last_row",
    ["B" + "," * 22, "B,soon" + "," * 22, 'B,,"open' + "," * 21, "A" + "," * 23],
)
def test_invalid_export_leaves_warehouse_unchanged(
    spark, warehouse, tmp_path, last_row
):
    (tmp_path / "export.csv").write_text(
        "\n".join([",".join(FACT_NAMES), "A" + "," * 23, last_row])
    )
    with pytest.raises(
        LoadError if last_row[0] == "A" else Exception,
        match="repeat one|MALFORMED|FAILED_READ",
    ):
        reload_facts(
            warehouse, read_export(spark, str(tmp_path / "export.csv")), RUN_AT
        )
    assert (warehouse.version(), list(tmp_path.rglob("*.parquet"))) == (0, [])
