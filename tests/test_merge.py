"""Test the batch merge against row-by-row upserts and check its effect on the fact table's file layout."""

from __future__ import annotations

import random
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq

from caskbook import DateWindow
from caskbook.operators.key_ranges import build_key_range_filter
from caskbook.plans.jobs import cluster_facts_by_date
from caskbook.plans.load import merge_valid_records
from caskbook.plans.warehouse import FACTS, SUMMARIES, Warehouse
from caskbook.sources.tables import invoice_facts
from tests.support import (
    assert_matches_sql,
    make_line,
    create_records_df,
    collect_rows,
    setting,
)

RUN_AT = datetime(2019, 6, 1, 6)
COMPARED_COLUMNS = (
    "invoice_item_number",
    "city",
    "sale_date",
    "sale_dollars",
    "store_name",
)


def merge(warehouse: Warehouse, *lines: dict) -> None:
    merge_valid_records(warehouse, create_records_df(warehouse.spark, *lines), RUN_AT)


def folders(warehouse: Warehouse, month: str) -> list[str]:
    return warehouse.snapshot().folders(FACTS, [month])


def test_batch_merges_match_row_by_row_upserts(spark, warehouse, any_size):
    rng, expected = random.Random(0), {}
    for batch_index in range(3):
        lines = [
            make_line(
                rng.choice(
                    [
                        "hot",
                        f"K{rng.randrange(40)}",
                        f"k{rng.randrange(20 * batch_index + 1)} ",
                    ]
                ),
                rng.choice(["2019-01-31", "2019-02-01", "2021-07-04", None]),
                rng.choice(["1.00", "2.50", None]),
                city=rng.choice(["A", "B", None]),
                name=rng.choice(["X", "", None]),
            )
            for _ in range(120)
        ]
        merge_valid_records(
            warehouse, create_records_df(spark, *lines).repartition(5), RUN_AT
        )
        for row in lines:
            first_city = expected.get(row["invoice_line_no"], [row["city"]])[0]
            expected[row["invoice_line_no"]] = [
                first_city,
                row["date"],
                row["sale_dollars"],
                row["name"],
            ]
        assert collect_rows(warehouse.facts(), *COMPARED_COLUMNS) == [
            (key, *expected[key]) for key in sorted(expected)
        ]


def test_merge_rewrites_only_partitions_with_matched_keys(warehouse):
    merge(
        warehouse,
        make_line("A", "2019-01-05"),
        make_line("B", "2019-02-05"),
        make_line("C", "2019-03-05"),
        make_line("D", "2019-04-05"),
    )
    january, february, march, april = months = [
        f"2019-0{month}-01" for month in range(1, 5)
    ]
    folders_before = {month: folders(warehouse, month) for month in months}

    merge(warehouse, make_line("A", "2019-03-06"), make_line("D", "2019-04-05", "1.00"))

    assert folders(warehouse, january) == []
    assert folders(warehouse, february) == folders_before[february]
    assert set(folders(warehouse, march)) > set(folders_before[march])
    assert set(folders(warehouse, april)).isdisjoint(folders_before[april])
    assert collect_rows(
        warehouse.facts(), "invoice_item_number", "sale_date", "sale_dollars"
    ) == [
        ("A", "2019-03-06", "10.00"),
        ("B", "2019-02-05", "10.00"),
        ("C", "2019-03-05", "10.00"),
        ("D", "2019-04-05", "1.00"),
    ]


def test_single_correction_rewrites_only_one_file_in_partition(spark, warehouse):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "10"):
        merge(warehouse, *(make_line(f"K{i:02d}") for i in range(50)))
    files_before = set(warehouse.facts().inputFiles())

    merge(warehouse, make_line("K25", dollars="1.00"))

    files_after = set(warehouse.facts().inputFiles())
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (5, 1, 1)
    assert (
        collect_rows(warehouse.facts(), "sale_dollars")
        == [("1.00",)] + [("10.00",)] * 49
    )


def test_key_range_filter_avoids_full_scan_for_scattered_old_keys(
    spark, tmp_path, capsys
):
    keys_df = spark.range(200_000).selectExpr(
        "id", "printf('INV-%08d-001', id) AS invoice_item_number"
    )
    keys_df.write.parquet(f"{tmp_path}/t")
    table_df = spark.read.parquet(f"{tmp_path}/t")
    batch_df = table_df.filter("id >= 195000 OR id % 10000 = 7")

    filtered_df = table_df.filter(build_key_range_filter(batch_df, batch_df.count()))

    assert filtered_df.count() == batch_df.count() == 5_020
    filtered_df.explain("formatted")
    assert (
        "LessThanOrEqual(invoice_item_number,INV-00000007-001)"
        in capsys.readouterr().out
    )


def test_merge_refreshes_materialized_summaries(warehouse):
    merge(
        warehouse,
        make_line("A", "2019-01-01", category_name="Gin"),
        make_line("B", "2019-01-02"),
        make_line("C", "2019-01-03"),
    )
    for name in SUMMARIES:
        warehouse.keep_summary(name)

    merge(
        warehouse,
        make_line("A", None, "3.00", category_name="Rum"),
        make_line("B", "2019-01-02", None),
        make_line("D", None),
    )

    for name, summary in SUMMARIES.items():
        rebuilt_df = summary.build(warehouse.facts())
        assert collect_rows(warehouse.read(name).drop("refreshed")) == collect_rows(
            rebuilt_df.drop("refreshed")
        )
    assert collect_rows(
        warehouse.read("daily_summary"), "sale_date", "total_sale_dollars", "refreshed"
    ) == [
        (None, "13.00", True),
        ("2019-01-02", None, True),
        ("2019-01-03", "10.00", False),
    ]


def test_clustering_keeps_all_rows_and_sorts_each_file(spark, odd_dir):
    warehouse = Warehouse.branched_from(spark, odd_dir)
    warehouse.cluster()

    assert collect_rows(warehouse.facts()) == collect_rows(
        invoice_facts(spark, odd_dir)
    )
    for file in warehouse.facts().inputFiles():
        sale_dates = (
            pq.ParquetFile(urlparse(file).path)
            .read(["sale_date"])["sale_date"]
            .drop_null()
            .to_pylist()
        )
        assert sale_dates == sorted(sale_dates)
        assert all(
            f"sale_month={sale_date.replace(day=1)}/" in file
            for sale_date in sale_dates
        )
    february_df = warehouse.facts(DateWindow(date(2019, 2, 21), date(2019, 2, 25)))
    assert [file.split("/")[-2] for file in february_df.inputFiles()] == [
        "sale_month=2019-02-01"
    ]


def test_clustering_report_matches_reference_sql(spark, odd_dir):
    report_df = cluster_facts_by_date(spark, odd_dir)
    reference_sql = """
        SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
               min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
               sum(sale_dollars) AS total_sale_dollars, true AS has_files
        FROM invoice_facts GROUP BY ALL"""
    actual_df = report_df.selectExpr(
        "* EXCEPT (file_count)", "file_count BETWEEN 1 AND row_count AS has_files"
    )
    assert_matches_sql(actual_df, reference_sql, odd_dir)
