"""Test that the large-table code paths return the same results and avoid unnecessary shuffles of full rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from caskbook import reload_facts, repair
from caskbook.operators.key_sets import KeySet
from caskbook.operators.merge import deduplicate_records, deduplicate_with_scratch
from caskbook.operators.normalize import convert_or_reject
from caskbook.plans import jobs
from caskbook.plans.effects import classify_merged_lines, with_merge_action
from caskbook.plans.evolution import unpivot_added_columns, load_with_schema_evolution
from caskbook.plans.load import InvalidRecordsError, load_records, merge_valid_records
from caskbook.plans.reload import with_change_type
from caskbook.plans.upsert import stage_batch, upsert
from caskbook.plans.warehouse import DAILY_SUMMARY, Warehouse
from caskbook.schema import UPDATABLE_COLUMNS, KEY, LOADED_AT, RAW_FIELDS
from caskbook.session import tuned_for_wide_rows
from caskbook.sources.files import FileSystem
from caskbook.sources.pages import read_landing
from caskbook.sources.scratch import Scratch
from tests.support import (
    make_fact,
    create_facts_df,
    make_line,
    make_incompressible_text,
    page,
    create_pages_df,
    create_records_df,
    collect_rows,
    get_shuffle_write_bytes,
    write_tables,
)

RUN_AT = datetime(2019, 6, 1, 6)
NUM_LINES = 2_000
SINGLE_SHUFFLE_BYTES = NUM_LINES * len(make_incompressible_text(0))


@pytest.fixture(autouse=True)
def large(monkeypatch) -> None:
    monkeypatch.setattr("caskbook.operators.joins.BROADCAST_ROWS", 50)
    monkeypatch.setattr("caskbook.plans.upsert.MIN_FILE_ROWS", 20)
    monkeypatch.setattr("caskbook.plans.warehouse.MIN_FILE_ROWS", 20)


def make_existing_facts() -> list[dict]:
    return [
        make_fact(f"K{i:04d}", address=make_incompressible_text(i))
        for i in range(NUM_LINES)
    ]


def make_corrections() -> list[dict]:
    return [
        make_line(f"K{i:04d}", "2019-02-01", "1.00") for i in range(0, NUM_LINES, 20)
    ]


def make_new_lines() -> list[dict]:
    return [
        make_line(
            f"N{i:04d}", "2019-03-01", address=make_incompressible_text(NUM_LINES + i)
        )
        for i in range(NUM_LINES)
    ]


@pytest.fixture
def filled(spark, tmp_path) -> Warehouse:
    watermarks = [{"feed_name": "wholesale_daily", "last_loaded_date": "2019-02-28"}]
    return Warehouse.branched_from(
        spark,
        write_tables(
            tmp_path, invoice_facts=make_existing_facts(), load_marks=watermarks
        ),
    )


def test_key_set_split_is_exact_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr("caskbook.operators.key_sets.MAX_BLOCKS", 1)
    df = spark.range(3_000).selectExpr(
        "id", f"IF(id = 1, NULL, string(id % 1500)) AS {KEY}"
    )
    with Scratch(spark) as scratch:
        matched_df, unmatched_df = KeySet(
            df.filter("id % 3 = 0"), 1_000, scratch
        ).split(df)
        assert collect_rows(matched_df, "id") == [(i,) for i in range(0, 3_000, 3)]
        assert collect_rows(unmatched_df, "id") == [(i,) for i in range(3_000) if i % 3]


def test_deduplicating_only_repeated_keys_matches_full_deduplication(spark):
    lines = [make_line(f"K{i % 90}", dollars=str(i), city=str(i)) for i in range(120)]
    raw_df = create_records_df(
        spark, *lines, make_line(None), make_line("K1", dollars="x")
    )
    records_df = convert_or_reject(
        raw_df, "record_id", "nullif(record_id % 2 = 0, false) AS even"
    )
    options = {"sparse": ["rejected"], "counted": ["even"]}
    with Scratch(spark) as scratch:
        actual = (
            deduplicate_with_scratch(records_df, scratch, **options).toJSON().collect()
        )
    assert sorted(actual) == sorted(
        deduplicate_records(records_df, **options).toJSON().collect()
    )


def test_overlapping_merges_restore_spark_conf(spark):
    original_conf = spark.conf.getAll
    first_context = tuned_for_wide_rows(spark)
    second_context = tuned_for_wide_rows(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_merge_does_not_shuffle_untouched_rows_or_single_month_inserts(spark, filled):
    bytes_before = get_shuffle_write_bytes(spark)
    merge_valid_records(
        filled, create_records_df(spark, *make_corrections(), *make_new_lines()), RUN_AT
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    assert Counter(collect_rows(filled.facts(), "sale_date", "sale_dollars")) == {
        ("2019-01-07", "10.00"): NUM_LINES - 100,
        ("2019-02-01", "1.00"): 100,
        ("2019-03-01", "10.00"): NUM_LINES,
    }
    assert collect_rows(filled.facts(), "address") == sorted(
        (make_incompressible_text(i),) for i in range(2 * NUM_LINES)
    )


def test_reload_and_change_detection_do_not_shuffle_full_rows(spark, filled):
    existing_df = filled.facts()
    bytes_before = get_shuffle_write_bytes(spark)
    lines = [
        row | {"city": ""} if i < 100 else row
        for i, row in enumerate(make_existing_facts())
    ]
    reload_facts(filled, create_facts_df(spark, *lines, make_fact("new", None)), RUN_AT)
    change_counts = Counter(
        collect_rows(
            with_change_type(filled.facts(), existing_df), "change_type", "city"
        )
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    assert change_counts == {
        ("changed", ""): 100,
        ("same", None): NUM_LINES - 100,
        ("inserted", None): 1,
    }


def test_merge_reports_do_not_shuffle_inserted_rows(spark, filled):
    raw_df = create_records_df(spark, *make_corrections(), *make_new_lines())
    with filled.begin() as transaction:
        result = load_records(
            transaction, raw_df, RUN_AT, Scratch(spark), track=UPDATABLE_COLUMNS
        )
    bytes_before = get_shuffle_write_bytes(spark)
    reports = with_merge_action(result, filled.facts(), RUN_AT), classify_merged_lines(
        result, filled.facts()
    )
    action_counts, change_counts = (
        Counter(row[-1] for row in collect_rows(report_df)) for report_df in reports
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    assert action_counts == {
        "inserted": NUM_LINES,
        "updated": 100,
        "untouched": NUM_LINES - 100,
    }
    assert change_counts == {"inserted": NUM_LINES, "changed": 100}


def test_repair_does_not_shuffle_untouched_rows(spark, filled):
    bytes_before = get_shuffle_write_bytes(spark)
    restated_df = repair(
        filled, create_records_df(spark, *make_corrections(), *make_new_lines()), RUN_AT
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    assert collect_rows(restated_df, "sale_date", "lines_out", "lines_in") == [
        ("2019-01-07", 100, 0),
        ("2019-02-01", 0, 100),
    ]


def test_deduplication_limits_shuffle_for_redelivered_invoices_and_skewed_key(spark):
    lines = [
        make_line(f"I{i // 16}-{i % 8:02d}", address=make_incompressible_text(i // 16))
        for i in range(2 * NUM_LINES)
    ]
    lines += [
        make_line("frequent", dollars=str(i), address=make_incompressible_text(i))
        for i in range(NUM_LINES)
    ]
    records_df = convert_or_reject(create_records_df(spark, *lines), "record_id")
    with Scratch(spark) as scratch:
        bytes_before = get_shuffle_write_bytes(spark)
        actual = collect_rows(deduplicate_with_scratch(records_df, scratch))
        assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    assert actual == collect_rows(deduplicate_records(records_df))


def test_invalid_batch_is_rejected_before_records_are_shuffled(spark, filled):
    raw_df = create_records_df(
        spark,
        *make_new_lines(),
        *make_new_lines(),
        make_line(None),
        make_line("K1", dollars="x"),
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with pytest.raises(InvalidRecordsError) as exc_info, Scratch(
        spark
    ) as scratch, filled.begin() as transaction:
        load_records(transaction, raw_df, RUN_AT, scratch)
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 100
    assert exc_info.value.counts == {
        "window_records": 2 * NUM_LINES + 2,
        "invalid_records": 2,
        "missing_key_records": 1,
    }


def test_summary_refresh_does_not_shuffle_inserted_keys(spark, filled):
    keys = [make_incompressible_text(i)[:30] for i in range(NUM_LINES)]
    raw_df = create_records_df(
        spark, *make_corrections(), *(make_line(key, "2019-03-01") for key in keys)
    )
    with Scratch(spark) as scratch:
        batches = [
            stage_batch(
                convert_or_reject(raw_df, "record_id", f"landed_at AS {LOADED_AT}"),
                scratch,
            )
            for _ in range(2)
        ]
        baseline_transaction = filled.begin()
        filled.keep_summary(DAILY_SUMMARY)
        summary_transaction = filled.begin()
        shuffle_bytes = []
        for transaction, batch in zip(
            (baseline_transaction, summary_transaction), batches, strict=True
        ):
            bytes_before = get_shuffle_write_bytes(spark)
            upsert(transaction, batch, scratch)
            shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert shuffle_bytes[1] - shuffle_bytes[0] < sum(map(len, keys))
    assert collect_rows(
        summary_transaction.read(DAILY_SUMMARY),
        "sale_date",
        "transaction_count",
        "total_sale_dollars",
    ) == [
        ("2019-01-07", NUM_LINES - 100, "19000.00"),
        ("2019-02-01", 100, "100.00"),
        ("2019-03-01", NUM_LINES, "20000.00"),
    ]


def test_reading_merge_changes_does_not_shuffle_inserted_rows(spark, filled):
    with filled.begin() as transaction:
        result = load_records(
            transaction,
            create_records_df(spark, *make_corrections(), *make_new_lines()),
            RUN_AT,
            Scratch(spark),
        )
    bytes_before = get_shuffle_write_bytes(spark)
    changes = collect_rows(result.changes().select("stored.sale_date", "address"))
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    assert Counter(sale_date for sale_date, _ in changes) == {
        "2019-01-07": 100,
        None: NUM_LINES,
    }


def test_landed_pages_are_stored_compressed(spark, tmp_path, monkeypatch):
    landing_sizes = []
    landed_page = page(1, [make_line(f"K{i}") for i in range(40)])

    def spy_read_landing(session, landing_dir):
        landing_sizes.append(FileSystem(session, landing_dir).size(landing_dir))
        return read_landing(session, landing_dir)

    monkeypatch.setattr(jobs, "read_landing", spy_read_landing)
    assert (
        jobs.load_landed_pages(
            spark, write_tables(tmp_path, landed_pages=[landed_page])
        ).count()
        == 40
    )
    assert landing_sizes[0] < len(landed_page["body"]) / 4


def test_schema_evolution_does_not_shuffle_rows_without_the_new_field(spark, filled):
    evolved_records = [
        dict.fromkeys(RAW_FIELDS, "1") | record | {"note": "new"}
        for record in make_corrections()
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    load_with_schema_evolution(
        filled,
        create_pages_df(
            spark, page(1, evolved_records), page(2, make_new_lines(), pull_id=2)
        ),
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < SINGLE_SHUFFLE_BYTES / 2
    expected = [(f"K{i:04d}", "note", "new", "1.00") for i in range(0, NUM_LINES, 20)]
    assert collect_rows(unpivot_added_columns(filled.facts())) == expected
    assert filled.facts().count() == 2 * NUM_LINES
