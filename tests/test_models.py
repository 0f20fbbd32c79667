"""Validate approximations against exact results, and models against held-out data and naive baselines."""

from __future__ import annotations

import csv
from datetime import date, timedelta

import numpy as np
import pytest

from caskbook import DateWindow
from caskbook.models import forecast, jobs, recommend, segments, sketches, suspects
from caskbook.schema import FACT_NAMES
from caskbook.sources.tables import invoice_facts
from tests.support import (
    connect_duckdb,
    make_fact,
    create_facts_df,
    make_line,
    create_records_df,
    collect_rows,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_sql_runner(result_df, data_dir: str):
    """Return a function that runs SQL over the input tables and a ``result`` view and fetches the first row."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return lambda sql: connection.sql(sql).fetchall()[0]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    run_sql = make_sql_runner(jobs.approx_distinct_counts(spark, data_dir), data_dir)
    within_tolerance = " AND ".join(
        f"abs({k}_estimate - {k}s) <= greatest(2, {k}s * 0.05)"
        for k in ("store", "item", "invoice")
    )
    assert (
        run_sql(
            f"""
        WITH exact AS (
            SELECT (grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), sale_date)::DATE), category) AS id,
                   count(*) AS lines, count(DISTINCT store_number) AS stores, count(DISTINCT item_number) AS items,
                   count(DISTINCT regexp_replace(invoice_item_number, '-[^-]*$', '')) AS invoices
            FROM invoice_facts, unnest(['month', 'year', 'all']) AS grains(grain)
            WHERE sale_date IS NOT NULL GROUP BY ALL)
        SELECT bool_and((transaction_count = lines AND {within_tolerance}) IS TRUE)
        FROM result FULL JOIN exact ON (grain, period_start, category) IS NOT DISTINCT FROM id"""
        )
        == (True,)
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT category, year(sale_date), list(sale_dollars) FROM invoice_facts WHERE sale_dollars IS NOT NULL
        GROUP BY ALL""")
    values_by_group = {
        (category, year): values for category, year, values in groups.fetchall()
    }
    for row in jobs.approx_sale_quantiles(spark, data_dir).collect():
        values = np.array(values_by_group.pop((row.category, row.sale_year)))
        assert row.value_count == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                (values < row[name]).mean() - 0.001
                <= probability
                <= (values <= row[name]).mean() + 0.001
            )
    assert values_by_group == {}


def test_sample_is_deterministic_and_representative(spark, sample_dir):
    sample_df = jobs.fact_sample(spark, sample_dir)
    assert collect_rows(sample_df) == collect_rows(
        sketches.sample_lines(invoice_facts(spark, sample_dir).repartition(7))
    )

    run_sql = make_sql_runner(sample_df, sample_dir)
    assert run_sql(
        "SELECT count(*) FROM (FROM result INTERSECT SELECT * EXCLUDE _loaded_at FROM invoice_facts)"
    ) == (1000,)
    for dimension in ("store_number", "category", "year(sale_date)"):
        shares_sql = f"SELECT {dimension} AS trait, count(*) / sum(count(*)) OVER () AS share FROM {{}} GROUP BY 1"
        (max_share_diff,) = run_sql(
            f"""
            SELECT max(abs(whole.share - coalesce(drawn.share, 0))) FROM ({shares_sql.format("invoice_facts")}) AS whole
            LEFT JOIN ({shares_sql.format("result")}) AS drawn ON whole.trait IS NOT DISTINCT FROM drawn.trait"""
        )
        assert max_share_diff < 0.05


def test_small_table_is_fully_sampled_and_round_trips_through_csv(
    spark, odd_dir, tmp_path
):
    jobs.fact_sample(spark, odd_dir, str(tmp_path / "sample"))
    (csv_path,) = tmp_path.glob("sample/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as stream:
        header, *written_rows = csv.reader(stream)
    expected = [
        [cell or "" for cell in row]
        for row in collect_rows(invoice_facts(spark, odd_dir), *FACT_NAMES)
    ]
    assert (header, sorted(written_rows)) == (list(FACT_NAMES), sorted(expected))


def test_category_forecast_beats_recent_mean_baseline(spark, sample_dir):
    run_sql = make_sql_runner(
        jobs.category_sales_forecast(spark, sample_dir), sample_dir
    )
    model_error, baseline_error, actuals_match, rows_per_category = run_sql("""
        WITH weeks AS (
            SELECT category, week_start, actual_bottles, forecast_bottles,
                   coalesce(sum(bottles_sold) FILTER (sale_date BETWEEN '2018-10-01' AND '2018-12-30'), 0) / 13 AS mean,
                   coalesce(sum(bottles_sold) FILTER (date_trunc('week', sale_date) = week_start), 0) AS sold
            FROM result JOIN invoice_facts USING (category) GROUP BY ALL)
        SELECT sum(abs(forecast_bottles - sold)), sum(abs(mean - sold)), bool_and(actual_bottles = sold),
               count(*) / count(DISTINCT category)
        FROM weeks""")
    assert model_error < baseline_error
    assert (actuals_match, rows_per_category) == (True, 13)


def test_expected_volume_beats_recent_mean_baseline_with_few_false_positives(
    spark, sample_dir
):
    run_sql = make_sql_runner(jobs.expected_daily_volume(spark, sample_dir), sample_dir)
    (recent_mean,) = run_sql(
        "SELECT count(*) / 30 FROM invoice_facts WHERE sale_date BETWEEN '2018-12-02' AND '2018-12-31'"
    )
    model_error, baseline_error, anomaly_rate = run_sql(f"""
        SELECT sum(abs(expected_rows - row_count)), sum(abs({recent_mean} - row_count)), avg(unusual::INT)
        FROM result WHERE sale_date < '2019-04-01'""")
    assert model_error < baseline_error
    assert anomaly_rate <= 0.25
    within_bounds = "bool_and(lower_bound >= 0 AND expected_rows BETWEEN lower_bound AND upper_bound)"
    assert run_sql(f"SELECT count(*), {within_bounds} FROM result") == (120, True)


def test_expected_volume_ignores_outliers_and_rows_after_training_window(spark):
    monday = date(2018, 1, 1)
    volumes = [200, 200, 200, 200, 200, 20, 0] * 8
    volumes[9], volumes[14:21] = 2_000, [0] * 7
    volumes += [200, 0, 700, 190, 200, 20, 0]
    sale_dates = [
        str(monday + timedelta(days=offset))
        for offset, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    facts_df = create_facts_df(
        spark, *(make_fact(str(i), sale_date) for i, sale_date in enumerate(sale_dates))
    )

    actual = collect_rows(
        forecast.expected_volumes(
            facts_df, DateWindow(monday, date(2018, 2, 25)), date(2018, 3, 4)
        )
    )

    assert [row[2] for row in actual] == volumes[:7]
    assert [row[-1] for row in actual] == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_category_classifier_beats_majority_class_baseline_on_new_items(
    spark, sample_dir
):
    run_sql = make_sql_runner(
        jobs.category_from_description(spark, sample_dir), sample_dir
    )
    model_correct, baseline_correct = run_sql("""
        SELECT count_if(known_category = predicted_category),
               count_if(known_category = (SELECT mode(known_category) FROM result WHERE item_role = 'train'))
        FROM result WHERE item_role = 'test'""")
    assert model_correct > 2 * baseline_correct


def test_predicted_category_is_training_label_and_depends_only_on_description(
    spark, data_dir
):
    run_sql = make_sql_runner(jobs.category_from_description(spark, data_dir), data_dir)
    assert run_sql("""
        SELECT bool_and((predicted_category IN (SELECT known_category FROM result WHERE item_role = 'train')) IS TRUE),
               count(DISTINCT (lower(item_description), predicted_category)) = count(DISTINCT lower(item_description)),
               count(*) = (SELECT count(DISTINCT item_number) FROM invoice_facts WHERE item_description IS NOT NULL)
        FROM result""") == (True, True, True)


def test_segments_are_compact_and_deterministic(spark, data_dir):
    lines_pdf = (
        connect_duckdb(data_dir)
        .sql("FROM invoice_facts WHERE store_number != '' AND sale_dollars > 0")
        .df()
    )
    sales_pdf = lines_pdf.pivot_table(
        "sale_dollars", "store_number", "category", "sum", fill_value=0
    )
    segments_df = jobs.store_segments(spark, data_dir)
    stores_pdf = (
        segments_df.toArrow().to_pandas().set_index("store_number").loc[sales_pdf.index]
    )

    profiles = sales_pdf.div(sales_pdf.sum(axis=1), axis=0)
    centroids = profiles.groupby(stores_pdf["segment"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(stores_pdf)), centroids.index.get_indexer(stores_pdf["segment"])
    ]
    assert set(centroids.index) <= set(range(5))
    assert stores_pdf["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    rerun_df = segments.segment_stores(invoice_facts(spark, data_dir).repartition(3))
    assert collect_rows(rerun_df, "store_number", "segment") == collect_rows(
        segments_df, "store_number", "segment"
    )


def test_store_models_handle_high_cardinality_categories(spark):
    def make_purchase(i: int) -> dict:
        return make_fact(
            str(i),
            "2018-01-01",
            store_number=str(i % 7),
            category=str(i),
            bottles_sold=1,
        )

    facts_df = create_facts_df(
        spark, *(make_purchase(i) | {"item_number": str(i % 70)} for i in range(10_001))
    )
    assert (
        segments.segment_stores(facts_df, starts=1)
        .where("segment BETWEEN 0 AND 4 AND distance >= 0")
        .count()
        == 7
    )
    assert recommend.recommend_items(facts_df, date(2019, 1, 1)).count() == 70


PURCHASES_SQL = """
    WITH pairs AS (
        SELECT store_number, item_number,
               min(sale_date) < '2019-01-01' AS owned, max(sale_date) >= '2019-01-01' AS is_later
        FROM invoice_facts WHERE store_number != '' AND item_number != '' AND bottles_sold > 0 GROUP BY ALL),
    catalog AS (SELECT item_number, count(*) AS buyers FROM pairs WHERE owned GROUP BY ALL),
    offers AS (
        SELECT store_number, item_number, is_later IS TRUE AS is_later,
               row_number() OVER (PARTITION BY store_number ORDER BY buyers DESC, item_number) AS popularity
        FROM (SELECT DISTINCT store_number FROM pairs WHERE owned) CROSS JOIN catalog
        LEFT JOIN pairs USING (store_number, item_number) WHERE owned IS NOT TRUE)"""


def test_recommends_ten_unpurchased_items_per_store(spark, data_dir):
    run_sql = make_sql_runner(
        jobs.store_item_recommendations(spark, data_dir), data_dir
    )
    assert run_sql(
        "SELECT list((store_number, item_rank) ORDER BY store_number, item_rank) FROM result"
    ) == run_sql(
        f"""
        {PURCHASES_SQL}
        SELECT list((store_number, popularity) ORDER BY store_number, popularity) FROM offers WHERE popularity <= 10"""
    )
    assert run_sql(f"""
        {PURCHASES_SQL}
        SELECT bool_and((bought_later = is_later AND isfinite(score) AND score <= coalesce(above, score)) IS TRUE)
        FROM (SELECT *, lag(score) OVER (PARTITION BY store_number ORDER BY item_rank) AS above FROM result)
        LEFT JOIN offers USING (store_number, item_number)""") == (True,)


def test_recommendations_match_or_beat_popularity_baseline(spark, sample_dir):
    run_sql = make_sql_runner(
        jobs.store_item_recommendations(spark, sample_dir), sample_dir
    )
    (baseline_hits,) = run_sql(
        f"{PURCHASES_SQL} SELECT count_if(is_later) FROM offers WHERE popularity <= 10"
    )
    assert run_sql("SELECT count_if(bought_later) FROM result")[0] >= baseline_hits


def test_data_entry_errors_rank_above_all_valid_lines(spark, any_size):
    def make_historical_fact(i: int) -> dict:
        bottles = 6 * (1 + i % 3)
        item = {
            "item_number": "gin",
            "state_bottle_retail": "10.00",
            "bottle_volume_ml": 750,
        }
        return make_fact(
            str(i),
            dollars=str(10 * bottles),
            store_number=str(i % 4),
            bottles_sold=bottles,
            **item,
        )

    def make_incoming_line(
        key: str, bottles: int = 12, price: int = 10, **overrides
    ) -> dict:
        amounts = {
            "sale_bottles": bottles,
            "state_bottle_retail": price,
            "sale_liters": 0.75 * bottles,
        }
        fields = {name: str(amount) for name, amount in amounts.items()} | {
            "bottle_volume_ml": "750"
        }
        return (
            make_line(
                key, dollars=str(bottles * price), store="1", itemno="gin", **fields
            )
            | overrides
        )

    valid_lines = [
        make_incoming_line("", 6),
        make_incoming_line("", 18),
        make_incoming_line("", -6),
        make_incoming_line("", price=11),
        make_incoming_line("", itemno="new"),
    ]
    error_lines = [
        make_incoming_line("date", date="2099-01-01"),
        make_incoming_line("dollars", sale_dollars="1200"),
        make_incoming_line("liters", sale_liters="90"),
        make_incoming_line("price", price=1),
        make_incoming_line("quantity", 1_200),
        make_incoming_line("sign", sale_dollars="-120"),
    ]
    raw_df = create_records_df(
        spark,
        *(row | {"invoice_line_no": "honest"} for row in valid_lines),
        *error_lines,
    )

    scored_df = suspects.score_lines(
        raw_df, create_facts_df(spark, *map(make_historical_fact, range(200)))
    )

    top_suspects = collect_rows(
        scored_df.where(f"suspect_rank <= {len(error_lines)}"),
        "invoice_item_number",
        "reason",
    )
    assert top_suspects == [(row["invoice_line_no"],) * 2 for row in error_lines]
    assert (
        collect_rows(scored_df.where("score > 5"), "invoice_item_number", "reason")
        == top_suspects
    )
