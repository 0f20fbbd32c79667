"""Rank incoming lines by how likely they are to be data entry errors.

Errors such as a shifted decimal point or cases entered as bottles are multiplicative, so values are compared on a log
scale. Baselines use the medians and quartiles of the stored facts, which are robust to errors in that data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.defaults import FIRST_SALE_DATE
from caskbook.functions.common import is_non_empty, with_row_struct
from caskbook.operators.joins import lookup_join
from caskbook.operators.normalize import valid_records
from caskbook.operators.ordered import OrderedGroups
from caskbook.operators.window import date_literal
from caskbook.schema import KEY
from caskbook.sources.scratch import materialize

# Typical spread of each value in correct lines, on a natural log scale. Scores are deviations in these units.
_AMOUNT_SPREAD = 0.05
_PRICE_SPREAD = 0.15
_MIN_QUANTITY_SPREAD = 0.5

# Fixed scores for pass/fail checks.
_IMPOSSIBLE_SCORE = 10.0
_MISSING_SCORE = 4.0

# At this line count, an item's or store's own statistics and the global statistics are weighted equally.
_PRIOR_LINES = 10
_QUARTILES = [0.25, 0.5, 0.75]
_IQR_PER_STDDEV = 1.349
_PERCENTILE_ACCURACY = 100


def score_lines(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return every valid raw record with its anomaly ``score``, ``reason`` and 1-based ``suspect_rank``.

    The score is the line's largest deviation from baseline, in standard deviations. Scores above 5 warrant review.
    """
    sales = facts.filter("bottles_sold > 0")
    output_columns = [
        "record_id",
        KEY,
        "sale_date",
        "store_number",
        "item_number",
        "bottles_sold",
        "sale_dollars",
    ]
    input_columns = [
        *output_columns,
        "landed_at",
        "state_bottle_retail",
        "bottle_volume_ml",
        "volume_sold_liters",
    ]
    lines = with_row_struct(
        _with_baselines(
            valid_records(raw, "record_id", "landed_at").select(input_columns), sales
        ),
        "line",
    )
    global_quartiles = sales.agg(_quantity_quartiles()).first()[0] or [None] * len(
        _QUARTILES
    )
    deviations = _deviations(global_quartiles)
    with_deviations = lines.select(
        *output_columns,
        *(deviation.alias(reason) for reason, deviation in deviations.items()),
    )

    max_deviation = F.greatest(*deviations)
    reason = F.coalesce(
        *(F.when(F.col(name) == max_deviation, name) for name in deviations)
    )
    score = F.coalesce(F.rint(max_deviation * 1000) / 1000, F.lit(0.0))
    scored = materialize(
        with_deviations.select(
            *output_columns,
            score.alias("score"),
            F.when(score > 0, reason).alias("reason"),
        )
    ).rows
    with_sort_key = scored.withColumn("descending", -F.col("score"))
    ranking = OrderedGroups(with_sort_key, keys=[], order=["descending", "record_id"])
    return ranking.number(with_sort_key, "suspect_rank").drop("descending")


def _with_baselines(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each line to its item and store baseline statistics, computed from ``sales``."""
    median_columns = {
        "usual_price": "state_bottle_retail",
        "usual_volume": "bottle_volume_ml",
    }
    item_aggs = [
        F.percentile_approx(_as_double(column), 0.5, _PERCENTILE_ACCURACY).alias(name)
        for name, column in median_columns.items()
    ]
    for dimension, median_aggs in {"item": item_aggs, "store": []}.items():
        join_key = f"{dimension}_number"
        count_column = f"{dimension}_lines"
        quantity_aggs = [
            F.count("*").alias(count_column),
            _quantity_quartiles().alias(f"{dimension}_quartiles"),
        ]
        baselines = materialize(
            sales.filter(is_non_empty(join_key))
            .groupBy(join_key)
            .agg(*quantity_aggs, *median_aggs)
        )
        lines = lookup_join(
            lines, baselines.rows, join_key, size=baselines.size, spread="record_id"
        )
    return lines


def _quantity_quartiles() -> Column:
    return F.percentile_approx(
        _log_magnitude(_as_double("bottles_sold")), _QUARTILES, _PERCENTILE_ACCURACY
    )


def _deviations(global_quartiles: list[float | None]) -> dict[str, Column]:
    """Map each anomaly reason to its score expression, which is null where the check does not apply."""
    bottles = _as_double("bottles_sold")
    dollars = _as_double("sale_dollars")
    price = _as_double("state_bottle_retail")
    liters = _as_double("volume_sold_liters")
    milliliters = _as_double("bottle_volume_ml")
    sale_date = F.col("sale_date")
    is_valid_date = sale_date.between(
        date_literal(FIRST_SALE_DATE), F.col("landed_at").cast("date")
    )
    return {
        "dollars": _abs_log_diff(dollars, bottles * price) / _AMOUNT_SPREAD,
        "liters": _abs_log_diff(liters, bottles * milliliters / 1000) / _AMOUNT_SPREAD,
        "price": _abs_log_diff(price, F.col("usual_price")) / _PRICE_SPREAD,
        "bottle_size": _abs_log_diff(milliliters, F.col("usual_volume"))
        / _AMOUNT_SPREAD,
        "quantity": _quantity_deviation(global_quartiles),
        "sign": F.when(bottles * dollars < 0, _IMPOSSIBLE_SCORE),
        "date": F.when(~is_valid_date, _IMPOSSIBLE_SCORE),
        "missing_value": F.when(
            bottles.isNull() | dollars.isNull() | sale_date.isNull(), _MISSING_SCORE
        ),
    }


def _quantity_deviation(global_quartiles: list[float | None]) -> Column:
    """Score bottles sold against the item baseline, adjusted for the store's typical order size."""
    q1, median, q3 = (F.lit(quartile).cast("double") for quartile in global_quartiles)
    baseline, iqr = median, q3 - q1
    for dimension in ("item", "store"):
        line_count = F.col(f"{dimension}_lines")
        quartiles = F.col(f"{dimension}_quartiles")
        weight = line_count / (line_count + _PRIOR_LINES)
        baseline += F.coalesce(weight * (quartiles[1] - median), F.lit(0.0))
        iqr += F.coalesce(
            weight * (quartiles[2] - quartiles[0] - (q3 - q1)) / 2, F.lit(0.0)
        )
    stddev = F.greatest(iqr / _IQR_PER_STDDEV, F.lit(_MIN_QUANTITY_SPREAD))
    return F.abs(_log_magnitude(_as_double("bottles_sold")) - baseline) / stddev


def _as_double(column: str) -> Column:
    return F.col(column).cast("double")


def _log_magnitude(value: Column) -> Column:
    """Return the log of the absolute value, offset so that zero is a finite outlier and one-cent errors stay small."""
    return F.log(F.abs(value) + 0.1)


def _abs_log_diff(value: Column, expected: Column) -> Column:
    return F.abs(_log_magnitude(value) - _log_magnitude(expected))
