"""Calendar-based forecasts: daily volume is the product of a weekday baseline, monthly seasonality and recent growth.

Missed or heavily duplicated loads are detected by comparison with the weekday median and excluded from the fit.
The fact table is aggregated by day first, so the fit processes one row per day regardless of the number of lines.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caskbook.functions.common import WHOLE_NUMBER_TYPE, safe_divide, total
from caskbook.operators.window import DateWindow, date_literal
from caskbook.quality.volume import SPIKE_FACTOR, count_daily_rows
from caskbook.sources.scratch import materialize

_INFLATED_FACTOR = 2.5
# Below this median, a zero-volume day is not an outlier. Also added to the threshold for inflated days.
_LOW_VOLUME_THRESHOLD = 10
# Shrink each month's seasonal factor towards 1, using a prior worth this many average days.
_SEASON_PRIOR_DAYS = 3
_SHARE_HALF_LIFE_DAYS = 182

# The margin around the expected value, in standard deviations, and its minimum as a fraction of that value.
_BOUND_DEVIATIONS = 3.0
_MIN_BOUND_SHARE = 0.2
# At or above this expected row count, empty days and spikes are flagged regardless of historical variance.
_BUSY_DAY_ROWS = 100


def fit_calendar(
    daily_volumes: DataFrame, training: DateWindow, horizon: date
) -> DataFrame:
    """Fit ``daily_volumes`` (``sale_date``, ``volume``) over ``training`` and predict each later day up to ``horizon``.

    Returns the forecast days with ``volume`` (0 if missing), ``expected``, and ``dispersion``: the variance per unit of
    expected volume. Volumes after the training window are passed through and do not affect the fit.
    """
    calendar = DateWindow(training.since, horizon).days(
        daily_volumes.sparkSession, "sale_date"
    )
    daily_series = calendar.join(daily_volumes, "sale_date", "left").fillna(0, "volume")

    sale_date = F.col("sale_date")
    observed = F.col("seen")
    median = F.col("typical")
    inlier_volume = F.col("usual")
    by_week, by_weekday, by_month = (
        Window.partitionBy(key)
        for key in (
            F.trunc(sale_date, "week"),
            F.weekday(sale_date),
            F.month(sale_date),
        )
    )
    global_window = Window.partitionBy()
    training_volume = F.when(training.holds(sale_date), F.greatest("volume", F.lit(0)))
    is_inlier = (observed <= _INFLATED_FACTOR * median + _LOW_VOLUME_THRESHOLD) & (
        (observed > 0) | (median < _LOW_VOLUME_THRESHOLD)
    )
    is_recent = sale_date > date_literal(training.until - timedelta(weeks=52))

    def rescale_expected(
        window: WindowSpec, condition: Column, prior: Column
    ) -> Column:
        """Scale ``expected`` by the ratio of actual to fitted volume over the window's inliers matching ``condition``."""
        is_included = condition & inlier_volume.isNotNull()
        actual_sum, fitted_sum = (
            F.sum(F.when(is_included, value)).over(window) + prior
            for value in (inlier_volume, F.col("expected"))
        )
        return F.col("expected") * F.coalesce(
            safe_divide(actual_sum, fitted_sum), F.lit(1.0)
        )

    fitted = (
        daily_series.withColumn(
            "seen", F.when(F.sum(training_volume).over(by_week) > 0, training_volume)
        )
        .withColumn("typical", F.median(observed).over(by_weekday))
        .withColumn("usual", F.when(is_inlier, observed))
        .withColumn(
            "expected",
            F.coalesce(
                F.avg(inlier_volume).over(by_weekday).cast("double"), F.lit(0.0)
            ),
        )
        .withColumn(
            "expected",
            rescale_expected(
                by_month,
                F.lit(True),
                _SEASON_PRIOR_DAYS * F.avg("expected").over(by_month),
            ),
        )
        .withColumn("expected", rescale_expected(global_window, is_recent, F.lit(0)))
    )
    squared_error = F.sum(F.pow(inlier_volume - F.col("expected"), 2)).over(
        global_window
    )
    dispersion = F.greatest(
        safe_divide(squared_error, F.sum(inlier_volume).over(global_window)), F.lit(1.0)
    )
    predictions = fitted.select(
        "sale_date", "volume", "expected", dispersion.alias("dispersion")
    )
    return predictions.filter(sale_date > date_literal(training.until))


def expected_volumes(
    facts: DataFrame, training: DateWindow, horizon: date
) -> DataFrame:
    """Return actual and expected row counts, prediction bounds and an anomaly flag for each day after training."""
    daily_counts = count_daily_rows(
        facts.filter(DateWindow(training.since, horizon).holds(F.col("sale_date")))
    )
    expected = F.round("expected", 3)
    margin = F.greatest(
        _BOUND_DEVIATIONS * F.sqrt(expected * F.col("dispersion")),
        _MIN_BOUND_SHARE * expected,
    )
    is_busy = expected >= _BUSY_DAY_ROWS
    lower_bound = F.greatest(
        F.floor(expected - margin), F.when(is_busy, expected / 10), F.lit(0.0)
    )
    upper_bound = F.least(
        F.ceil(expected + margin), F.when(is_busy, F.floor(SPIKE_FACTOR * expected))
    ).cast("double")
    predictions = fit_calendar(
        daily_counts.toDF("sale_date", "volume"), training, horizon
    ).select(
        "sale_date",
        F.col("volume").alias("row_count"),
        expected.alias("expected_rows"),
        lower_bound.alias("lower_bound"),
        upper_bound.alias("upper_bound"),
    )
    return predictions.withColumn(
        "unusual", F.expr("row_count NOT BETWEEN lower_bound AND upper_bound")
    )


def forecast_categories(
    facts: DataFrame, training: DateWindow, weeks: int = 13
) -> DataFrame:
    """Return forecast and actual bottles sold per category for each week after training.

    Weekly sales per category are noisy, so the forecast is top-down: the model is fitted to the total, which is then
    allocated by each category's share of historical sales, weighted towards recent ones.
    """
    start = training.until + timedelta(days=1)
    horizon = training.until + timedelta(weeks=weeks)
    sale_date = F.col("sale_date")
    day_offset = F.datediff(sale_date, date_literal(start))
    week_start = F.date_sub(sale_date, F.pmod(day_offset, F.lit(7))).alias("week_start")

    lines = facts.filter(
        F.col("category").isNotNull()
        & DateWindow(training.since, horizon).holds(sale_date)
    )
    sales = materialize(
        lines.groupBy("category", "sale_date").agg(
            F.sum("bottles_sold").alias("bottles")
        )
    ).rows
    training_sales = sales.filter(training.holds(sale_date))
    holdout_sales = sales.filter(~training.holds(sale_date))

    daily_forecast = fit_calendar(
        training_sales.groupBy("sale_date").agg(F.sum("bottles").alias("volume")),
        training,
        horizon,
    )
    weekly_forecast = daily_forecast.groupBy(week_start).agg(
        F.sum("expected").alias("all_bottles")
    )

    # Sum the weights as decimals so the result does not depend on row order.
    weight = (F.col("bottles") * F.pow(2, day_offset / _SHARE_HALF_LIFE_DAYS)).cast(
        "decimal(28,6)"
    )
    weights = training_sales.groupBy("category").agg(
        F.greatest(F.sum(weight), F.lit(0)).alias("weight")
    )
    share = safe_divide(F.col("weight"), weights.agg(F.sum("weight")).scalar())
    week_starts = F.sequence(
        date_literal(start), date_literal(horizon), F.expr("INTERVAL 7 DAYS")
    )
    category_weeks = weights.select("category", share.alias("share")).select(
        "*", F.explode(week_starts).alias("week_start")
    )

    actuals = holdout_sales.groupBy("category", week_start).agg(
        total("bottles", WHOLE_NUMBER_TYPE).alias("actual_bottles")
    )
    forecast = F.round(F.coalesce(F.col("share") * F.col("all_bottles"), F.lit(0.0)), 3)
    return (
        category_weeks.join(F.broadcast(weekly_forecast), "week_start")
        .join(actuals, ["category", "week_start"], "left")
        .fillna(0, "actual_bottles")
        .select(
            "category",
            "week_start",
            "actual_bottles",
            forecast.alias("forecast_bottles"),
        )
    )
