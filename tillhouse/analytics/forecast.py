"""Forecast daily revenue using a linear trend with multiplicative day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    greatest,
    lit,
    try_divide,
    when,
)


def backtest(
    calendar: DataFrame,
    horizon: int = 28,
    min_history: int = 28,
    half_life: float = 42.0,
) -> DataFrame:
    """Forecast the last ``horizon`` days of a gapless daily series from the preceding days.

    Returns the holdout days with ``actual_revenue``, ``forecast`` and ``baseline`` (the training
    mean). The result is empty if there are fewer than ``min_history`` training days.

    The trend is a weighted least squares fit in which a day's weight halves every ``half_life``
    days, so a seasonal peak from months ago has little effect on the slope.
    """
    train_end_date = date_sub(_over_global_window(F.max("order_date")), horizon)
    day = col("day")
    train_revenue = col("known")
    seasonality = col("rhythm")
    weekday_mean = avg(train_revenue).over(Window.partitionBy(dayofweek("order_date")))
    series = (
        calendar.withColumn(
            "day", datediff("order_date", train_end_date).cast("double")
        )
        .withColumn("known", when(day <= 0, col("revenue").cast("double")))
        .withColumn("baseline", _over_global_window(avg(train_revenue)))
        .withColumn("history", _over_global_window(count(train_revenue)))
        .withColumn("rhythm", try_divide(weekday_mean, col("baseline")))
    )
    # Down-weight low-revenue weekdays, which carry little signal about the level (none if closed).
    weight = when(day <= 0, F.pow(lit(2.0), day / half_life) * seasonality)
    trend = _weighted_linear_fit(day, try_divide(train_revenue, seasonality), weight)
    return (
        series.withColumn("forecast", greatest(trend * seasonality, lit(0.0)))
        .filter((day > 0) & (col("history") >= min_history))
        .select(
            "order_date", col("revenue").alias("actual_revenue"), "baseline", "forecast"
        )
    )


def _weighted_linear_fit(x: Column, y: Column, weight: Column) -> Column:
    """Fit a line to the rows with a non-null weight and evaluate it at each row's ``x``."""

    def mean(value: Column) -> Column:
        return try_divide(
            _over_global_window(F.sum(weight * value)),
            _over_global_window(F.sum(weight)),
        )

    variance = mean(x * x) - mean(x) * mean(x)
    slope = when(
        variance > 1e-3, (mean(x * y) - mean(x) * mean(y)) / variance
    ).otherwise(0.0)
    return mean(y) + slope * (x - mean(x))


def _over_global_window(aggregate: Column) -> Column:
    """Aggregate over all rows. With one row per day, they fit in one task at any sales volume."""
    return aggregate.over(Window.partitionBy())
