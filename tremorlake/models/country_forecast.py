"""Forecast daily event counts per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, percentile, sqrt

from tremorlake.plans.dashboards import count_by_country_day
from tremorlake.plans.star import Star
from tremorlake.schemas import COUNT_COLUMN, DATE_COLUMN

_HALF_LIFE_DAYS = 42


def forecast_daily_rates(history: DataFrame) -> DataFrame:
    """Return the daily ``forecast`` for each country with events in ``history``, which must have no missing days.

    The forecast is an exponentially weighted mean. Swarms are short-lived and not periodic, so daily counts are
    capped at the country's 90th percentile plus a margin for Poisson noise.
    """
    country_window = Window.partitionBy("country")
    p90 = percentile(COUNT_COLUMN, 0.9).over(country_window)
    weighted = history.select(
        "country",
        least(COUNT_COLUMN, p90 + 3 * sqrt(p90 + 1)).alias("tamed"),
        F.pow(
            0.5,
            datediff(F.max(DATE_COLUMN).over(country_window), DATE_COLUMN)
            / _HALF_LIFE_DAYS,
        ).alias("weight"),
    )
    rates = weighted.groupBy("country").agg(
        (F.sum(col("tamed") * col("weight")) / F.sum("weight")).alias("forecast"),
        F.max("tamed").alias("most"),
    )
    return rates.filter("most > 0").drop("most")


def backtest(star: Star, holdout_days: int = 7) -> DataFrame:
    """Forecast the last ``holdout_days`` days from earlier data and return the forecast alongside ``actual_count``."""
    series = count_by_country_day(star).withColumn(
        "age",
        datediff(F.max(DATE_COLUMN).over(Window.partitionBy("country")), DATE_COLUMN),
    )
    holdout = series.filter(col("age") < holdout_days).join(
        forecast_daily_rates(series.filter(col("age") >= holdout_days)), "country"
    )
    return holdout.select(
        "country", DATE_COLUMN, col(COUNT_COLUMN).alias("actual_count"), "forecast"
    )
