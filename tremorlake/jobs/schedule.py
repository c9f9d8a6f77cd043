"""Scheduler entry points that run the full pipeline for a single day or a date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tremorlake.functions.times import day_range
from tremorlake.jobs.ingest import LandingReport, land, load_landed_days
from tremorlake.jobs.marts import load_marts
from tremorlake.jobs.report import LoadReport
from tremorlake.jobs.star import load_star
from tremorlake.sources.feed_service import scan_feed
from tremorlake.sources.scratch import staged
from tremorlake.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    feed: DataFrame | str,
    gazetteer: DataFrame,
    start: date,
    end: date,
) -> list[LoadReport]:
    """Run every stage, from feed to marts, for the days from ``start`` (inclusive) to ``end`` (exclusive).

    Each stage reads the previous stage's stored output and processes all days in one batch, so the number of Spark
    jobs does not grow with the range. A rejected day is not passed downstream and does not block other days.
    """
    days = day_range(start, end)
    return [
        land_range(warehouse, feed, start, end),
        load_landed_days(warehouse, days),
        load_star(warehouse, gazetteer, days),
        load_marts(warehouse, days),
    ]


def run_day(
    warehouse: Warehouse, feed: DataFrame | str, gazetteer: DataFrame, day: date
) -> list[LoadReport]:
    """Run the pipeline for one day. A rerun overwrites the day's landed data but leaves all tables unchanged."""
    return backfill(warehouse, feed, gazetteer, day, day + timedelta(days=1))


def land_range(
    warehouse: Warehouse, feed: DataFrame | str, start: date, end: date
) -> LandingReport:
    """Land the days in ``[start, end)``. ``feed`` is the service's URL template or a DataFrame of previous fetches."""
    if isinstance(feed, str):
        with staged(scan_feed(warehouse.spark, feed, start, end)) as responses:
            return land(warehouse, responses, asked_days=day_range(start, end))
    return land(
        warehouse,
        feed.filter((col("request_day") >= start) & (col("request_day") < end)),
    )
