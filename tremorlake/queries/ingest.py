"""Queries that ingest the feed and landed files into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import is_in_days
from tremorlake.jobs import corrections, ingest, quarantine
from tremorlake.plans import feed, landed_csv, revisions
from tremorlake.queries.setup import create_warehouse
from tremorlake.schemas import DATE_COLUMN, FEED, FEED_COLUMNS, RAW
from tremorlake.sources.dataset import Dataset
from tremorlake.sources.frames import create_local_df
from tremorlake.sources.scratch import create_scratch_folder
from tremorlake.sources.tables import write_new_table


def land_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write each day's latest fetch to the landing zone as CSV, and return the records read back from the files."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset)
    ingest.land(warehouse, dataset.feed)
    return landed_csv.parse_records(warehouse.landing.files()).select(
        "request_day", *FEED_COLUMNS
    )


def landed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed CSV records, mapping fields by each file's own header."""
    return landed_csv.parse_records(
        Dataset(spark, folder).landed_files.drop("landed_at")
    )


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rename and cast feed columns to the raw schema. No rows are rejected; invalid values become null."""
    return feed.normalize(Dataset(spark, folder).feed)


def load_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed days missing from the raw table, all-or-nothing per day, and return the appended events."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, RAW)
    return warehouse.read(
        RAW, ingest.load_files(warehouse, dataset.landed_files).loaded
    )


def feed_to_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every fetch through landing and load, and return the appended events with their fetch timestamps."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, RAW)
    ingest.land(warehouse, dataset.feed)
    report = ingest.load_fetches(warehouse, dataset.feed)
    fetches = create_local_df(
        spark, FEED.schema[:2], report.fetched_at.items()
    ).withColumnRenamed("request_day", DATE_COLUMN)
    return (
        warehouse.read(RAW, report.loaded)
        .join(fetches, DATE_COLUMN)
        .select(*RAW.columns, DATE_COLUMN, "fetched_at")
    )


def load_raw_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid feed rows, quarantine invalid ones, and return row counts by day and outcome."""
    dataset = Dataset(spark, folder)
    return quarantine.load_with_quarantine(create_warehouse(dataset, RAW), dataset.feed)


def raw_upsert_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's latest event versions into the raw table, and return it with the action taken on each row."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, RAW)
    actions = corrections.upsert_revisions(warehouse, dataset.feed)
    return warehouse.read(RAW).join(actions, "id", "left").fillna({"action": "kept"})


def raw_restate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite loaded days with their latest fetch, and return the raw table with a ``restated`` flag."""
    dataset = Dataset(spark, folder)
    warehouse = create_warehouse(dataset, RAW)
    report = corrections.restate_raw_days(warehouse, dataset.feed)
    return warehouse.read(RAW).select(
        *RAW.columns, is_in_days(DATE_COLUMN, report.loaded).alias("restated")
    )


def event_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an SCD Type 2 history table with one row per event version and its validity period."""
    history = revisions.build_revision_history(Dataset(spark, folder).feed)
    return write_new_table(
        history, f"{create_scratch_folder(spark, 'history')}/event_history"
    )
