"""Data quality checks and audits for the landing zone, the feed and the warehouse layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans import audits, feed, landed_csv, quality, revisions
from tremorlake.sources.dataset import Dataset
from tremorlake.sources.scratch import create_scratch_folder
from tremorlake.sources.tables import write_new_table


def landed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, extra and reordered columns per landed file to catch schema drift before it fails a load."""
    return landed_csv.build_header_report(Dataset(spark, folder).landed_files)


def landed_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each landed column per day to detect type changes."""
    return landed_csv.infer_column_types(Dataset(spark, folder).landed_files)


def landing_size(spark: SparkSession, folder: str) -> DataFrame:
    """Report the landed data volume per day to spot empty or unusually large deliveries."""
    return landed_csv.compute_daily_size(Dataset(spark, folder).landed_files)


def feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List feed fields that violate the raw table's constraints: missing, too long or malformed."""
    return feed.explode_violations(feed.validate_feed(Dataset(spark, folder).feed))


def duplicate_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that would violate the raw table's primary key: within a day, across days or against loaded events."""
    dataset = Dataset(spark, folder)
    return audits.find_duplicate_ids(dataset.feed, dataset.raw)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run ingestion and report whether each fetch would load and, if not, why."""
    dataset = Dataset(spark, folder)
    return audits.fetch_outcomes(dataset.feed, dataset.raw)


def loaded_day_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect late-arriving, withdrawn and revised events that are missed by skipping already loaded days."""
    dataset = Dataset(spark, folder)
    return audits.detect_loaded_day_drift(dataset.feed, dataset.raw)


def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each refetch added, withdrew and revised, to show how long a day's data takes to stabilize."""
    return revisions.diff_consecutive_fetches(Dataset(spark, folder).feed)


def backfill_plan(
    spark: SparkSession, folder: str, start: date = date(2025, 7, 19)
) -> DataFrame:
    """List each day since ``start`` with the layers that contain it and the next stage to run."""
    dataset = Dataset(spark, folder)
    return audits.build_backfill_plan(
        dataset.feed, dataset.landed_files, dataset.raw, dataset.star, start
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an audit table of daily row counts for each layer's tables."""
    dataset = Dataset(spark, folder)
    return write_new_table(
        audits.count_rows_by_day(dataset.feed, dataset.raw, dataset.star),
        f"{create_scratch_folder(spark, 'audit')}/row_counts",
    )


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that violate the one-to-one relationship between facts and dimension rows."""
    return audits.check_star_integrity(Dataset(spark, folder).star)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column per day: nulls, distinct values, ranges and lengths."""
    return quality.profile_columns(Dataset(spark, folder).raw)


def implausible_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find loaded events that satisfy the table's constraints but have implausible values."""
    return quality.find_implausible_events(Dataset(spark, folder).raw)


def network_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly metrics per reporting network: volume, review rate, review delay and location quality."""
    return quality.network_quality(Dataset(spark, folder).raw)
