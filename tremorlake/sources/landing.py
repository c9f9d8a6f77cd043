"""The landing zone: each day's answer from the feed, kept as CSV files in the folder ``earthquakes/<day>``.

Other tools may have landed a day as the one file ``earthquakes/<day>.csv``. It is read until the day has a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, regexp_extract, unix_micros

from tremorlake.concurrency import run_concurrently
from tremorlake.limits import GROUP_ROWS
from tremorlake.schemas import FEED_HEADER, LANDED_FILES
from tremorlake.sources.files import (
    list_file_names,
    list_nonempty_subfolders,
    qualify_path,
    make_folder,
)
from tremorlake.sources.frames import create_empty_df
from tremorlake.sources.large_csv import read_in_chunks

_PREFIX = "earthquakes"
_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[01][0-9]-[0-3][0-9]"
_TYPICAL_RECORD_BYTES = 256

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def landing_key(day: date) -> str:
    """Return a day's directory path, relative to the landing zone."""
    return f"{_PREFIX}/{day}"


class LandingZone:
    """Stores feed data as received, even if it fails to load. Refetching a day overwrites its files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_path(spark, location)

    def days(self, candidates: Iterable[date] | None = None) -> set[date]:
        """Return the days that have a landed file, even one with no records."""
        return set(self._paths(candidates))

    def files(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return one row per landed file: ``object_key``, ``request_day``, ``landed_at`` and ``body``.

        To bound memory use, large files are split into several rows, each with the header and a chunk of records.
        """
        paths = sorted(self._paths(days).values())
        if not paths:
            return create_empty_df(self.spark, LANDED_FILES.schema)
        files_df = self.spark.read.load(paths, "binaryFile", pathGlobFilter="*.csv")
        is_large = col("length") > GROUP_ROWS.of(files_df) * _TYPICAL_RECORD_BYTES
        contents_df = _decode_file_contents(files_df.filter(~is_large))
        if large_paths := [
            row.path for row in files_df.filter(is_large).select("path").collect()
        ]:
            contents_df = contents_df.unionByName(
                read_in_chunks(
                    self.spark, large_paths, GROUP_ROWS.of(files_df) // 10 + 1
                )
            )
        return _as_landed_files(contents_df)

    def stream(self) -> DataFrame:
        """Return a stream of files as they land, with all columns of :meth:`files` except ``body``."""
        schema_ddl = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        pattern = f"{self.location}/{_PREFIX}/{{{_DATE_GLOB}/*.csv,{_DATE_GLOB}.csv}}"
        return _as_landed_files(
            _decode_file_contents(
                self.spark.readStream.load(pattern, "binaryFile", schema_ddl)
            )
        ).drop("body")

    def write(self, records_df: DataFrame, row_counts: Mapping[date, int]) -> None:
        """Overwrite the files for each day in ``row_counts``, which maps days to their row counts in ``records_df``."""
        self._write_header_only([day for day, count in row_counts.items() if not count])
        if days := [day for day, count in row_counts.items() if count]:
            self._write_days(
                _rebalance_with_salt(_with_feed_header(records_df), row_counts), days
            )

    def _write_days(self, df: DataFrame, days: list[date]) -> None:
        # A partitioned write would name its directories request_day=<day>. A short-lived external table with
        # partitions located at the landing keys avoids that and still writes all days in one job.
        table_name = f"landing_{uuid.uuid4().hex}"
        root = f"{self.location}/{_PREFIX}"
        make_folder(self.spark, root)
        options = {
            **_CSV_OPTIONS,
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": str(GROUP_ROWS.of(df)),
        }
        self.spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING csv "
            f"OPTIONS ({', '.join(f'{option} = :{option}' for option in options)}) "
            "PARTITIONED BY (request_day) LOCATION :root",
            {**options, "root": root},
        )
        try:
            partition_specs = " ".join(
                f"PARTITION (request_day = '{day}') LOCATION :day{day.toordinal()}"
                for day in days
            )
            location_params = {
                f"day{day.toordinal()}": self._folder(day) for day in days
            }
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {partition_specs}", location_params
            )
            df.write.insertInto(table_name, overwrite=True)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _write_header_only(self, days: list[date]) -> None:
        empty_df = (
            self.spark.range(0)
            .select(*(lit("").alias(name) for name in FEED_HEADER))
            .limit(0)
        )
        run_concurrently(
            self.spark,
            lambda day: empty_df.write.options(**_CSV_OPTIONS).csv(
                self._folder(day), "overwrite"
            ),
            days,
        )

    def _folder(self, day: date) -> str:
        return f"{self.location}/{landing_key(day)}"

    def _paths(self, candidates: Iterable[date] | None) -> dict[date, str]:
        """Map each landed day to its directory or single file."""
        root = f"{self.location}/{_PREFIX}"
        day_names = None if candidates is None else {str(day) for day in candidates}
        single_files = list_file_names(self.spark, f"{root}/{_DATE_GLOB}.csv")
        entries = [
            name
            for name in single_files
            if day_names is None or name.removesuffix(".csv") in day_names
        ]
        entries += list_nonempty_subfolders(self.spark, root, ".csv", day_names)
        return {
            date.fromisoformat(name.removesuffix(".csv")): f"{root}/{name}"
            for name in entries
        }


def _decode_file_contents(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "path", "modificationTime", col("content").cast("string").alias("body")
    )


def _as_landed_files(files_df: DataFrame) -> DataFrame:
    epoch_offset = unix_micros("modificationTime") * expr("INTERVAL '0.000001' SECOND")
    key_pattern = rf"{_PREFIX}/([0-9-]{{10}})(?:/[^/]*)?\.csv$"
    return files_df.select(
        regexp_extract("path", key_pattern, 0).alias("object_key"),
        regexp_extract("path", key_pattern, 1).cast("date").alias("request_day"),
        (expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset).alias("landed_at"),
        "body",
    )


def _with_feed_header(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        *(col(name.lower()).alias(name) for name in FEED_HEADER), "request_day"
    )


def _rebalance_with_salt(df: DataFrame, row_counts: Mapping[date, int]) -> DataFrame:
    """Partition by day, salting only skewed days. Rebalancing also splits identical rows, which share a salt."""
    rows_per_task = max(GROUP_ROWS.of(df) // 2, 1)
    salt_buckets_sql = ", ".join(
        f"DATE '{day}', {count // rows_per_task + 1}"
        for day, count in row_counts.items()
    )
    salted_df = df.withColumn(
        "_salt",
        pmod(F.hash(*df.columns), expr(f"map({salt_buckets_sql})[request_day]")),
    )
    return salted_df.hint("rebalance", "request_day", "_salt").drop("_salt")
