"""Client for the event feed, a service that returns CSV for a requested time window."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone
from http import HTTPStatus
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tremorlake.plans.feed import drop_out_of_window_rows
from tremorlake.schemas import FEED, FEED_HEADER

_TIMEOUT_SECONDS = 300
_BYTES_PER_BATCH = 16 << 20


def build_day_windows(
    spark: SparkSession, start: date, end: date, tasks: int | None = None
) -> DataFrame:
    """Return one ``(date_from, date_to)`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    num_days = max((end - start).days, 0)
    offsets_df = spark.range(
        num_days,
        numPartitions=max(
            1, min(num_days, tasks or spark.sparkContext.defaultParallelism)
        ),
    )
    date_from = date_add(lit(start), col("id").cast("int"))
    return offsets_df.select(
        date_from.alias("date_from"), date_add(date_from, 1).alias("date_to")
    )


def scan_feed(
    spark: SparkSession,
    address: str,
    start: date,
    end: date,
    connections: int | None = None,
) -> DataFrame:
    """Fetch each day in ``[start, end)`` from the feed, dropping rows outside their request window.

    ``address`` is a URL template with ``{format}``, ``{starttime}`` and ``{endtime}`` placeholders. It can point to
    an HTTP endpoint or to files, such as archived responses. Executors make the requests, at most ``connections``
    at a time, and stream each response in batches. The scan fails if a request fails or a feed column is missing.
    Every action on the result repeats the requests, so stage it before reusing it.
    """
    fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)

    def fetch_partition(
        window_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for day in (
            day for batch in window_batches for day in batch["date_from"].to_pylist()
        ):
            for records in read_response(
                address.format(
                    format="csv", starttime=day, endtime=day + timedelta(days=1)
                )
            ):
                metadata_columns = [
                    pa.repeat(day, len(records)),
                    pa.repeat(fetched_at, len(records)),
                ]
                yield pa.record_batch(
                    [*metadata_columns, *records.columns], FEED.columns
                )

    return drop_out_of_window_rows(
        build_day_windows(spark, start, end, connections).mapInArrow(
            fetch_partition, FEED.schema
        )
    )


def read_response(url: str) -> Iterator[pa.RecordBatch]:
    """Request ``url`` and yield the response as record batches, with the feed columns as strings."""
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(FEED_HEADER, pa.string()),
        include_columns=FEED_HEADER,
        null_values=[""],
        strings_can_be_null=True,
    )
    with _open_url(url) as response:
        if getattr(response, "status", None) == HTTPStatus.NO_CONTENT:
            return
        read_options = csv.ReadOptions(block_size=_BYTES_PER_BATCH, use_threads=False)
        yield from csv.open_csv(
            response,
            read_options,
            csv.ParseOptions(newlines_in_values=True),
            convert_options,
        )


def _open_url(url: str):
    if url.startswith(("http:", "https:")):
        return urlopen(url, timeout=_TIMEOUT_SECONDS)
    file_system, path = fs.FileSystem.from_uri(url)
    return file_system.open_input_stream(path)
