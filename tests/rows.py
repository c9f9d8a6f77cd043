"""Helpers for building small input tables. All events and places are synthetic test data."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tremorlake.schemas import DIMENSIONS, FACT, FEED_HEADER, Table

PLACES = [
    dict(
        zip(("place_id", "lat", "lon", "admin1", "cc"), place), name=f"Town {place[0]}"
    )
    for place in [
        (1, 61.0, -150.0, "Alaska", "US"),
        (2, 36.0, -120.0, "California", "US"),
        (3, 35.5, 139.5, "Central", "JP"),
        (4, -22.5, 17.0, "Central", "NA"),
        (5, -17.0, 179.5, "Northern", "FJ"),
        (6, -17.0, -172.0, "", "TO"),
        (7, 0.0, 10.0, "West", "GA"),
        (8, 0.0, 12.0, None, None),
        (9, -80.0, 0.0, "x" * 51, "AQ"),
    ]
]
OVERLONG_REGION = {"latitude": -80.0, "longitude": 0.0}


def march_date(day: int) -> date:
    return date(2026, 3, day)


def march_timestamp(day: int, hours: float = 12) -> datetime:
    return datetime(2026, 3, day) + timedelta(hours=hours)


def make_event(event_id: str, time: datetime, **overrides: object) -> dict:
    """Build a raw row that defaults to a valid event in California."""
    return {
        "id": event_id,
        "time": time,
        "latitude": 36.0,
        "longitude": -119.0,
        "depth": 10.0,
        "mag": 2.5,
        "mag_type": "ml",
        "net": "NA",
        "updated": time + timedelta(hours=1),
        "place": "8 km ENE of Town, Area",
        "type": "earthquake",
        "status": "automatic",
        "location_source": "NA",
        "mag_source": "NA",
        **overrides,
    }


def make_feed_row(
    event_id: str | None, day: int, fetch: int = 0, **overrides: object
) -> dict:
    """Build a valid feed row for an event at noon on the given day in March.

    A higher ``fetch`` gives a later ``fetched_at``. ``overrides`` replace event fields and are converted to strings.
    """
    string_fields = {
        name.replace("_", ""): _to_string(value)
        for name, value in (
            make_event(event_id, march_timestamp(day)) | overrides
        ).items()
    }
    return {
        "request_day": march_date(day),
        "fetched_at": datetime(2026, 4, 1) + timedelta(hours=fetch),
        **string_fields,
    }


def make_landed_file(
    name: str, day: int, records: Iterable[Mapping], header: Sequence[str] = FEED_HEADER
) -> dict:
    """Build a landed-file row whose CSV body contains ``header`` followed by the feed rows in ``records``."""
    body = io.StringIO()
    csv_rows = ([record.get(column.lower()) for column in header] for record in records)
    csv.writer(body, lineterminator="\n").writerows([header, *csv_rows])
    object_key = f"earthquakes/{march_date(day)}/{name}.csv"
    return {
        "object_key": object_key,
        "request_day": march_date(day),
        "landed_at": march_timestamp(day, 30),
        "body": body.getvalue(),
    }


def make_star_rows(events: Iterable[Mapping]) -> dict[Table, list[dict]]:
    """Build one fact row and one row per dimension for each event, specified as overrides of a default event."""
    defaults = make_event("", march_timestamp(1), region="California", country="US")
    rows = [
        {**defaults, **overrides, "id": key} for key, overrides in enumerate(events, 1)
    ]
    facts = [
        {**row, **dict.fromkeys(DIMENSIONS, row["id"]), "id": f"e{row['id']}"}
        for row in rows
    ]
    return {FACT: facts, **dict.fromkeys(DIMENSIONS.values(), rows)}


def create_df(spark: SparkSession, table: Table, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_parquet_file(path: Path, table: Table, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_feed_responses(
    folder: Path, responses: Mapping[int, Sequence[Mapping]]
) -> str:
    """Write a mock feed response file for each given day in March and return the URL template."""
    for day, rows in responses.items():
        (folder / f"{march_date(day)}_{march_date(day + 1)}.csv").write_bytes(
            make_landed_file("", day, rows)["body"].encode()
        )
    return f"{folder}/{{starttime}}_{{endtime}}.{{format}}"


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(uri: str) -> set[Path]:
    """Return the data files under a directory, asserting that at least one exists. Each write produces new file names."""
    files = set(local_path(uri).rglob("part-*"))
    assert files
    return files


def _to_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def _to_string(value: object) -> str | None:
    if isinstance(value, datetime):
        return f"{value.isoformat()}Z"
    return None if value is None else str(value)
