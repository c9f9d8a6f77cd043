"""Schema definitions for the warehouse tables and their inputs.

Parquet does not enforce NOT NULL or length constraints, so they are declared here and validated at load time.
Timestamps are timezone-naive and stored in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

DATE_COLUMN = "event_date"
"""Partition column of every warehouse table."""

COUNT_COLUMN = "earthquakes_count"
"""Event count column in the marts and reports. Includes all event types."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition: layer, name, columns and optional primary key."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.columns if name != self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


def _required(data_type: DataType, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name in names)


def _optional(data_type: DataType, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, required=False) for name in names)


# Primary data layer: one typed row per event.
RAW = Table(
    "pdl",
    "raw_earthquakes",
    (
        Field("id", STRING, 50),
        Field("time", TIMESTAMP),
        *_required(DOUBLE, "latitude", "longitude", "depth", "mag"),
        Field("mag_type", STRING, 10),
        *_optional(DOUBLE, "nst", "gap", "dmin", "rms"),
        Field("net", STRING, 10),
        Field("updated", TIMESTAMP),
        Field("place", STRING, 100),
        Field("type", STRING, 50),
        *_optional(DOUBLE, "horizontal_error", "depth_error", "mag_error", "mag_nst"),
        Field("status", STRING, 40),
        Field("location_source", STRING, 10),
        Field("mag_source", STRING, 10),
    ),
    key="id",
)

# Core layer: a fact table and three dimensions, each with one row per event.
DIM_TIME = Table(
    "cl",
    "dim_time",
    (
        Field("id", BIGINT),
        Field("time", TIMESTAMP),
        *_required(INT, "year", "month", "hour", "minute", "second", "microsecond"),
        Field("day_of_week", STRING, 10),
    ),
    key="id",
)
DIM_LOCATION = Table(
    "cl",
    "dim_location",
    (
        Field("id", BIGINT),
        *RAW.pick("latitude", "longitude", "place"),
        Field("region", STRING, 50),
        Field("country", STRING, 50),
    ),
    key="id",
)
DIM_MAGNITUDE = Table(
    "cl",
    "dim_magnitude",
    (
        Field("id", BIGINT),
        *RAW.pick("mag", "mag_type", "mag_error"),
        Field("mag_source", STRING, 10, required=False),
    ),
    key="id",
)
DIMENSIONS = {
    "time_id": DIM_TIME,
    "location_id": DIM_LOCATION,
    "magnitude_id": DIM_MAGNITUDE,
}
"""Maps each foreign key in the fact table to the dimension it references."""

FACT = Table(
    "cl",
    "fact_earthquakes",
    (
        *RAW.pick("id", "depth", "nst", "gap", "dmin", "rms", "status"),
        *_required(BIGINT, *DIMENSIONS),
    ),
    key="id",
)

# Data marts: daily counts for dashboards.
_DATE_TEXT = Field("date", STRING, 10)
_COUNT = Field(COUNT_COLUMN, BIGINT)
ALL_COUNT = Table("dm", "all_count", (_DATE_TEXT, _COUNT), key="date")
COUNTRY_COUNT = Table(
    "dm", "country_count", (_DATE_TEXT, *DIM_LOCATION.pick("country"), _COUNT)
)
REGION_COUNT = Table(
    "dm", "region_count", (_DATE_TEXT, *DIM_LOCATION.pick("region"), _COUNT)
)

COUNTRY_COUNT_WITH_LATE = replace(
    COUNTRY_COUNT, fields=COUNTRY_COUNT.fields + _optional(BIGINT, "late_count")
)
"""The country mart plus ``late_count``, which a partition gains when late-arriving events are merged into it."""

# Each layer's tables in write order. A day is considered loaded once the last table has its partition.
STAR_TABLES = (DIM_LOCATION, DIM_MAGNITUDE, FACT, DIM_TIME)
MART_TABLES = (COUNTRY_COUNT, REGION_COUNT, ALL_COUNT)

# The feed's CSV header, in source order. The corresponding DataFrame columns are lowercase.
FEED_HEADER = tuple(
    "time latitude longitude depth mag magType nst gap dmin rms net id updated place type "
    "horizontalError depthError magError magNst status locationSource magSource".split()
)
FEED_COLUMNS = tuple(name.lower() for name in FEED_HEADER)

FETCH_KEYS = ("fetched_at", "request_day")
"""Composite key that identifies a fetch, and the sort order for replaying fetches."""


def get_feed_column(field: Field) -> str:
    """Return the name of the source feed column for a raw column."""
    return field.name.replace("_", "")


# Audit tables: rejected and quarantined records, with the reasons.
_VIOLATION_FIELDS = _optional(STRING, "id", "column_name", "rule", "field_text")
RAW_REJECTIONS = Table(
    "audit", "raw_rejections", (Field("fetched_at", TIMESTAMP), *_VIOLATION_FIELDS)
)
STAR_REJECTIONS = Table("audit", "star_rejections", _VIOLATION_FIELDS)
QUARANTINE = Table(
    "audit",
    "quarantine",
    (
        Field("fetched_at", TIMESTAMP),
        Field("row_id", BIGINT),
        *_optional(STRING, *FEED_COLUMNS, "outcome", "reason"),
    ),
)
STAR_QUARANTINE = {
    table: Table(
        "audit", f"{table.name}_quarantine", (*table.fields, Field("reason", STRING))
    )
    for table in STAR_TABLES
}

# Inputs.
FEED = Table(
    "input",
    "quake_feed",
    (
        Field("request_day", DATE),
        Field("fetched_at", TIMESTAMP),
        *_optional(STRING, *FEED_COLUMNS),
    ),
)
LANDED_FILES = Table(
    "input",
    "landed_files",
    (
        Field("object_key", STRING),
        Field("request_day", DATE),
        Field("landed_at", TIMESTAMP),
        Field("body", STRING),
    ),
    key="object_key",
)
GAZETTEER = Table(
    "input",
    "gazetteer",
    (
        Field("place_id", BIGINT),
        *_required(DOUBLE, "lat", "lon"),
        *_optional(STRING, "name", "admin1", "cc"),
    ),
    key="place_id",
)
