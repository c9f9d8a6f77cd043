"""Data quality reports for the raw layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from tremorlake.functions.text import ascii_lower, ascii_upper, non_empty
from tremorlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    format_month,
)
from tremorlake.operators.quantiles import Quantile, aggregate_with_quantiles
from tremorlake.schemas import DATE_COLUMN, DOUBLE, RAW, STRING

# Inclusive range of plausible values for each measure.
PLAUSIBLE_RANGES = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "depth": (-100, 1000),
    "mag": (-5, 10),
    "gap": (0, 360),
}

# Matches the distance and bearing prefix of a place such as "8 km ENE of Town, Area".
_BEARING_PATTERN = r"(?i)\A(\d{1,5}) km ([NESW]{1,3}) of "


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw column per day: row, null and exact distinct counts, numeric range and max string length."""
    value = col("value")
    null_double = lit(None).cast("double")
    profiles = []
    # Profile columns of the same type together, so no value is cast and each column is read once.
    for data_type in dict.fromkeys(field.type for field in RAW.fields):
        names = [field.name for field in RAW.fields if field.type == data_type]
        unpivoted = raw.select(
            day_of("time").alias(DATE_COLUMN),
            posexplode(array(*names)).alias("column", "value"),
        )
        profiles.append(
            unpivoted.groupBy(DATE_COLUMN, "column", "value")
            .count()
            .groupBy(DATE_COLUMN, get(lit(names), "column").alias("column_name"))
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(when(value.isNull(), col("count")).otherwise(0)).alias(
                    "null_count"
                ),
                count(value).alias("distinct_count"),
                (F.min(value) if data_type == DOUBLE else null_double).alias(
                    "min_value"
                ),
                (F.max(value) if data_type == DOUBLE else null_double).alias(
                    "max_value"
                ),
                (
                    F.max(length(value))
                    if data_type == STRING
                    else lit(None).cast("int")
                ).alias("max_length"),
            )
        )
    return reduce(DataFrame.union, profiles)


def find_implausible_events(raw: DataFrame) -> DataFrame:
    """Return one row per event and violated ``rule``: an out-of-range measure, or an update before the event time."""
    observed = {
        name: when(~col(name).between(low, high), col(name))
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }
    observed["updated"] = when(
        col("updated") < col("time"), _update_delay() / MICROS_PER_SECOND
    )
    rules = create_map(
        *(part for name, value in observed.items() for part in (lit(name), value))
    )
    implausible = raw.filter(coalesce(*observed.values()).isNotNull())
    return implausible.select("id", explode(rules).alias("rule", "observed")).filter(
        col("observed").isNotNull()
    )


def network_quality(raw: DataFrame) -> DataFrame:
    """Summarise each network by month: event count, reviewed share, exact review delay and location error quantiles."""
    is_reviewed = ascii_lower(col("status")) == "reviewed"
    events = raw.select(
        "id",
        "net",
        format_month("time").alias("month"),
        when(is_reviewed, _update_delay() / MICROS_PER_HOUR).alias("review_hours"),
        "horizontal_error",
    )
    quantiles = {
        "median_review_hours": Quantile("review_hours", 0.5),
        "p90_review_hours": Quantile("review_hours", 0.9),
        "median_horizontal_error": Quantile("horizontal_error", 0.5),
    }
    reviewed_share = (count("review_hours") / count("*")).alias("reviewed_share")
    return aggregate_with_quantiles(
        events, ["net", "month"], quantiles, count("*").alias("events"), reviewed_share
    )


def parse_places(events: DataFrame) -> DataFrame:
    """Parse the free-text ``place`` and add ``distance_km``, ``direction``, ``locality`` and ``area``."""
    place, remainder = trim("place"), col("_rest")
    area = substring_index(remainder, ",", -1)
    parsed_cols = {
        "distance_km": regexp_extract(place, _BEARING_PATTERN, 1).try_cast("int"),
        "direction": non_empty(ascii_upper(regexp_extract(place, _BEARING_PATTERN, 2))),
        "locality": non_empty(
            trim(left(remainder, length(remainder) - length(area) - 1))
        ),
        "area": non_empty(trim(area)),
    }
    return (
        events.withColumn("_rest", regexp_replace(place, _BEARING_PATTERN, ""))
        .withColumns(parsed_cols)
        .drop("_rest")
    )


def _update_delay() -> Column:
    return epoch_micros(col("updated")) - epoch_micros(col("time"))
