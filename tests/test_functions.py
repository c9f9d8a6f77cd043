from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql.functions import col, struct

from tremorlake.functions.geo import z_order
from tremorlake.functions.text import parse_number, parse_time
from tremorlake.functions.times import calendar_parts, epoch_micros, start_of_hour

# Synthetic test cases. Inputs that map to None are intentionally malformed.
NUMBERS = {
    **{
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
        "0.1": 0.1,
        "007": 7.0,
    },
    **dict.fromkeys(
        [
            "",
            " 1",
            "1\n",
            "NaN",
            "inf",
            "Infinity",
            "1e999",
            "1d",
            "1f",
            "0x1p3",
            "0,18",
            "١",
            ".",
            "1e",
        ]
    ),
}
TIMES = {
    "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
    "2024-02-29T23:59:59.000001Z": datetime(2024, 2, 29, 23, 59, 59, 1),
    "2026-01-01T00:15:00.25+05:30": datetime(2025, 12, 31, 18, 45, 0, 250000),
    "2026-01-01T23:30:00-00:45": datetime(2026, 1, 2, 0, 15),
    "2026-01-01T23:00:00+23:00": datetime(2026, 1, 1),
    "1556-01-23T05:00:00Z": datetime(1556, 1, 23, 5),
    "2026-02-29T00:00:00Z": None,
    "2026-01-01T24:00:00Z": None,
    "2026-01-01T23:59:60Z": None,
    "2026-01-01T00:00:00": None,
    "2026-01-01 00:00:00Z": None,
    "2026-01-01T00:00:00.Z": None,
    "2026-01-01T00:00:00.1234567Z": None,
    "2026-01-01T00:00:00+0530": None,
    "2026-01-01T00:00:00+05:60": None,
    "2026-01-01T00:00:00Z\n": None,
    "pending": None,
}


def evaluate(spark, column_fn, values) -> dict:
    input_df = spark.createDataFrame(pa.table({"given": list(values)}))
    return dict(input_df.select("given", column_fn(col("given"))).collect())


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    assert evaluate(spark, parse_number, NUMBERS) == NUMBERS


def test_parse_time_accepts_only_valid_timestamps_with_time_zone(spark, far_time_zone):
    assert evaluate(spark, parse_time, TIMES) == TIMES


def test_calendar_parts_ignore_session_time_zone(spark, far_time_zone):
    def extract_time_fields(column):
        timestamp = column.cast("timestamp_ntz")
        return struct(
            *calendar_parts(timestamp).values(),
            start_of_hour(timestamp),
            epoch_micros(timestamp),
        )

    assert evaluate(
        spark,
        extract_time_fields,
        ["2026-03-08 02:15:30.25", "1969-12-31 23:59:59.999999"],
    ) == {
        "2026-03-08 02:15:30.25": (
            2026,
            3,
            2,
            15,
            30,
            250000,
            "Sunday",
            datetime(2026, 3, 8, 2),
            1772936130250000,
        ),
        "1969-12-31 23:59:59.999999": (
            1969,
            12,
            23,
            59,
            59,
            999999,
            "Wednesday",
            datetime(1969, 12, 31, 23),
            -1,
        ),
    }


def test_z_order_keeps_quadrants_contiguous(spark):
    grid_df = spark.range(16).selectExpr("id DIV 4 AS a", "id % 4 AS b")
    ordered_cells = grid_df.orderBy(z_order({"a": 4, "b": 4})).collect()
    assert [(a // 2, b // 2) for a, b in ordered_cells] == sorted(
        (a // 2, b // 2) for a, b in ordered_cells
    )
