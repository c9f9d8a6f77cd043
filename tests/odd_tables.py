"""Generate a full set of input tables dominated by edge cases: ties, boundary values and special characters.

All data is synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.comparing import INPUT_TABLES
from tests.rows import (
    OVERLONG_REGION,
    PLACES,
    march_timestamp,
    make_event,
    make_feed_row,
    make_landed_file,
    write_parquet_file,
)
from tremorlake import schemas
from tremorlake.schemas import FEED_HEADER

_NAMES = [
    "",
    " ",
    "NA",
    "unknown",
    "all",
    "Central",
    "central",
    "Central ",
    "Zürich",
    "～",
    "\U0001f30b",
]
_PLACE_TEXTS = [
    '5 km n of "Old" Town, Area',
    " 12345 KM nnw Of A, B, C ",
    "123456 km N of Far",
    "7 km NESW of X,",
    "line\nbreak, Area\n",
    "carriage\r\nreturn",
    "back\\slash\\",
    '\\"',
    ",",
    "#comment",
    "NA",
    "null",
    " ",
    "\ttab",
    "\U0001f30b" * 100,
]
_COORDINATES = [
    (36.0, -119.0),
    (36.0, -119.0),
    (-17.0, 179.98),
    (-17.0, -179.98),
    (89.95, 30.0),
    (0.0, 11.0),
]
_INVALID_FIELDS = [
    {"mag": None},
    {"place": ""},
    {"place": "é" * 101},
    {"depth": " 1"},
    {"gap": "1e999"},
    {"rms": "1d"},
    {"nst": "12\n"},
    {"time": "2026-02-30T00:00:00Z"},
    {"updated": "2026-03-01 00:00:00"},
    {"id": ""},
]


def write_empty_tables(folder: Path) -> None:
    for table in INPUT_TABLES:
        write_parquet_file(folder / f"{table.name}.parquet", table, [])


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write each table as a directory of three Parquet files, with rows in random order."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng)
    tables = {
        schemas.RAW: raw_rows,
        schemas.GAZETTEER: _gazetteer(rng),
        schemas.FEED: _generate_feed_rows(rng, raw_rows),
        schemas.LANDED_FILES: _generate_landed_files(rng),
        **_generate_star_rows(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_parquet_file(
                folder / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                rows[part::3],
            )


def _random_position(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(_COORDINATES)
    jitter = rng.choice([0, 0.02, 0.15, 0.6])
    return {
        "latitude": min(90.0, round(latitude + rng.uniform(-jitter, jitter), 3)),
        "longitude": max(
            -180.0, min(180.0, round(longitude + rng.uniform(-jitter, jitter), 3))
        ),
    }


def _gazetteer(rng: random.Random) -> list[dict]:
    places = [
        dict(
            zip(("lat", "lon"), _random_position(rng).values()),
            admin1=rng.choice([*_NAMES, None]),
            cc=rng.choice(_NAMES),
        )
        for _ in range(60)
    ]
    return [*PLACES, *({"place_id": -i, **place} for i, place in enumerate(places))]


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    def random_event_time() -> datetime:
        hours = rng.choice([0, 1, 2, 2, 2.5, 4, 24, 26, 168, 170, rng.uniform(0, 30)])
        return march_timestamp(8, hours) + timedelta(
            seconds=rng.choice([0, 0, 16, -16]), microseconds=rng.choice([0, 0, 0, 1])
        )

    events = [
        make_event(
            f"{rng.choice(_NAMES)}{i}",
            random_event_time(),
            **_random_position(rng),
            mag=rng.choice(
                [-9.99, 1.0, 2.5, 4.0, 5.0, 6.0, 6.0, round(rng.uniform(0, 7), 1)]
            ),
            net=rng.choice(["NA", "NA", "na", "us"]),
            status=rng.choice(["reviewed", "REVIEWED", "reviewed ", "automatic"]),
            place=rng.choice([*_PLACE_TEXTS, ""]),
            type=rng.choice(["earthquake", "Earthquake", "quarry blast"]),
            gap=rng.choice([None, 0.0, -0.0, 360.0, 361.0]),
            horizontal_error=rng.choice([None, 0.0, 1.5, rng.random()]),
            updated=march_timestamp(9, rng.choice([0, 5, rng.random()])),
        )
        for i in range(400)
    ]
    return [
        *events,
        make_event("twin", march_timestamp(1)),
        make_event("twin ", march_timestamp(1)),
        make_event(
            "far",
            march_timestamp(2),
            latitude=1e200,
            longitude=-400.0,
            depth=-1e300,
            mag=1e300,
        ),
        make_event("off", march_timestamp(2), latitude=120.0, longitude=200.0),
        make_event("alone", march_timestamp(3)),
        make_event("long name", march_timestamp(4), **OVERLONG_REGION),
        make_event("fact 1", march_timestamp(5)),
        make_event("fact 2", datetime(2025, 9, 30, 5)),
        make_event("late", datetime(2025, 9, 30, 5), **OVERLONG_REGION),
        make_event("old", datetime(1960, 5, 22, 19, 11, 14, 500)),
    ]


def _generate_feed_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = []
    for day in [1, 2, 4, 5, 8, 9, 10, *range(16, 30)]:
        existing_ids = [
            row["id"]
            for row in raw_rows
            if row["time"].date() == march_timestamp(day).date()
        ]
        for fetch in rng.sample(range(6), rng.randint(1, 3)):
            ids = [f"{day}-{i}" for i in range(rng.randint(2, 6))] + existing_ids[:2]
            if day >= 16:
                ids += [
                    f"shared {day + offset}" for offset in (0, 1) if rng.random() < 0.6
                ]
                ids += rng.choice([[], [], [], [], [], [ids[0]], ["twin"]])
            for event_id in ids:
                rows.append(
                    make_feed_row(
                        event_id,
                        day,
                        fetch,
                        **_random_position(rng),
                        time=rng.choice(
                            [
                                march_timestamp(day, 0),
                                march_timestamp(day, 2.5),
                                f"{march_timestamp(day, -1).isoformat()}.5-02:00",
                            ]
                        ),
                        updated=march_timestamp(rng.choice([1, 9, 30]), 0),
                        mag=rng.choice(["1.", ".5", "+2e0", "-0"]),
                        nst=rng.choice([None, "", "7"]),
                        place=rng.choice(_PLACE_TEXTS),
                    )
                )
            rows.append(
                make_feed_row(
                    f"{day + 1}-0",
                    day,
                    fetch,
                    time=march_timestamp(day + 1, 0),
                    **rng.choice([{}, {"mag": "x"}]),
                )
            )
    rows += [
        make_feed_row(f"bad {i}", 11 + i % 3, i // 3, **fields)
        for i, fields in enumerate(_INVALID_FIELDS)
    ]
    rows += [
        make_feed_row("hot", 30, 1, updated=march_timestamp(30, i % 25), mag=i % 4)
        for i in range(90)
    ]
    return [
        *rows,
        make_feed_row(
            "alone", 3, 9, time=march_timestamp(6), updated=march_timestamp(20)
        ),
        make_feed_row("gone", 3, 1),
        make_feed_row(None, 14),
    ]


def _generate_landed_files(rng: random.Random) -> list[dict]:
    def random_header() -> list[str]:
        extra_columns = rng.choice(
            [[], ["alert"], ['a,"b"', "Mag"], [f"extra {i}" for i in range(20)]]
        )
        return rng.choice([[], [""]]) + rng.choice(
            [list, lambda names: rng.sample(names, len(names))]
        )([*FEED_HEADER, *extra_columns])

    def random_records(day: int, name: str) -> list[dict]:
        ids = [f"{name} {day}-{i}" for i in range(rng.randint(0, 4))]
        return [
            make_feed_row(
                event_id, day, **_random_position(rng), place=rng.choice(_PLACE_TEXTS)
            )
            for event_id in ids
        ]

    return [
        *(
            make_landed_file(name, day, random_records(day, name), random_header())
            for day in (8, *range(16, 26))
            for name in "ab"
        ),
        make_landed_file(
            "no scale", 16, [], [name for name in FEED_HEADER if name != "magType"]
        ),
        make_landed_file("twice", 17, [make_feed_row("twice", 17)] * 2),
        make_landed_file("known", 18, [make_feed_row("twin", 18)]),
        make_landed_file(
            "chain",
            19,
            [
                make_feed_row("first", 19),
                make_feed_row("stray", 19, time=march_timestamp(20, 0), mag=""),
            ],
        ),
        make_landed_file(
            "chain", 20, [make_feed_row("first", 20), make_feed_row("second", 20)]
        ),
        make_landed_file("chain", 21, [make_feed_row("second", 21)]),
        make_landed_file(
            "long name", 22, [make_feed_row("south", 22, **OVERLONG_REGION)]
        ),
        make_landed_file("bad", 23, [make_feed_row("bad", 23, depth="NaN")]),
        make_landed_file(
            "huge",
            26,
            [
                make_feed_row("a", 26, nst="9" * 400, gap="9" * 400),
                make_feed_row("b", 26, nst="1", gap="1.5"),
            ],
        ),
        make_landed_file("empty", 27, []),
    ]


def _generate_star_rows(rng: random.Random) -> dict:
    def make_time_row(key: int) -> dict:
        days = rng.choice([0, 1, 2, 30, 31, 60, 60, 60, 61, 130, rng.randrange(60)])
        time = datetime(2025, 8, 1) + timedelta(
            days=days, seconds=rng.choice([0, 0, rng.uniform(0, 86399)])
        )
        parts = {
            name: getattr(time, name)
            for name in ("year", "month", "hour", "minute", "second", "microsecond")
        }
        return {"id": key, "time": time, **parts, "day_of_week": f"{time:%A}"}

    def make_location_row(key: int) -> dict:
        random_region = {
            "region": rng.choice(_NAMES),
            "country": rng.choice(_NAMES[:4]),
        }
        skewed_region = {"region": "Central", "country": "NA"}
        position = rng.choice(
            [_random_position(rng)] * 9 + [{"latitude": 95.0, "longitude": 1e30}]
        )
        return {
            "id": key + 2**40,
            **position,
            "place": rng.choice(_PLACE_TEXTS),
            **rng.choice([random_region, skewed_region]),
        }

    def make_magnitude_row(key: int) -> dict:
        return {
            "id": -key,
            "mag": rng.choice(
                [-9.99, -0.25, -0.0, 0.0, 1.05, 1.15, 2.5, 2.5, 2.5, 10.0]
            ),
            "mag_type": rng.choice(["ml", "ml", "ml", "Ml", "MÄ"]),
            "mag_error": rng.choice([None, None, None, 0.1]),
            "mag_source": rng.choice([None, None, None, "NA"]),
        }

    def make_fact_row(key: int) -> dict:
        time_id, location_id, magnitude_id = (
            rng.choice([key] * 8 + [7, key + 1000]) for _ in range(3)
        )
        foreign_keys = {
            "time_id": time_id,
            "location_id": location_id + 2**40,
            "magnitude_id": -magnitude_id,
        }
        depth = rng.choice(
            [-999.0, 70.0, 300.0, rng.uniform(0, 100), rng.uniform(0, 100)]
        )
        return {
            "id": f"fact {key}",
            "depth": depth,
            "status": "reviewed",
            **foreign_keys,
        }

    builders = {
        schemas.DIM_TIME: make_time_row,
        schemas.DIM_LOCATION: make_location_row,
        schemas.DIM_MAGNITUDE: make_magnitude_row,
        schemas.FACT: make_fact_row,
    }
    return {
        table: [build(key) for key in range(1, 401)]
        for table, build in builders.items()
    }
