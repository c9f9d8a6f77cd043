from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    march_timestamp,
    list_data_files,
    make_feed_row,
    create_df,
    make_landed_file,
    local_path,
    march_date,
    write_feed_responses,
)
from tremorlake.jobs.ingest import import_landing_zone, land
from tremorlake.limits import GROUP_ROWS
from tremorlake.plans.landed_csv import parse_records
from tremorlake.schemas import FEED, FEED_COLUMNS, FEED_HEADER, LANDED_FILES, RAW
from tremorlake.sources import feed_service
from tremorlake.sources.feed_service import scan_feed

# Synthetic test data: tokens that CSV readers and writers often mishandle.
_SPECIAL_CSV_TOKENS = [
    *',"\\\n\r\t #\0﻿￿ \U0001f30b',
    '""',
    "\r\n",
    "NA",
    "null",
    "\\N",
    "x",
]


def generate_edge_case_rows(days: range) -> list[dict]:
    rng = random.Random(11)
    return [
        make_feed_row(None, day)
        | {
            name: "".join(
                rng.choices(_SPECIAL_CSV_TOKENS, k=rng.randint(0, max_tokens))
            )
            for name in FEED_COLUMNS
        }
        for day in days
        for max_tokens in [0, 4, *[1, 2] * 15]
    ]


def to_landed_rows(rows: list[dict]) -> list[tuple]:
    return [
        (row["request_day"], *(row.get(name) or None for name in FEED_COLUMNS))
        for row in rows
    ]


def get_landed_ids(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        parse_records(warehouse.landing.files()).select("request_day", "id")
    )


def test_landing_preserves_special_characters_and_request_day(spark, warehouse):
    rows = generate_edge_case_rows(range(1, 15))
    land(warehouse, create_df(spark, FEED, rows))
    assert_same_rows(
        parse_records(warehouse.landing.files()).select("request_day", *FEED_COLUMNS),
        to_landed_rows(rows),
    )


@pytest.mark.parametrize("extra_columns", [0, 9, 10, 30])
def test_parses_special_characters_with_any_column_count(spark, extra_columns):
    rows = generate_edge_case_rows(range(1, 2)) * 3
    header = [
        "",
        *(f"extra\n{i}" for i in range(extra_columns)),
        *reversed(FEED_HEADER),
    ]
    parsed_df = parse_records(
        create_df(spark, LANDED_FILES, [make_landed_file("a", 1, rows, header)])
    )
    expected = [
        (record_no, *row) for record_no, row in enumerate(to_landed_rows(rows), 1)
    ]
    assert_same_rows(
        parsed_df.select("record_no", "request_day", *FEED_COLUMNS), expected
    )


def test_long_field_is_not_truncated(spark):
    place = 'a"\n,' * 100_000
    assert (
        parse_records(
            create_df(
                spark,
                LANDED_FILES,
                [make_landed_file("a", 1, [make_feed_row("a", 1, place=place)])],
            )
        )
        .first()
        .place
        == place
    )


def test_imports_single_file_per_day_layout_across_csv_dialects(
    spark, warehouse, tmp_path
):
    def make_csv_body(day: int, header=("", *FEED_HEADER), **overrides) -> str:
        return make_landed_file(
            "",
            day,
            [make_feed_row(f"e{day}", day, place="one,|two", **overrides)],
            header,
        )["body"]

    bodies = [
        make_csv_body(1),
        make_csv_body(2).replace("\n", "\r\n") + "\r\n",
        make_csv_body(3) + "\n",
        "\N{BOM}" + make_csv_body(4, FEED_HEADER),
    ]
    (tmp_path / "earthquakes").mkdir()
    for day, text in enumerate([*bodies, make_csv_body(5, mag=None), ""], 1):
        (tmp_path / "earthquakes" / f"{march_date(day)}.csv").write_bytes(
            text.replace("|", "\r\n\n").encode()
        )
    report = import_landing_zone(spark, str(tmp_path), warehouse.location)
    expected = [(f"e{day}", "one,\r\n\ntwo", "NA") for day in range(1, 5)]
    assert_same_rows(warehouse.read(RAW).select("id", "place", "mag_source"), expected)
    assert (report.rejected, report.not_ready) == (
        {march_date(5): "invalid"},
        {march_date(6)},
    )
    assert import_landing_zone(
        spark, str(tmp_path), warehouse.location
    ).rows_written == {RAW.name: 0}


def test_relanding_day_supersedes_existing_single_file(spark, warehouse):
    local_path(f"{warehouse.landing.location}/earthquakes").mkdir(parents=True)
    daily_file = local_path(f"{warehouse.landing.location}/earthquakes/2026-03-01.csv")
    daily_file.write_text(make_landed_file("", 1, [make_feed_row("old", 1)])["body"])
    assert get_landed_ids(warehouse) == [(march_date(1), "old")]
    land(warehouse, create_df(spark, FEED, [make_feed_row("new", 1)]))
    assert get_landed_ids(warehouse) == [(march_date(1), "new")] and daily_file.exists()


def test_large_file_is_read_in_chunks_across_split_boundaries(warehouse, configure):
    configure(GROUP_ROWS.key, 20)
    configure("spark.sql.files.maxPartitionBytes", 700)
    rows = [
        *generate_edge_case_rows(range(1, 2)) * 4,
        make_feed_row("long", 1, place="line\n" * 600),
        *generate_edge_case_rows(range(1, 2)),
    ]
    body = (
        "\N{BOM}" + make_landed_file("", 1, rows, [*FEED_HEADER, "extra\nline"])["body"]
    )
    local_path(f"{warehouse.landing.location}/earthquakes").mkdir(parents=True)
    local_path(f"{warehouse.landing.location}/earthquakes/2026-03-01.csv").write_bytes(
        body.encode()
    )
    chunks_df = warehouse.landing.files()
    assert max(len(row.body) for row in chunks_df.collect()) < len(body) / 3
    assert_same_rows(
        parse_records(chunks_df).select("request_day", *FEED_COLUMNS),
        to_landed_rows(rows),
    )


def test_writes_plain_csv_under_landing_key(spark, warehouse):
    report = land(
        warehouse,
        create_df(spark, FEED, [make_feed_row("a", 1, place=' "Zürich", CH')]),
    )
    assert report.keys == {march_date(1): "earthquakes/2026-03-01"}
    (file,) = list_data_files(f"{warehouse.landing.location}/earthquakes/2026-03-01")
    reader = csv.DictReader(io.StringIO(file.read_text(encoding="utf-8")))
    assert tuple(reader.fieldnames) == FEED_HEADER and [
        row["place"] for row in reader
    ] == [' "Zürich", CH']


def test_later_fetch_overwrites_only_its_day_partition(spark, warehouse):
    initial_rows = [
        make_feed_row("kept", 1),
        make_feed_row("old", 2),
        make_feed_row("old too", 2),
        make_feed_row("gone", 3),
    ]
    land(warehouse, create_df(spark, FEED, initial_rows))
    unchanged_files = list_data_files(
        f"{warehouse.landing.location}/earthquakes/2026-03-01"
    )
    land(
        warehouse,
        create_df(
            spark,
            FEED,
            [
                make_feed_row("new", 2, fetch=1),
                make_feed_row("stray", 3, fetch=1, time=march_timestamp(4, 0)),
            ],
        ),
    )
    assert get_landed_ids(warehouse) == [
        (march_date(1), "kept"),
        (march_date(2), "new"),
    ]
    assert unchanged_files <= list_data_files(warehouse.landing.location)
    (header_only_file,) = local_path(
        f"{warehouse.landing.location}/earthquakes/2026-03-03"
    ).glob("*.csv")
    assert header_only_file.read_text() == ",".join(FEED_HEADER) + "\n"


def test_adjacent_scans_match_single_scan_and_drop_out_of_range_rows(spark, tmp_path):
    midnight_row = make_feed_row("midnight", 2, time=march_timestamp(2, 0))
    expected_by_day = {
        1: generate_edge_case_rows(range(1, 2)),
        2: [midnight_row, midnight_row],
        3: [],
    }
    url_template = write_feed_responses(
        tmp_path, {**expected_by_day, 1: [*expected_by_day[1], midnight_row]}
    )

    def scan(start: int, end: int):
        return scan_feed(spark, url_template, march_date(start), march_date(end)).drop(
            "fetched_at"
        )

    assert_same_rows(
        scan(1, 4), to_landed_rows(expected_by_day[1] + expected_by_day[2])
    )
    assert_same_rows(
        scan(1, 2).union(scan(2, 2)).union(scan(2, 4)),
        to_landed_rows(expected_by_day[1] + expected_by_day[2]),
    )


def test_scan_raises_on_failed_request(spark, tmp_path):
    with pytest.raises(PythonException, match="2026-03-02_2026-03-03"):
        scan_feed(
            spark, write_feed_responses(tmp_path, {1: []}), march_date(1), march_date(3)
        ).collect()


def test_scan_raises_on_missing_feed_column(spark, tmp_path):
    (tmp_path / "answer.csv").write_text("time,id\n")
    with pytest.raises(PythonException, match="latitude"):
        scan_feed(
            spark, f"{tmp_path}/answer.csv", march_date(1), march_date(2)
        ).collect()


def test_http_requests_use_timeout(monkeypatch):
    requests = []

    def fake_urlopen(url: str, timeout: float) -> io.BytesIO:
        requests.append((url, timeout > 0))
        return io.BytesIO(
            make_landed_file("", 1, [make_feed_row("a", 1)])["body"].encode()
        )

    monkeypatch.setattr(feed_service, "urlopen", fake_urlopen)
    (batch,) = feed_service.read_response("https://feed.example/query?format=csv")
    assert batch["id"].to_pylist() == ["a"] and requests == [
        ("https://feed.example/query?format=csv", True)
    ]


def test_http_204_response_yields_no_rows(monkeypatch):
    class NoContent(io.BytesIO):
        status = 204

    monkeypatch.setattr(feed_service, "urlopen", lambda url, timeout: NoContent())
    assert list(feed_service.read_response("https://feed.example/query")) == []
