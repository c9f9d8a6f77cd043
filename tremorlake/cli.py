"""The command line: what a scheduler calls. It exits with status 1 if a day was rejected."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import day_range
from tremorlake.jobs import corrections, schedule
from tremorlake.jobs.ingest import import_landing_zone, land, load_landed_days
from tremorlake.jobs.marts import load_marts
from tremorlake.jobs.publish import publish_marts, sync_marts
from tremorlake.jobs.repair import import_repaired
from tremorlake.jobs.report import LoadReport
from tremorlake.jobs.star import load_star
from tremorlake.queries import (
    checks,
    ingest,
    loads,
    places,
    reports,
    seismology,
    streams,
    tables,
)
from tremorlake.schemas import GAZETTEER, MART_TABLES
from tremorlake.session import build_session
from tremorlake.sources.database import Database
from tremorlake.sources.dataset import Dataset
from tremorlake.sources.feed_service import scan_feed
from tremorlake.sources.scratch import staged
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.landing import process_landing_stream

_OPTIONS = {
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "feed": {
        "required": True,
        "help": "address of the feed, with {format}, {starttime} and {endtime} in it",
    },
    "gazetteer": {"required": True, "help": "Parquet table of populated places"},
    "start": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day, as yyyy-mm-dd",
    },
    "end": {
        "type": date.fromisoformat,
        "help": "day after the last; without it, only the first day is run",
    },
    "open-from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day that is still being delivered",
    },
    "url": {"required": True, "help": "JDBC address of the database"},
    "schema": {
        "help": "schema of the marts in the database, such as dm; without it, the user's own"
    },
    "landing": {
        "required": True,
        "help": "location of an existing landing zone, with earthquakes/<day>.csv in it",
    },
    "properties": {
        "type": Path,
        "help": "file with one name=value per line, such as user and password",
    },
    "statement": {
        "required": True,
        "help": "Spark SQL over pdl.*, cl.*, dm.* and audit.*",
    },
    "tables": {"required": True, "help": "folder of input tables"},
    "output": {
        "help": "new Parquet table for the result; without it, the first rows are shown"
    },
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of :mod:`tremorlake.queries`, by name."""
    return {
        name: function
        for module in (
            ingest,
            loads,
            tables,
            checks,
            places,
            reports,
            seismology,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    done = arguments.action(_Commands(spark or build_session(), arguments))
    return int(any(report.rejected for report in done))


class _Commands:
    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self._spark, self._given = spark, arguments

    def run(self) -> list[LoadReport]:
        """Carry a day, or a range of days, from the feed to the marts."""
        return schedule.backfill(
            self._warehouse(), self._given.feed, self._gazetteer(), *self._range()
        )

    def land(self) -> list[LoadReport]:
        """Fetch days from the feed into the landing zone."""
        return [
            schedule.land_range(self._warehouse(), self._given.feed, *self._range())
        ]

    def raw(self) -> list[LoadReport]:
        """Load landed days into the raw layer."""
        return [load_landed_days(self._warehouse(), day_range(*self._range()))]

    def star(self) -> list[LoadReport]:
        """Load raw days into the star."""
        return [
            load_star(self._warehouse(), self._gazetteer(), day_range(*self._range()))
        ]

    def marts(self) -> list[LoadReport]:
        """Count days of the star into the marts."""
        return [load_marts(self._warehouse(), day_range(*self._range()))]

    def restate(self) -> list[LoadReport]:
        """Fetch loaded days again and replace them in the landing zone and in every layer."""
        warehouse = self._warehouse()
        with staged(scan_feed(self._spark, self._given.feed, *self._range())) as feed:
            return [
                land(warehouse, feed),
                *corrections.restate_days(warehouse, feed, self._gazetteer()),
            ]

    def follow(self) -> list[LoadReport]:
        """Carry whatever was put into the landing zone since the last call through to the marts."""
        warehouse = self._warehouse()
        landing = warehouse.landing
        return process_landing_stream(
            warehouse,
            landing.stream(),
            landing.files,
            self._gazetteer(),
            self._given.open_from,
        )

    def publish(self) -> list[LoadReport]:
        """Copy the marts' new days to the database that dashboards query."""
        return [
            publish_marts(self._database(), self._warehouse().finished(MART_TABLES))
        ]

    def sync(self) -> list[LoadReport]:
        """Make the marts in the database equal to the warehouse's, rewriting only the days that differ."""
        return [sync_marts(self._database(), self._warehouse().finished(MART_TABLES))]

    def import_landing(self) -> list[LoadReport]:
        """Load all days of a landing zone that another tool filled into the raw layer."""
        return [
            import_landing_zone(self._spark, self._given.landing, self._given.warehouse)
        ]

    def import_star(self) -> list[LoadReport]:
        """Take over an existing star, copying shared rows and setting broken ones aside."""
        return [
            import_repaired(
                self._warehouse(), Dataset(self._spark, self._given.tables).star
            )
        ]

    def sql(self) -> list[LoadReport]:
        """Run SQL over the warehouse."""
        self._warehouse().open_to_sql()
        return self._deliver(self._spark.sql(self._given.statement))

    def query(self) -> list[LoadReport]:
        """Run a ready-made query over a folder of input tables."""
        return self._deliver(
            get_builtin_queries()[self._given.name](self._spark, self._given.tables)
        )

    def _deliver(self, result: DataFrame) -> list[LoadReport]:
        if self._given.output:
            result.write.parquet(self._given.output)
        else:
            result.show(truncate=False)
        return []

    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._given.warehouse)

    def _database(self) -> Database:
        lines = (
            self._given.properties.read_text().splitlines()
            if self._given.properties
            else []
        )
        properties = dict(line.split("=", 1) for line in lines if line)
        return Database(
            self._spark, self._given.url, properties, schema=self._given.schema
        )

    def _gazetteer(self) -> DataFrame:
        return (
            self._spark.read.parquet(self._given.gazetteer)
            .select(*GAZETTEER.columns)
            .to(GAZETTEER.schema)
        )

    def _range(self) -> tuple[date, date]:
        return self._given.start, self._given.end or self._given.start + timedelta(
            days=1
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tremorlake", description="Load and query a warehouse of seismic events."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, options: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options.split():
            command.add_argument(f"--{option}", **_OPTIONS[option])
        command.set_defaults(action=action)
        return command

    add(_Commands.run, "warehouse feed gazetteer start end")
    add(_Commands.land, "warehouse feed start end")
    add(_Commands.raw, "warehouse start end")
    add(_Commands.star, "warehouse gazetteer start end")
    add(_Commands.marts, "warehouse start end")
    add(_Commands.restate, "warehouse feed gazetteer start end")
    add(_Commands.follow, "warehouse gazetteer open-from")
    add(_Commands.publish, "warehouse url properties schema")
    add(_Commands.sync, "warehouse url properties schema")
    add(_Commands.import_landing, "warehouse landing")
    add(_Commands.import_star, "warehouse tables")
    add(_Commands.sql, "warehouse statement output")
    query = add(_Commands.query, "tables output")
    query.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="%(choices)s"
    )
    return parser
