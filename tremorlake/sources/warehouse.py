"""The warehouse: a landing zone and three layers of day-partitioned tables under one location."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake import schemas
from tremorlake.concurrency import run_concurrently
from tremorlake.functions.times import day_of, is_in_days
from tremorlake.plans.star import Star, add_dimension_dates, add_fact_dates
from tremorlake.schemas import (
    DATE_COLUMN,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    MART_TABLES,
    RAW,
    STAR_TABLES,
    Table,
)
from tremorlake.sources.files import exists, qualify_path
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.scratch import stage, staging_scope
from tremorlake.sources.tables import PartitionedTable

UNDATED_PARTITION = None
"""Null partition for imported rows that map to multiple event dates or to none."""

_REJECTION_TABLES = (schemas.RAW_REJECTIONS, schemas.STAR_REJECTIONS)
_SQL_TABLES = (
    RAW,
    *STAR_TABLES,
    *MART_TABLES,
    *_REJECTION_TABLES,
    schemas.QUARANTINE,
    *schemas.STAR_QUARANTINE.values(),
)


class Warehouse:
    """Manages tables stored at ``<location>/<layer>/<table>``. The file system must support directory renames.

    Parquet has no multi-table transactions, so a day is committed to a layer once the layer's last table has its
    partition. Rows left in the other tables by an interrupted run are ignored, and the next run overwrites them.
    ``on_written`` is called with the name of each table in a layer as soon as it has been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_written: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.landing = LandingZone(spark, f"{self.location}/landing")
        self._on_written = on_written
        self._imported_days = f"{self.location}/audit/imported_days"

    def table(self, table: Table) -> PartitionedTable:
        path = f"{self.location}/{table.layer}/{table.name}"
        return PartitionedTable(
            self.spark, path, table.schema, summary=table.layer == "dm"
        )

    def days(self, table: Table, candidates: Iterable[date] | None = None) -> set[date]:
        """Return the days for which a table has rows."""
        return self.table(table).partitions(candidates) - {UNDATED_PARTITION}

    def has_day(self, table: Table, day: date) -> bool:
        return bool(self.days(table, [day]))

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table with its ``event_date`` column, optionally limited to ``days``."""
        return self.table(table).read(days)

    def finished(self, layer: Sequence[Table]) -> dict[Table, DataFrame]:
        """Read a layer's tables, excluding partially written days."""
        is_committed = col(DATE_COLUMN).isNull() | ~is_in_days(
            DATE_COLUMN, self.unfinished_days(layer)
        )
        return {
            table: df.filter(is_committed)
            for table, df in self._read_all(layer).items()
        }

    def star(self, days: Iterable[date] | None = None) -> Star:
        """Read all committed star schema data, or only the partitions needed to join the events of ``days``."""
        if days is None:
            return Star(self.finished(STAR_TABLES))
        loaded = self.days(DIM_TIME, days)
        return Star(
            self._read_all(
                STAR_TABLES,
                loaded | {UNDATED_PARTITION} if self.imported_days(loaded) else loaded,
            )
        )

    def imported_days(self, candidates: Collection[date]) -> set[date]:
        """Return the candidate days from an imported star schema, where dimension rows may be missing or shared."""
        if not candidates or not exists(self.spark, self._imported_days):
            return set()
        imported_days_df = self.spark.read.schema(f"{DATE_COLUMN} date").parquet(
            self._imported_days
        )
        return {day for (day,) in imported_days_df.collect()} & set(candidates)

    def unfinished_days(self, layer: Sequence[Table]) -> set[date]:
        """Return the days that an interrupted run wrote to some of a layer's tables, but not to the last."""
        *other_tables, last_table = layer
        return set().union(*(self.days(table) for table in other_tables)) - self.days(
            last_table
        )

    def commit(
        self,
        layer: Sequence[Table],
        table_dfs: Mapping[Table, DataFrame],
        clustered: bool = False,
    ) -> None:
        """Write new days to all tables in a layer, replacing partial writes from interrupted runs."""
        *other_tables, last_table = layer
        unfinished_days = self.unfinished_days(layer)

        def write_table(table: Table) -> None:
            self.table(table).replace(table_dfs[table], unfinished_days, clustered)
            if self._on_written:
                self._on_written(table.name)

        run_concurrently(self.spark, write_table, other_tables)
        write_table(last_table)

    def reopen(self, layer: Sequence[Table], days: Iterable[date]) -> None:
        """Mark loaded days as pending so that the layer's next load rebuilds them."""
        self.table(layer[-1]).withdraw(days)

    def withdraw(self, days: Collection[date]) -> None:
        """Reset days to unprocessed by archiving their layer and rejection partitions in reverse load order."""
        for table in reversed((*_REJECTION_TABLES, RAW, *STAR_TABLES, *MART_TABLES)):
            self.table(table).withdraw(days)

    def withdraw_unfinished(self, layer: Sequence[Table]) -> None:
        """Archive a layer's partially written days. Use this when no load will overwrite them."""
        unfinished_days = self.unfinished_days(layer)
        for table in layer:
            self.table(table).withdraw(unfinished_days)

    def import_tables(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Bootstrap a new warehouse from existing raw and star schema tables, preserving their rows and keys.

        Facts take their event date from the time dimension, and the other dimensions take theirs from the facts. Only
        rows that map to multiple dates or to none, based on the supplied tables, go to the undated partition.
        """
        nonempty_tables = [
            table.name for table in table_dfs if self.table(table).partitions()
        ]
        if nonempty_tables:
            raise ValueError(
                f"Cannot import into tables that already have rows: {', '.join(nonempty_tables)}"
            )

        with staging_scope(self.spark):
            dated_dfs = _with_event_dates(
                {table: df.drop(DATE_COLUMN) for table, df in table_dfs.items()}
            )
            if DIM_TIME in dated_dfs:
                dated_dfs[DIM_TIME].select(DATE_COLUMN).distinct().write.mode(
                    "append"
                ).parquet(self._imported_days)

            def import_table(table: Table) -> None:
                undated_df = table_dfs[table].withColumn(
                    DATE_COLUMN, lit(UNDATED_PARTITION).cast("date")
                )
                self.table(table).write(
                    dated_dfs.get(table, undated_df), clustered=table not in dated_dfs
                )

            run_concurrently(self.spark, import_table, table_dfs)

    def open_to_sql(self, prefix: str = "") -> None:
        """Register the tables in the session catalog as ``pdl.raw_earthquakes``, ``dm.all_count`` and so on.

        The tables are external, so re-registering them picks up new partitions without modifying any files.
        ``prefix`` is prepended to the layer names to avoid collisions between warehouses.
        """
        for layer in {table.layer for table in _SQL_TABLES}:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                {"name": prefix + layer, "path": f"{self.location}/{layer}"},
            )
        for table in _SQL_TABLES:
            self.table(table).declare(f"{prefix}{table.layer}.{table.name}")

    def _read_all(
        self, tables: Sequence[Table], days: set[date] | None = None
    ) -> dict[Table, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda table: self.read(table, days), tables
                ),
            )
        )


def _with_event_dates(table_dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Add ``event_date`` to the tables for which it can be derived, and return only those tables."""
    dated_dfs = {
        table: df.withColumn(DATE_COLUMN, day_of("time"))
        for table, df in table_dfs.items()
        if "time" in df.columns
    }
    if DIM_TIME in table_dfs and FACT in table_dfs:
        dated_dfs[FACT] = stage(add_fact_dates(table_dfs[FACT], table_dfs[DIM_TIME]))
        other_dims = {
            key: table
            for key, table in DIMENSIONS.items()
            if table in table_dfs and table != DIM_TIME
        }
        dated_dfs |= {
            table: add_dimension_dates(table_dfs[table], dated_dfs[FACT], key)
            for key, table in other_dims.items()
        }
    return dated_dfs
