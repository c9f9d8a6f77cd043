"""Parquet tables with partition-level reads and overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import DateType, StructField, StructType

from tremorlake.schemas import DATE_COLUMN
from tremorlake.sources.files import exists, list_nonempty_subfolders, move_into
from tremorlake.sources.frames import create_empty_df

_DAY_PARTITION_FIELD = StructField(DATE_COLUMN, DateType())
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CATALOG_COMMENT = "External table declared by tremorlake"

Partition = date | int | None


class PartitionedTable:
    """A Parquet table partitioned by event date, or by another date or integer column.

    A table that has never been written reads as empty. Set ``summary`` for tables with only a few rows per partition.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: StructField = _DAY_PARTITION_FIELD,
        summary: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        data_fields = [field for field in schema if field.name != partition.name]
        self.schema = StructType([*data_fields, partition]).toNullable()
        self._summary = summary

    def partitions(
        self, candidates: Iterable[Partition] | None = None
    ) -> set[Partition]:
        """Return the non-empty partitions, discovered by listing directories."""
        folder_names = (
            None
            if candidates is None
            else {self._folder_name(value) for value in candidates}
        )
        return set(
            map(
                self._value,
                list_nonempty_subfolders(
                    self.spark, self.path, ".parquet", folder_names
                ),
            )
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``, in which case the reader does not list the others' files."""
        partition_paths = sorted(map(self._folder, self.partitions(partitions)))
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        self._writer(self._cluster(df)).mode("append").parquet(self.path)

    def write(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Set ``clustered`` to skip the shuffle when each task already holds rows for only a few partitions.
        """
        writer = self._writer(df if clustered else self._cluster(df))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def replace(
        self, df: DataFrame, partitions: Iterable[Partition], clustered: bool = False
    ) -> None:
        """Like :meth:`write`, but also archive any of ``partitions`` that have no rows in ``df``."""
        stale_partitions = self.partitions(partitions)
        if stale_partitions:
            stale_partitions -= self.partitions_of(df)
        self.write(df, clustered)
        self.withdraw(stale_partitions)

    def withdraw(self, partitions: Iterable[Partition]) -> None:
        """Archive partitions, removing each from the table for all readers with a single rename.

        No files are deleted. The directories are moved to ``<path>.withdrawn`` for operators to inspect.
        """
        archive_path = f"{self.path}.withdrawn/{uuid.uuid4().hex}"
        for value in self.partitions(partitions):
            move_into(self.spark, self._folder(value), archive_path)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition.name).distinct().collect()}

    def declare(self, name: str) -> None:
        """Register this directory and its current partitions in the catalog as the external table ``name``."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(name)
            and catalog.getTable(name).description != _CATALOG_COMMENT
        ):
            raise ValueError(f"The catalog already has another table called {name}.")
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.partition.name}) LOCATION :path COMMENT :comment",
            {"name": name, "path": self.path, "comment": _CATALOG_COMMENT},
        )
        if exists(self.spark, self.path):
            catalog.recoverPartitions(name)

    def _cluster(self, df: DataFrame) -> DataFrame:
        if self._summary:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition.name
            )
        # Range partitioning balances rows across tasks: low-volume days share a task, and skewed days span many.
        return df.repartitionByRange(self.partition.name, xxhash64(*self.schema.names))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(self.schema).write.partitionBy(self.partition.name)

    def _folder(self, value: Partition) -> str:
        return f"{self.path}/{self._folder_name(value)}"

    def _folder_name(self, value: Partition) -> str:
        return f"{self.partition.name}={_NULL_PARTITION if value is None else value}"

    def _value(self, folder_name: str) -> Partition:
        raw_value = folder_name.removeprefix(f"{self.partition.name}=")
        if raw_value == _NULL_PARTITION:
            return None
        return (
            date.fromisoformat(raw_value)
            if isinstance(self.partition.dataType, DateType)
            else int(raw_value)
        )


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
