"""Reader for a directory of warehouse inputs, each stored as a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans.star import Star
from tremorlake.schemas import FEED, GAZETTEER, LANDED_FILES, RAW, Table
from tremorlake.sources.files import resolve_hadoop_path


class Dataset:
    """Reads ``<folder>/<table>.parquet``, either a single file or a directory, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self._path(table))
        if file_system.getFileStatus(hadoop_path).isDirectory():
            return reader.parquet(self._path(table))
        # The file source cannot watch a single file, so watch its parent directory and filter by name.
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(
            self.folder
        )

    @property
    def feed(self) -> DataFrame:
        return self.read(FEED)

    @property
    def landed_files(self) -> DataFrame:
        return self.read(LANDED_FILES)

    @property
    def raw(self) -> DataFrame:
        return self.read(RAW)

    @property
    def gazetteer(self) -> DataFrame:
        return self.read(GAZETTEER)

    @property
    def star(self) -> Star:
        return Star.of(self.read)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"
