"""Idempotent streaming sinks for Parquet tables, so a replayed micro-batch takes effect only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tremorlake.sources.files import exists
from tremorlake.sources.scratch import stage, staging_scope
from tremorlake.sources.tables import Partition, PartitionedTable

BatchHandler = Callable[[DataFrame, int], None]

# Static overwrite keeps one batch in the journal at a time, and the _SUCCESS file marks it as complete.
_JOURNAL_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def run_available_now(
    stream: DataFrame, location: str, batch_handler: BatchHandler, mode: str = "append"
) -> None:
    """Run ``batch_handler`` on all data that has arrived since the last checkpoint at ``location``, then stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(stream.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{location}/checkpoint"
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_new_rows(table: PartitionedTable, df: DataFrame, key: str) -> set[Partition]:
    """Append rows whose ``key`` is not already in their partition, and return all partitions present in ``df``."""
    if not table.partitions():
        table.append(df)
        return table.partitions()
    df = stage(df)
    affected_partitions = table.partitions_of(df)
    table.append(
        df.join(
            table.read(affected_partitions), [table.partition.name, key], "left_anti"
        )
    )
    return affected_partitions


def make_merge_sink(
    table: PartitionedTable,
    merge_batch: Callable[[DataFrame], DataFrame],
    then: Callable[[DataFrame], None] | None = None,
) -> BatchHandler:
    """Create a sink that uses ``merge_batch`` to compute the full new contents of the affected partitions.

    Merged rows are written to a write-ahead journal before the table. A replayed batch is read from the journal,
    so it is not merged twice, even if the previous run stopped between two partition writes.
    The ``then`` callback receives the merged rows after the table write and is called again on replay.
    """
    spark = table.spark
    journal_path = f"{table.path}.journal"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry_path = f"{journal_path}/batch_id={batch_id}"
        if exists(spark, entry_path) and exists(spark, f"{journal_path}/_SUCCESS"):
            # Force evaluation with a no-op write: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            # Stage the batch when merging into existing rows, because the merge reads it more than once.
            merged = merge_batch(
                stage(batch_df) if table.partitions() else batch_df
            ).to(table.schema)
            writer = merged.selectExpr(
                "*", f"{batch_id} AS batch_id"
            ).write.partitionBy("batch_id")
            writer.mode("overwrite").options(**_JOURNAL_OPTIONS).parquet(journal_path)
        if exists(spark, entry_path):
            merged = spark.read.schema(table.schema).parquet(entry_path)
            table.write(merged)
            if then:
                then(merged)

    return process_batch


def make_upsert_sink(table: PartitionedTable, keys: Sequence[str]) -> BatchHandler:
    """Create a sink that upserts rows by ``keys``. Each key must always map to the same partition."""

    def upsert_batch(batch_df: DataFrame) -> DataFrame:
        return (
            read_affected_partitions(table, batch_df)
            .join(batch_df, list(keys), "left_anti")
            .unionByName(batch_df)
        )

    return make_merge_sink(table, upsert_batch)


def read_affected_partitions(table: PartitionedTable, df: DataFrame) -> DataFrame:
    """Read the table's existing rows for the partitions present in ``df``."""
    return table.read(table.partitions_of(df) if table.partitions() else ())
