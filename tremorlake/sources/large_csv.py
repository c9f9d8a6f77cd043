"""Parallel reader for large CSV files whose quoted fields may contain newlines.

Spark can split a text file at any line boundary. A line ends a record if the cumulative quote count at its end
is even, so one quote count per split is enough to locate the record boundaries in every split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    floor,
    lit,
    nvl,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.sources.scratch import restage, stage


def read_in_chunks(
    spark: SparkSession, paths: Sequence[str], records_per_chunk: int
) -> DataFrame:
    """Read files as chunks with ``path``, ``modificationTime`` and a ``body`` of the header plus complete records."""
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modificationTime",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value",
        "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 AS quotes",
    )
    # Stage the lines: they are used twice, and a second scan could produce different split boundaries.
    lines_df = stage(lines_df)
    sectioned_df = join_lookup(
        lines_df, _find_cross_split_records(lines_df), ["path", "split"], "left"
    ).withColumn(
        "section",
        when(col("place") > col("closed_at"), col("split")).otherwise(
            nvl("opened_in", "split")
        ),
    )
    running_window = (
        Window.partitionBy("path", "section")
        .orderBy("split", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_df = sectioned_df.withColumn(
        "begins_record", F.sum("quotes").over(running_window) % 2 == col("quotes")
    )
    numbered_df = flagged_df.withColumn(
        "record", count_if("begins_record").over(running_window)
    )
    chunk_id = when(
        (col("section") > 0) | (col("record") > 1),
        floor(col("record") / records_per_chunk),
    )
    sorted_lines = sort_array(collect_list(struct("split", "place", "value")))["value"]
    chunks = numbered_df.groupBy(
        "path", "section", "modificationTime", chunk_id.alias("piece")
    )
    chunks = restage(
        lines_df,
        chunks.agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("lines")),
    )

    header_lookup = Lookup(
        chunks.filter("piece IS NULL").select("path", col("lines").alias("header")),
        ["path"],
    )
    with_header_df = header_lookup.join(chunks).withColumn(
        "body", concat("header", expr("if(piece IS NULL, '', lines)"))
    )
    return with_header_df.select("path", "modificationTime", "body")


def _find_cross_split_records(lines_df: DataFrame) -> DataFrame:
    """For each split starting mid-record, find the record's first split (``opened_in``) and last line (``closed_at``)."""
    splits_df = lines_df.groupBy("path", "split").agg(
        F.sum("quotes").alias("quotes"),
        F.min(when(col("quotes") == 1, col("place"))).alias("closed_at"),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = splits_df.withColumn(
        "is_open", zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
    )
    can_start_record = ~col("is_open") | col("closed_at").isNotNull()
    with_start_df = flagged_df.withColumn(
        "opened_in", F.max(when(can_start_record, col("split"))).over(preceding_window)
    )
    return with_start_df.filter("is_open").select(
        "path", "split", "opened_in", "closed_at"
    )
