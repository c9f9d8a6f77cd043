"""Shared helpers for corpus operators: reading tables, hashing text, sampling and sizing Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def digest(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash, so that duplicates can be grouped without shuffling the text itself."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def with_digests(docs: DataFrame) -> DataFrame:
    """Add the text's ``digest``, nesting the input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), digest().alias("digest"))


def id_sort_fields(id_col: str = "doc_id") -> list[Column]:
    """Return struct fields that sort documents by id, nulls last."""
    return [col(id_col).isNull().alias("no_id"), col(id_col).alias("doc_id")]


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of up to ``max_rows`` distinct rows out of ``total_rows``."""
    row_hash = xxhash64(*df.columns)
    if total_rows > max_rows:
        # Pre-filter so that each task does not send ``max_rows`` hashes to the single task that computes the top-k.
        candidates = df.select(row_hash.alias("lot")).filter(
            col("lot") / 2.0**64 + 0.5 < 2 * max_rows / total_rows
        )
        max_hash = (
            candidates.distinct()
            .orderBy("lot")
            .limit(max_rows)
            .agg(F.max("lot"))
            .first()[0]
        )
        df = df.filter(row_hash <= lit(max_hash).cast("long"))
    return df.distinct()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless the session already sets a limit.

    Spark's default suits small rows. The arrays derived from a batch of texts use many times its size in memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "1m")
