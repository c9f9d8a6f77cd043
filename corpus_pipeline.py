"""Convert raw documents to token ids: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other corpus tables.
All stages except the last preserve their input columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tremorlake.llm.corpus import read_table
from tremorlake.llm.decontamination import drop_contaminated
from tremorlake.llm.dedup.documents import JaccardJoin
from tremorlake.llm.dedup.lines import LineDedup
from tremorlake.llm.queries import predict_quality, load_word_tokenizer
from tremorlake.sources.scratch import release, stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects: low-quality or toxic text, and text that is null or has no words."""
    return docs.filter(predict_quality(docs, sf_dir)["keep"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents emptied as a result.

    Near-duplicate matching applies to lines of 16 or more characters and allows one edit per ten, up to three.
    ``n_chars`` is recomputed if the column exists. Null text stays null.
    """
    deduped_df = LineDedup().clean(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, with the lowest document id, from each cluster of exact and near duplicates."""
    return JaccardJoin().keep_one(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null or empty text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null or empty text produces no tokens."""
    encoded_df = docs.select(
        "doc_id", load_word_tokenizer(spark).encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage_fn) in enumerate(STAGES):
        input_df = docs
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        if stage_index:
            release(input_df)
    return docs
