"""Run each corpus operator with default settings on a folder of ``documents``, ``benchmark`` and ``labels`` tables."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from tremorlake.llm.bpe.tokenizer import Tokenizer
from tremorlake.llm.corpus import read_table, text_or_empty
from tremorlake.llm.decontamination import flag_contaminated
from tremorlake.llm.dedup.documents import JaccardJoin
from tremorlake.llm.dedup.lines import LineDedup
from tremorlake.llm.language import LanguageModel
from tremorlake.llm.licenses.scan import scan_licenses
from tremorlake.llm.pii.pseudonyms import pseudonymize
from tremorlake.llm.quality.blocklist import learn_blocklist
from tremorlake.llm.quality.classifier import QualityClassifier
from tremorlake.llm.sharding import assign_shard, with_slots, write_shards
from tremorlake.sources.scratch import create_scratch_folder

PSEUDONYM_KEY_SETTING = "spark.tremorlake.pseudonymSecret"
_NUM_SHARDS = 16

BASE_LICENSE_NAMES_SQL = r"""
WITH worded AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(range(len(words) + 1)) AS place,
        unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3, unnest(words[4:]) AS w4
    FROM worded
), labelled AS (
    SELECT *, CASE
        WHEN w1 = 'gnu' AND w2 = 'general' AND w3 = 'public' AND w4 = 'license' THEN 'gpl'
        WHEN w1 = 'apache' AND w2 = 'license' THEN 'apache'
        WHEN w1 = 'cc' AND w2 = 'by' THEN 'cc-by'
        WHEN w1 = 'mit' AND w2 = 'license' THEN 'mit'
    END AS label
    FROM placed
)
SELECT doc_id, n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM labelled GROUP BY row_id, doc_id, n_words
"""
"""DuckDB SQL equivalent of the base licence name columns of :func:`license_scan`."""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each text through the tokenizer, returning its token count and SHA-256 of the ids and decoded text."""
    tokenizer = load_word_tokenizer(spark)

    @arrow_udf("string")
    def little_endian_sha256(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in sequences
            ]
        )

    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        little_endian_sha256("ids").alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with pseudonyms. This is insecure unless a secret key is set in the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, "a public key for trying things out")
    return pseudonymize(read_table(spark, data_dir, "documents"), key)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep flag, quality score and abusive word count."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", predict_quality(docs, data_dir).alias("verdict")
    ).select("doc_id", "verdict.*")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of common licence names, all licence labels and the highest rule confidence per document."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base_matches").cast("long").alias("n_base"),
        array_min("base_matches.first_word").alias("first_word"),
        array_max("base_matches.first_word").alias("last_word"),
        format_labels(col("base_matches.label")).alias("base_labels"),
        format_labels(concat("base_matches.label", "detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
        format_labels(col("detections.label")).alias("resolved_labels"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards and return a manifest that also gives each document's assignment with 17 shards."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"), path, _NUM_SHARDS
    )
    text = text_or_empty("document.text")
    size = (octet_length(text).cast("long") + 1).alias("size")
    manifest = sharded_df.select(
        "document.doc_id",
        size,
        crc32(text).alias("text_crc32"),
        "shard",
        "bucket",
        "place",
    )
    strategy = lit("key").alias("law")
    rebalanced_shard = assign_shard("doc_id", _NUM_SHARDS + 1).alias("grown_shard")
    return with_slots(manifest).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", rebalanced_shard
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = LanguageModel.learn(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard similarity >= 0.8)."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line, using a lower threshold for short lines."""
    return LineDedup().report(read_table(spark, data_dir, "documents"))


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def predict_quality(docs: DataFrame, data_dir: str) -> Column:
    """Predict the quality of ``text`` using a classifier trained on ``docs`` and a blocklist learned from ``labels``."""
    blocklist = learn_blocklist(docs, read_table(docs.sparkSession, data_dir, "labels"))
    return QualityClassifier.train(docs).judge("text", blocked=blocklist)
