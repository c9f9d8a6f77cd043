from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import create_documents_df
from tremorlake.llm.corpus import read_table
from tremorlake.llm.queries import shuffled_shards
from tremorlake.llm.sharding import fisher_yates, with_slots, write_shards


def reference_fisher_yates(draws: list[int]) -> list[int]:
    items = list(range(len(draws)))
    for i, j in enumerate(draws):
        items[i], items[j] = items[j], items[i]
    return np.argsort(items).tolist()


def test_fisher_yates_matches_reference_implementation(spark):
    rng = random.Random(1)
    cases = [
        list(draws)
        for size in range(1, 6)
        for draws in product(*(range(step + 1) for step in range(size)))
    ]
    cases += [
        [rng.randint(0, step) for step in range(3000)],
        [0, *range(999)],
        [0] * 500,
    ]
    draws_df = create_documents_df(
        spark, [(draws,) for draws in cases], "draws array<int>"
    )
    expected = [(draws, reference_fisher_yates(draws)) for draws in cases]
    assert_same_rows(
        draws_df.withColumn("places", fisher_yates(col("draws"))), expected
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")

    def write_and_collect_order(df, name, seed):
        shards_df = write_shards(
            df, str(tmp_path / name), shards=3, seed=seed, bucket_bytes=20_000
        )
        return sorted(
            collect_sorted_rows(
                with_slots(shards_df).select("shard", "slot", "document.doc_id")
            )
        )

    first_order = write_and_collect_order(docs, "first", seed=1)
    assert (
        first_order
        == write_and_collect_order(docs.repartition(7), "again", seed=1)
        != write_and_collect_order(docs, "other", seed=2)
    )
    files = sorted((tmp_path / "first").glob("shard=*/*.parquet"))
    written_ids = [
        row["doc_id"]
        for file in files
        for row in pq.read_table(file)["document"].to_pylist()
    ]
    assert written_ids == [doc_id for *_, doc_id in first_order] and sorted(
        written_ids
    ) == list(range(3000))
    assert abs(np.corrcoef(written_ids, range(3000))[0, 1]) < 0.06


def test_duplicate_rows_do_not_skew_buckets(spark, any_limits, tmp_path):
    docs = spark.range(3000).selectExpr(
        "if(id < 2000, NULL, id) AS doc_id", "'same' AS text", "id % 2 AS source"
    )
    shards_df = write_shards(
        docs, str(tmp_path / "shards"), shards=1, bucket_bytes=20_000
    )
    assert_same_rows(shards_df.select("document.*"), collect_sorted_rows(docs))
    assert max(size for _, size in shards_df.groupBy("bucket").count().collect()) < 220


def test_edge_case_rows_and_empty_tables_round_trip(odd_docs, no_docs, tmp_path):
    assert_same_rows(
        write_shards(odd_docs, str(tmp_path / "odd")).select("document.*"),
        collect_sorted_rows(odd_docs),
    )
    assert with_slots(write_shards(no_docs, str(tmp_path / "none"))).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(no_docs, str(tmp_path / "odd"))


def test_shuffled_shards_on_sample_corpus(spark, sample_folder):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_folder, "documents").collect()
    }
    rows = shuffled_shards(spark, sample_folder).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert 35 < min(shard_sizes.values()) and max(shard_sizes.values()) < 90
    reassigned_counts = Counter(
        row.grown_shard for row in rows if row.grown_shard != row.shard
    )
    assert list(reassigned_counts) == [16] and 35 < reassigned_counts[16] < 85
