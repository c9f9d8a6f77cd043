"""Shard a corpus with a two-pass external shuffle, using only Spark SQL functions.

The first pass partitions documents by seeded hashes into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. Concatenating a shard's buckets yields a uniformly random order.
The output depends on the documents and the seed, not on input partitioning or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.llm.columns import let
from tremorlake.llm.corpus import text_or_empty
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.sources.scratch import stage, staging_scope

# Memory overhead per document, excluding its text.
_ROW_BYTES = 128


def assign_shard(doc_id: Column | str, shards: int, seed: int = 0) -> Column:
    """Assign a shard by rendezvous hashing on the id. Adding a shard moves documents only to the new shard."""
    hashes = transform(
        sequence(lit(0), lit(shards - 1)),
        lambda shard: xxhash64(lit(seed), doc_id, shard),
    )
    return let(
        hashes, lambda scores: array_position(scores, array_max(scores)) - 1
    ).cast("int")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Write the documents as Parquet to ``path/shard=<n>``, which must not exist yet, and return the written table.

    The columns are ``document`` (the input row as a struct), ``bucket``, ``place`` (index in the bucket) and ``shard``.
    Reading a shard's files in filename order yields the shuffled order. Documents with a null id share one shard.
    Duplicate rows are preserved, and are salted if together they would skew a bucket.
    """
    spark = docs.sparkSession
    size = octet_length(text_or_empty()).cast("long") + _ROW_BYTES
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    records = docs.select(
        struct("*").alias("document"), shuffle_key.alias("lot"), size.alias("bytes")
    )
    with staging_scope(spark):
        key_stats = stage(
            records.groupBy("lot").agg(
                F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
            )
        )
        buckets_per_shard = max(
            1,
            math.ceil(
                (key_stats.agg(F.sum("bytes")).first()[0] or 0) / shards / bucket_bytes
            ),
        )
        skewed_keys = key_stats.filter(
            (col("rows") > 1) & (col("bytes") > bucket_bytes / 8)
        ).select("lot")
        if not skewed_keys.isEmpty():
            records = _salt_skewed_keys(
                records, Lookup(skewed_keys, ["lot"]), bucket_bytes
            )

        shard = assign_shard("document.doc_id", shards, seed)
        bucketed = records.select(
            "document",
            "lot",
            (shard * buckets_per_shard + pmod("lot", buckets_per_shard)).alias(
                "bucket"
            ),
        )
        # Assign consecutive buckets to each task, so it writes few files and filename order matches bucket order.
        num_buckets = shards * buckets_per_shard
        num_partitions = min(
            num_buckets,
            max(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        partition_id = floor(col("bucket") * num_partitions / num_buckets).cast("int")
        shuffled = _shuffle_buckets(
            bucketed.withColumn("task", partition_id).repartitionById(
                num_partitions, "task"
            ),
            seed,
        )
        shuffled = shuffled.withColumn(
            "shard", floor(col("bucket") / buckets_per_shard).cast("int")
        )
        shuffled.sortWithinPartitions("shard", "bucket", "place").write.partitionBy(
            "shard"
        ).parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path)


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Replace ``bucket`` and ``place`` in the full sharded table with ``slot``, a gapless 0-based index per shard."""
    bucket_sizes = sharded_df.groupBy("shard", "bucket").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - col("count")
    with_offsets = join_lookup(
        sharded_df,
        bucket_sizes.select("bucket", bucket_offset.alias("slot")),
        ["bucket"],
    )
    return with_offsets.withColumn("slot", col("slot") + col("place")).drop(
        "bucket", "place"
    )


def fisher_yates(draws: Column) -> Column:
    """Return each item's final index after swapping indices ``i`` and ``draws[i] <= i`` for ``i`` ascending from 0.

    SQL cannot swap in place, so the swaps are traced instead. Item ``i`` first moves to ``draws[i]``. The next step
    that draws that index moves it to the step's own index, where the same can happen again. Sorting the draws finds
    each of those steps, and pointer doubling resolves the final index.
    """
    return let(
        draws.cast("array<int>"),
        lambda targets: let(
            _next_draws(targets), lambda steps: _trace_swaps(targets, steps)
        ),
    )


def _next_draws(draws: Column) -> Column:
    """Return two concatenated arrays indexed by step ``i``: the next step to draw ``i``, and to draw ``draws[i]``."""

    def make_access(position: Column, step: Column, is_own: bool) -> Column:
        return struct(
            position.alias("place"), step.alias("step"), lit(is_own).alias("is_own")
        )

    def find_successors(accesses: Column) -> Column:
        def find_successor(access: Column, index: Column) -> Column:
            next_access = get(accesses, index + 1)
            next_step = when(
                next_access["place"] == access["place"], next_access["step"]
            )
            return struct(
                (~access["is_own"]).alias("is_drawn"),
                access["step"].alias("step"),
                next_step.alias("next"),
            )

        return sort_array(transform(accesses, find_successor))["next"]

    source_accesses = transform(draws, lambda _, step: make_access(step, step, True))
    target_accesses = transform(
        draws, lambda position, step: make_access(position, step, False)
    )
    return let(sort_array(concat(source_accesses, target_accesses)), find_successors)


def _trace_swaps(draws: Column, next_draws: Column) -> Column:
    count = F.size(draws)
    pointers = transform(
        F.slice(next_draws, 1, count), lambda step, position: coalesce(step, position)
    )
    doublings = sequence(lit(0), floor(log2(count)))
    resolved = aggregate(
        doublings,
        pointers,
        lambda acc, _: transform(acc, lambda position: acc[position]),
    )
    next_steps = F.slice(next_draws, count + 1, count)
    return let(
        resolved,
        lambda roots: zip_with(
            next_steps, draws, lambda step, draw: coalesce(get(roots, step), draw)
        ),
    )


def _shuffle_buckets(bucketed: DataFrame, seed: int) -> DataFrame:
    rows = collect_list(struct("lot", "document"))
    # collect_list order is nondeterministic, so sort by the shuffle key before shuffling.
    sorted_rows = array_sort(
        rows,
        lambda a, b: (a["lot"] > b["lot"]).cast("int")
        - (a["lot"] < b["lot"]).cast("int"),
    )
    buckets = bucketed.groupBy("task", "bucket").agg(
        sorted_rows["document"].alias("document")
    )
    draws = transform(
        "document", lambda _, step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    with_positions = buckets.select(
        "bucket", "document", fisher_yates(draws).alias("place")
    )
    return with_positions.select(inline(arrays_zip("document", "place")), "bucket")


def _salt_skewed_keys(
    records: DataFrame, skewed_keys: Lookup, bucket_bytes: int
) -> DataFrame:
    """Salt skewed shuffle keys so each row has its own. Identical rows are counted, then exploded with a copy index."""
    grouped = skewed_keys.join(records).groupBy(
        "lot", "bytes", sha2(to_json("document"), 256).alias("content")
    )
    copy_counts = grouped.agg(
        first("document").alias("document"), F.count("*").alias("copies")
    )
    chunk_size = ceil(bucket_bytes / col("bytes"))
    last_index = col("copies") - 1
    chunks = copy_counts.withColumn(
        "run", explode(sequence(lit(0), last_index, chunk_size))
    )
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_indices = sequence("run", least(col("run") + chunk_size - 1, last_index))
    copies = chunks.repartition(num_partitions, "content", "run").withColumn(
        "copy", explode(copy_indices)
    )
    salted = copies.select(
        "document", xxhash64("lot", "content", "copy").alias("lot"), "bytes"
    )
    return skewed_keys.join(records, "left_anti").unionByName(salted)
