"""Candidate generation for a Jaccard similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` MinHash sketch positions on average,
and partitions its sets by their value at each one. On average, similar sets share at least one child bucket, while
dissimilar sets are quickly separated. Small buckets are compared by brute force, and large ones are split recursively.
Enough independent runs are executed in parallel to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, xxhash64

from tremorlake.llm.dedup.shingles import SKETCH_SIZE
from tremorlake.llm.dedup.tiles import TileBatch, compute_block_count, map_tiles
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.sources.scratch import stage

# The brute-force step compares two bits of each MinHash value, so unrelated values collide 25% of the time.
_CHANCE_AGREEMENT = 0.25


@dataclass(frozen=True)
class ChosenPath:
    threshold: float
    recall: float = 0.9999
    """Minimum probability of finding a pair exactly at the threshold. More similar pairs are missed far less often."""
    bucket_limit: int = 256
    """Maximum number of sets a bucket can hold without being split again."""
    depth: int = 3
    """Maximum split depth. Buckets that remain large hold mostly similar sets and are compared block by block."""
    block_sets: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 - 1e-9 and self.depth > 0
        ):
            raise ValueError(
                "Expected a threshold from 0.2 to 1, a recall between 0 and 1, and a positive depth."
            )

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall, even for pairs whose buckets are split ``depth`` times."""
        match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        base_samples, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros_like(match_rate)
        for _ in range(self.depth):
            branch_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = branch_miss_prob**base_samples * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        return next(
            runs
            for runs in count(1)
            if _binomial_pmf(self.threshold) @ miss_prob**runs <= self._allowed_misses
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching positions in the 2-bit sketches of a candidate pair."""
        pmf = _binomial_pmf(self.threshold + (1 - self.threshold) * _CHANCE_AGREEMENT)
        return int(np.searchsorted(np.cumsum(pmf), self._allowed_misses, "right"))

    def edges(self, sets: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` connecting candidate pairs of staged sets with ``node``, ``sketch`` and ``bits``."""
        sketches = sets.select("node", "sketch")
        root_buckets = array(
            *(xxhash64(lit(self.seed), lit(run)) for run in range(self.runs))
        )
        to_split = sketches.withColumn("bucket", explode(root_buckets))
        leaves = []
        for level in range(1, self.depth + 1):
            members = self._split(to_split)
            bucket_sizes = (
                members.groupBy("bucket")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            with_sizes = stage(join_lookup(members, bucket_sizes, ["bucket"]))
            needs_split = lit(level < self.depth) & (col("size") > self.bucket_limit)
            leaves.append(with_sizes.filter(~needs_split))
            if with_sizes.filter(needs_split).isEmpty():
                break
            to_split = Lookup(
                with_sizes.filter(needs_split).drop("size"), ["node"]
            ).join(sketches)

        members = reduce(DataFrame.unionByName, leaves)
        n_blocks = compute_block_count(col("size"), members, self.block_sets).alias(
            "blocks"
        )
        with_blocks = members.join(sets.select("node", "bits"), "node").select(
            "bucket", "node", "bits", n_blocks
        )
        return map_tiles(
            with_blocks,
            partial(_find_edges_by_brute_force, least_agreement=self.least_agreement),
            "a long, b long",
        )

    @property
    def _allowed_misses(self) -> float:
        """False-negative budget per step: bucketing and 2-bit sketch comparison each get half of ``1 - recall``."""
        return (1 - self.recall) / 2

    def _split(self, members: DataFrame) -> DataFrame:
        base_samples, extra_prob = divmod(1 / self.threshold, 1)
        n_samples = int(base_samples) + (
            xxhash64("bucket") / 2.0**64 + 0.5 < extra_prob
        ).cast("int")
        sampled = members.withColumn("sample", explode(sequence(lit(1), n_samples)))
        minhash = col("sketch")[pmod(F.hash("bucket", "sample"), SKETCH_SIZE)]
        return sampled.select(
            "node", xxhash64("bucket", "sample", minhash).alias("bucket")
        )


def pack_sketch_bits(sketches: np.ndarray) -> np.ndarray:
    """Pack each sketch into bigints: the lowest bit of every MinHash value, followed by the second-lowest bits."""
    return np.packbits(np.hstack([sketches & 1, sketches & 2]) > 0, axis=1).view(
        np.int64
    )


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the distribution of the number of matching sketch positions, given match probability ``p``."""
    n = SKETCH_SIZE
    return np.array(
        [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
    )


def _find_edges_by_brute_force(
    tiles: TileBatch, least_agreement: int
) -> pa.RecordBatch:
    bits = (
        tiles.rows["bits"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tiles.rows), 2, -1)
    )

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = bits[left] ^ bits[right]
        return (
            np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
            <= SKETCH_SIZE - least_agreement
        )

    return tiles.spanning_edges(is_candidate_pair)
