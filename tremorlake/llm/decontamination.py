"""Detect benchmark passages in training documents, allowing for some word substitutions.

A document overlaps a benchmark item if at least 13 of 16 consecutive words match in some alignment, which covers every
shared 13-gram. Shorter items must match in the same proportion, rounded up: two mismatches are allowed from 11 words,
one from 6 words, and none below that. Case and punctuation are ignored.

Candidates come from spaced seeds (Ma, Tromp and Li, 2002): hashes of the words selected by a mask. Wherever the
mismatches fall in a window, at least one of the item's masks avoids them, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tremorlake.llm.arrays import to_list_array
from tremorlake.llm.columns import let
from tremorlake.llm.corpus import digest, limit_arrow_batch_size, with_digests
from tremorlake.llm.words import Words, masked_hashes
from tremorlake.operators.lookup import Lookup, SparseLookup
from tremorlake.sources.scratch import stage, stage_result

WINDOW, AGREEING = 16, 13
MASKS = ("1111111", "1110010111", "110010100111", "11010011000101")
SHORT_ITEM_MASKS = {
    **{n_words: ("1" * n_words,) for n_words in range(1, 6)},
    6: ("1111", "11011"),
    7: ("11111", "101111", "111011"),
    8: ("111111", "1101111", "1111011"),
    9: ("111111", "1110111"),
    10: ("1111111", "111010111"),
    11: ("1101111", "111100011", "1100011011"),
    12: ("111111", "1101111", "1110001011"),
    13: ("1111111", "1110010111", "10101110011"),
}
"""Seed masks for items that are too short for ``MASKS``, keyed by word count."""

# Each seed hit includes enough context to cover every window that contains its mask.
_WORDS_BEFORE = WINDOW - min(map(len, MASKS))
_CONTEXT_WORDS = _WORDS_BEFORE + WINDOW
# Each seed sets three bits in one Bloom filter cell; these shifts extract the bit positions from its hash.
_BLOOM_SHIFTS = (58, 52, 46)
# Caps the filter at 32 MB. Larger benchmarks send more false positives to the join, without affecting the result.
_MAX_BLOOM_CELLS = 1 << 22


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of distinct text (``digest``) and benchmark item (``item_id``).

    ``agreeing_words`` is the match count in the best window. ``first_word`` and ``last_word`` give the zero-based span
    of the verified seeds in the document. The benchmark needs ``item_id`` and ``text`` columns; null never matches.
    Document seeds are pre-filtered map-side with a Bloom filter of the benchmark's seeds.
    """
    limit_arrow_batch_size(docs.sparkSession)
    all_masks = sorted(set(MASKS).union(*SHORT_ITEM_MASKS.values()))
    item_seeds = stage(
        _extract_seeds(benchmark.select("item_id", "text"), all_masks).drop(
            "first_word", "last_word"
        )
    )
    window_size = least("words", lit(WINDOW))
    masks = sorted(
        {
            mask
            for (size,) in item_seeds.select(window_size).distinct().collect()
            for mask in get_seed_masks(size)
        }
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    hits = _extract_seeds(
        docs.select(digest().alias("digest"), "text"), masks, bloom_filter
    ).drop("words")
    item_lookup = Lookup(
        item_seeds.withColumnRenamed("context", "item_context"), ["seed"]
    )
    # A non-broadcast join samples its input first, so stage the hits to avoid scanning the documents twice.
    candidates = item_lookup.join(hits if item_lookup.is_small else stage(hits))
    verified = candidates.withColumn("agreeing", _max_window_matches()).filter(
        col("agreeing") * WINDOW >= window_size * AGREEING
    )
    return verified.groupBy("digest", "item_id").agg(
        F.max("agreeing").alias("agreeing_words"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, a ``contaminated`` flag and the number of items it overlaps (``n_items``).

    ``item_id``, ``first_word`` and ``last_word`` describe the widest overlap, if any. Ties go to the lowest item id.
    """

    def aggregate_overlaps() -> DataFrame:
        negative_span = (col("first_word") - col("last_word")).alias("narrowness")
        widest = F.min(
            struct(negative_span, "item_id", "first_word", "last_word")
        ).alias("widest")
        return (
            find_overlaps(docs, benchmark)
            .groupBy("digest")
            .agg(F.count("*").alias("n_items"), widest)
        )

    overlap_lookup = Lookup(
        stage_result(docs.sparkSession, aggregate_overlaps), ["digest"]
    )
    return overlap_lookup.join(
        docs.select("doc_id", digest().alias("digest")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "widest.item_id",
        "widest.first_word",
        "widest.last_word",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    contaminated = stage_result(
        docs.sparkSession,
        lambda: find_overlaps(docs, benchmark).select("digest").distinct(),
    )
    return (
        SparseLookup(contaminated, ["digest"])
        .join(with_digests(docs), "left_anti")
        .select("row.*")
    )


def get_seed_masks(words: int) -> tuple[str, ...]:
    """Return the seed masks needed to find every overlap with an item of the given word count."""
    return SHORT_ITEM_MASKS.get(words, MASKS)


def _extract_seeds(
    texts: DataFrame, masks: Sequence[str], bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract the seeds of each ``text``, along with its key (the first column) and word count (``words``).

    For documents, keep the seeds that pass ``bloom_filter``. Benchmark items have no filter and use only the masks
    for their word count.
    """
    key_col, key_type = texts.dtypes[0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"])
            text_indices, (padded, positions) = words.text_of, words.spaced_out(WINDOW)
            for mask in masks:
                seeds = masked_hashes(words.hashes, mask)
                if bloom_filter is None:
                    has_mask = np.array(
                        [mask in get_seed_masks(count) for count in words.counts], bool
                    )
                    starts = np.flatnonzero(has_mask[text_indices[: len(seeds)]])
                else:
                    starts = _probe_bloom_filter(seeds, bloom_filter.value)
                starts = starts[
                    text_indices[starts] == text_indices[starts + len(mask) - 1]
                ]
                first_word = starts - words.offsets[text_indices[starts]]
                context = padded[
                    positions[starts, None] + np.arange(_CONTEXT_WORDS) - _WORDS_BEFORE
                ].ravel()
                context = pa.array(context.astype(np.int32), mask=context == 0)
                yield pa.record_batch(
                    {
                        key_col: batch[key_col].take(text_indices[starts]),
                        "seed": seeds[starts].view(np.int64),
                        "first_word": first_word,
                        "last_word": first_word + len(mask) - 1,
                        "words": words.counts[text_indices[starts]],
                        "context": to_list_array(
                            np.arange(len(starts) + 1) * _CONTEXT_WORDS, context
                        ),
                    }
                )

    seed_schema = (
        "seed long, first_word long, last_word long, words long, context array<int>"
    )
    return texts.mapInArrow(process_batches, f"{key_col} {key_type}, {seed_schema}")


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    cells = np.zeros(min(2 << seeds.count().bit_length(), _MAX_BLOOM_CELLS), np.int64)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    cell_bits = (
        seeds.groupBy(pmod("seed", len(cells)).alias("cell"))
        .agg(bit_or(expr(bits_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    indices = np.arange(len(seeds))
    bits = cells[seeds.view(np.int64) & (len(cells) - 1)]
    for shift in _BLOOM_SHIFTS:
        hits = np.flatnonzero((bits >> ((seeds >> shift) & 63)) & 1 == 1)
        indices = indices[hits]
        bits = bits[hits]
        seeds = seeds[hits]
    return indices


def _max_window_matches() -> Column:
    """Return the maximum number of matching words in any window of the two contexts. Out-of-range words are null."""
    match_bits = (
        when(col("context")[i] == col("item_context")[i], 1 << i).otherwise(0)
        for i in range(_CONTEXT_WORDS)
    )
    window_masks = [((1 << WINDOW) - 1) << start for start in range(_WORDS_BEFORE + 1)]
    return let(
        sum(match_bits),
        lambda bits: greatest(
            *(bit_count(bits.bitwiseAND(mask)) for mask in window_masks)
        ),
    )
