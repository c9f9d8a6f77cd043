"""Corpus-wide line deduplication by exact match or bounded edit distance.

Near-duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, 2011). A line that allows k edits is
split into k + 1 segments, so any near-duplicate contains one of them unchanged at a nearby position. Segments are
indexed by length class and segment number, and each line probes the index with the few substrings that could match.
Templated lines that skew a bucket are re-segmented: see :mod:`~tremorlake.llm.dedup.templates`.

Lines are identified by a 64-bit hash. Expect a few hundred collisions among 10**11 distinct lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    first,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tremorlake.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets
from tremorlake.llm.columns import let
from tremorlake.llm.corpus import id_sort_fields, limit_arrow_batch_size
from tremorlake.llm.dedup.edit_distance import is_within_edit_distance
from tremorlake.llm.dedup.segments import (
    LENGTH_CLASS_WIDTH,
    SHORT_LINE_CHARS,
    uniform_segment_keys,
)
from tremorlake.llm.dedup.templates import (
    find_skewed_bucket_boundaries,
    segment_keys_at_boundaries,
)
from tremorlake.llm.dedup.tiles import TileBatch, compute_block_count, map_tiles
from tremorlake.llm.words import code_points
from tremorlake.operators.graphs import connected_components
from tremorlake.operators.lookup import Lookup, SparseLookup, join_lookup
from tremorlake.sources.scratch import stage, stage_result

# Minimum line length that allows the full max_edits. Shorter lines allow proportionally fewer edits.
_MIN_CHARS_FOR_MAX_EDITS = 30


@dataclass(frozen=True)
class LineDedup:
    """Lines are compared without the spaces, tabs and carriage returns around them.

    Two lines are linked if they are equal, or if both have ``near_chars`` characters or more and are within the edits
    that the shorter one allows. Those grow with its length to ``max_edits`` at 30 characters: by default one per ten.
    Of all lines that links connect, the first stays: by ``doc_id``, then by line.
    Blank lines only lay out a text and always stay.
    Rows with the same id and text are one document and get the same result.
    """

    max_edits: int = 3
    near_chars: int = 16
    block_lines: int = 1024
    """Buckets with more lines are re-segmented, or else compared in blocks of this size. Does not affect results."""

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < LENGTH_CLASS_WIDTH <= self.near_chars:
            raise ValueError(
                f"Expected 0 <= max_edits < {LENGTH_CLASS_WIDTH} <= near_chars."
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed`` per document. Null text stays null."""
        return self._rewrite(docs.select("doc_id", "text")).select(
            "row.doc_id", "text", "n_lines", "n_removed"
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines, preserving all columns. Documents that become blank as a result are dropped."""
        cleaned_df = self._rewrite(docs).filter(
            (col("n_removed") == 0) | col("text").rlike(r"\S")
        )
        return cleaned_df.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")

    def _rewrite(self, docs: DataFrame) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        removals_lookup = Lookup(
            stage_result(docs.sparkSession, lambda: self._removals(docs)), ["document"]
        )
        joined_df = removals_lookup.join(
            docs.select(struct("*").alias("row"), _document_sort_key()), "left"
        )

        def rebuild_text(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), "removed"
            )
            return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

        text = col("row.text")
        removed = col("removed")
        return joined_df.select(
            "row",
            when(removed.isNull(), text)
            .otherwise(let(split(text, "\n"), rebuild_text))
            .alias("text"),
            zeroifnull(array_size(split(text, "\n"))).cast("long").alias("n_lines"),
            zeroifnull(array_size(removed)).cast("long").alias("n_removed"),
        )

    def _removals(self, docs: DataFrame) -> DataFrame:
        """Return the ``removed`` line numbers for each ``document`` that has lines to remove."""
        # Select the document key before exploding so the text is hashed once per document, not once per line.
        exploded_lines = posexplode(split("text", "\n")).alias("number", "line")
        numbered_df = docs.select(_document_sort_key(), "text").select(
            "document", exploded_lines
        )
        position = struct("document", "number").alias("place")
        trimmed_df = numbered_df.select(position, _trim("line").alias("line"))
        lines_df = trimmed_df.filter(col("line") != "").withColumn(
            "node", xxhash64("line")
        )

        short_line_edits = self._edits_by_length()[:SHORT_LINE_CHARS].tolist()
        keys = when(
            col("length") >= self.near_chars,
            uniform_segment_keys(short_line_edits, self.max_edits),
        ).alias("keys")
        by_line = (
            lines_df.withColumn("length", length("line"))
            .select("node", "place", keys)
            .groupBy("node")
        )
        occurrence_count = count("*").alias("uses")
        distinct_df = stage(
            by_line.agg(
                F.min("place").alias("first"),
                occurrence_count,
                first("keys").alias("keys"),
            )
        )
        components_df = connected_components(self._links(lines_df, distinct_df))

        clustered_df = distinct_df.select("node", "first", "uses").join(
            components_df, "node", "left"
        )
        duplicates_df = clustered_df.filter("uses > 1 OR component IS NOT NULL")
        duplicates_df = stage(
            duplicates_df.select(
                "node", "first", coalesce("component", "node").alias("class")
            )
        )
        canonical_df = duplicates_df.groupBy("class").agg(
            F.min("first").alias("keeper")
        )
        node_to_canonical_df = join_lookup(
            duplicates_df, canonical_df, ["class"]
        ).select("node", "keeper")
        removals_df = join_lookup(
            lines_df.select("node", "place"), node_to_canonical_df, ["node"]
        ).filter("place != keeper")
        return removals_df.groupBy("place.document").agg(
            collect_set("place.number").alias("removed")
        )

    def _edits_by_length(self) -> np.ndarray:
        """Return edit thresholds indexed by line length. The last entry applies to all longer lines."""
        lengths = np.arange(max(SHORT_LINE_CHARS, self.near_chars) + 1)
        thresholds = (
            np.minimum(lengths, _MIN_CHARS_FOR_MAX_EDITS)
            * self.max_edits
            // _MIN_CHARS_FOR_MAX_EDITS
        )
        return np.where(lengths >= self.near_chars, thresholds, 0)

    def _links(self, lines_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
        """Return edges connecting near-duplicates. Only hashes are shuffled until a line is known to share a segment."""
        members_df = self._members(distinct_df)
        candidate_lookup = SparseLookup(
            stage(members_df.select("node").distinct()), ["node"]
        )
        candidates_df = candidate_lookup.join(
            lines_df.select("node", "line"), "left_semi"
        ).dropDuplicates(["node"])
        skewed_df = members_df.filter(col("size") > self.block_lines)
        if not skewed_df.isEmpty():
            candidates_df = stage(candidates_df)
            members_df = self._cut_again(members_df, skewed_df, candidates_df)
        members_df = members_df.withColumn(
            "blocks", compute_block_count(col("size"), members_df, self.block_lines)
        ).drop("size")
        verify = partial(_verify_candidates, edits_by_length=self._edits_by_length())
        return map_tiles(
            members_df.join(candidates_df, "node"), verify, "a long, b long"
        )

    def _members(self, keyed_df: DataFrame) -> DataFrame:
        """Return ``node``, ``bucket`` and bucket ``size`` for buckets with an indexed segment and at least two entries."""
        entries_df = keyed_df.select(
            "node", posexplode("keys").alias("order", "bucket")
        )
        sizes_df = entries_df.groupBy("bucket").agg(
            count("*").alias("size"), F.min("order").alias("order")
        )
        shared_buckets_df = sizes_df.filter(
            (col("size") > 1) & (col("order") <= self.max_edits)
        )
        return stage(
            SparseLookup(stage(shared_buckets_df.drop("order")), ["bucket"]).join(
                entries_df.drop("order")
            )
        )

    def _cut_again(
        self, members_df: DataFrame, skewed_df: DataFrame, lines_df: DataFrame
    ) -> DataFrame:
        """Replace skewed buckets of templated lines with buckets keyed on more selective segments."""
        num_segments = self.max_edits + 1
        boundary_lookup = Lookup(
            stage(find_skewed_bucket_boundaries(skewed_df, lines_df, num_segments)),
            ["bucket"],
        )
        if boundary_lookup.table.isEmpty():
            return members_df
        templated_df = (
            boundary_lookup.join(skewed_df)
            .select("node", "cuts")
            .distinct()
            .join(lines_df, "node")
        )
        rebucketed_df = self._members(
            stage(templated_df).select(
                "node", concat(*segment_keys_at_boundaries(num_segments)).alias("keys")
            )
        )
        return boundary_lookup.join(members_df, "left_anti").unionByName(rebucketed_df)


def _verify_candidates(tiles: TileBatch, edits_by_length: np.ndarray) -> pa.RecordBatch:
    lines = tiles.rows["line"].to_pylist()
    lengths = np.array([len(line) for line in lines])
    thresholds = edits_by_length.take(lengths, mode="clip")
    # Hash character bigrams into 64 bins and keep one parity bit per bin. One edit flips at most four bits.
    points = code_points("\n".join(["", *lines, ""]))
    bits = np.uint64(1) << (mix64(points[:-1] * GOLDEN_GAMMA + points[1:]) & 63)
    parities = np.bitwise_xor.reduceat(bits, sizes_to_offsets(lengths + 1)[:-1])

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = np.minimum(thresholds[left], thresholds[right])
        is_match = np.abs(lengths[left] - lengths[right]) <= max_edits
        is_match &= np.bitwise_count(parities[left] ^ parities[right]) <= 4 * max_edits
        candidates = zip(left[is_match], right[is_match], max_edits[is_match].tolist())
        is_match[is_match] = [
            is_within_edit_distance(lines[a], lines[b], edits)
            for a, b, edits in candidates
        ]
        return is_match

    return tiles.spanning_edges(are_similar)


def _trim(col_name: str) -> Column:
    """Trim spaces, tabs and carriage returns. ``btrim`` decodes the whole line, so it only runs where needed."""
    trimmed = trim(col_name)
    needs_btrim = (
        trimmed.startswith("\t")
        | trimmed.startswith("\r")
        | trimmed.endswith("\t")
        | trimmed.endswith("\r")
    )
    return when(needs_btrim, btrim(trimmed, lit(" \t\r"))).otherwise(trimmed)


def _document_sort_key() -> Column:
    """Return a key that identifies and orders documents, even when ids are null or duplicated."""
    return struct(*id_sort_fields(), xxhash64("text").alias("version")).alias(
        "document"
    )
