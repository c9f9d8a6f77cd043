"""Cluster near-duplicate documents by the Jaccard similarity of their word n-grams.

Exact duplicates are collapsed first. The Chosen Path search then groups candidate texts, and exact similarities are
computed block by block within each group. There are no false positives, and a link is missed only if the search leaves
its two texts in different groups. Links are counted within each tile and never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tremorlake.llm.arrays import matrix_to_list_array, to_struct_array
from tremorlake.llm.corpus import (
    digest,
    id_sort_fields,
    limit_arrow_batch_size,
    with_digests,
)
from tremorlake.llm.dedup.chosen_path import ChosenPath, pack_sketch_bits
from tremorlake.llm.dedup.shingles import Shingles
from tremorlake.llm.dedup.tiles import TileBatch, compute_block_count, map_tiles
from tremorlake.operators.graphs import connected_components, label_local_components
from tremorlake.operators.lookup import Lookup, SparseLookup, join_lookup
from tremorlake.sources.scratch import stage, stage_result


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose texts are identical or whose n-gram Jaccard similarity meets the search threshold.

    Case and punctuation are ignored. A text shorter than an n-gram counts as a single n-gram, and a text with no words
    is linked only to its exact duplicates. A class is a connected component of linked documents.
    """

    words: int = 5
    search: ChosenPath = ChosenPath(threshold=0.8)
    block_texts: int = 512
    block_bytes: int = 2 << 20
    """Larger groups are compared in blocks of up to this many texts or bytes. Neither limit affects the result."""

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows linked to it.

        The class id is the lowest ``doc_id`` in the class, and is null only if no document in the class has an id.
        """
        joined = Lookup(self._duplicates(docs), ["digest"]).join(
            docs.select("doc_id", digest().alias("digest")), "left"
        )
        class_id = coalesce("class_id", "doc_id").alias("class_id")
        return joined.select("doc_id", class_id, zeroifnull("n_links").alias("n_links"))

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the lowest id per class, preserving all columns. Ties are broken arbitrarily."""
        joined = SparseLookup(self._duplicates(docs), ["digest"]).join(
            with_digests(docs), "left"
        )
        min_id_rows = joined.filter(
            col("is_first") & col("class_id").eqNullSafe(col("row.doc_id"))
        )
        representatives = min_id_rows.groupBy("digest").agg(first("row").alias("row"))
        return (
            joined.filter("is_first IS NULL")
            .select("digest", "row")
            .unionByName(representatives)
            .select("row.*")
        )

    def _duplicates(self, docs: DataFrame) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        return stage_result(docs.sparkSession, lambda: self._linked_texts(docs))

    def _linked_texts(self, docs: DataFrame) -> DataFrame:
        """Return ``class_id``, ``n_links`` and ``is_first`` (class representative) for each linked ``digest``."""
        texts = stage(self._distinct_texts(docs))
        groups = connected_components(self.search.edges(texts.filter("has_words")))
        links = stage(
            self._exact_links(
                docs,
                texts.select("node", "digest", "copies", "bytes").join(groups, "node"),
            )
        )
        classes = connected_components(links.selectExpr("node AS a", "leader AS b"))
        link_counts = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(classes, "node")
        )

        with_counts = texts.select("node", "digest", "doc_id", "copies").join(
            link_counts, "node", "left"
        )
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        linked = with_counts.select(
            "digest", "doc_id", n_links, coalesce("component", "node").alias("class")
        )
        linked = stage(linked.filter("n_links > 0"))
        representatives = linked.groupBy("class").agg(
            F.min(struct(*id_sort_fields(), "digest")).alias("first")
        )
        return join_lookup(linked, representatives, ["class"]).selectExpr(
            "digest",
            "first.doc_id AS class_id",
            "n_links",
            "first.digest = digest AS is_first",
        )

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct text. The ``node`` ids are stable only once the result is materialized."""
        ngram_size, seed = self.words, self.search.seed

        @arrow_udf("has_words boolean, sketch array<int>, bits array<long>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingles = Shingles(texts, ngram_size)
            sketches = shingles.sketches(seed)
            bits = matrix_to_list_array(pack_sketch_bits(sketches))
            return to_struct_array(
                has_words=shingles.counts > 0,
                sketch=matrix_to_list_array(sketches),
                bits=bits,
            )

        n_bytes = octet_length("text").alias("bytes")
        summaries = docs.select(
            "doc_id",
            digest().alias("digest"),
            n_bytes,
            compute_sketches("text").alias("summary"),
        )
        deduplicated = summaries.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            first("summary").alias("summary"),
        )
        return deduplicated.select(
            monotonically_increasing_id().alias("node"), "*", "summary.*"
        ).drop("summary")

    def _exact_links(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the linked row count (``links``) and local component label (``leader``) per tile and ``node``."""
        members = stage(candidates.withColumnRenamed("component", "bucket"))
        n_blocks = greatest(
            compute_block_count(count("*"), members, self.block_texts),
            F.sum("bytes") / self.block_bytes,
        )
        block_counts = members.groupBy("bucket").agg(
            least(ceil(n_blocks), count("*")).alias("blocks")
        )
        member_lookup = SparseLookup(
            stage(join_lookup(members.drop("bytes"), block_counts, ["bucket"])),
            ["digest"],
        )
        texts = (
            member_lookup.join(docs.select(digest().alias("digest"), "text"))
            .drop("digest")
            .distinct()
        )
        count_links = partial(
            _count_links, words=self.words, threshold=self.search.threshold
        )
        return map_tiles(texts, count_links, "node long, links long, leader long")


def _count_links(tiles: TileBatch, words: int, threshold: float) -> pa.RecordBatch:
    shingles = Shingles(tiles.rows["text"], words)
    nodes = tiles.rows["node"].to_numpy()
    row_counts = tiles.rows["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    component_ids = nodes.copy()
    splits = tiles.splits - tiles.starts
    for start, end, split, is_diagonal in zip(
        tiles.starts, tiles.ends, splits, tiles.is_diagonal
    ):
        left = slice(None if is_diagonal else split)
        right = slice(split, None)
        is_similar = shingles.similarities(start, end, left, right) >= threshold
        edges = np.array(
            np.nonzero(np.triu(is_similar, 1) if is_diagonal else is_similar)
        ) + [[0], [split]]
        np.add.at(
            link_counts, start + edges.ravel(), row_counts[start + edges[::-1].ravel()]
        )
        component_ids[start:end] = nodes[
            start + label_local_components(end - start, edges)
        ]
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "leader": component_ids}
    ).filter(link_counts > 0)
