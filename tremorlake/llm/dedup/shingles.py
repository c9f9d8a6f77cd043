"""Word n-gram shingles for a batch of texts, with MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from tremorlake.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from tremorlake.llm.words import Words, masked_hashes

SKETCH_SIZE = 128
_MATRIX_CELLS = 1 << 22


class Shingles:
    """Hashed word n-grams. Text ``t`` maps to ``hashes[offsets[t]:offsets[t + 1]]``, which may contain duplicates.

    A text with fewer than ``ngram_size`` words yields a single n-gram of all its words, or none if it has no words.
    """

    def __init__(self, texts: pa.Array, ngram_size: int):
        words = Words(texts)
        padded_hashes, positions = words.spaced_out(ngram_size)
        self.counts = np.where(
            words.counts > 0, (words.counts - ngram_size + 1).clip(1), 0
        )
        self.offsets = sizes_to_offsets(self.counts)
        self.hashes = masked_hashes(padded_hashes, "1" * ngram_size)[
            positions[concat_ranges(words.offsets[:-1], self.counts)]
        ]

    def sketches(self, seed: int) -> np.ndarray:
        """Return each text's MinHash sketch: the hash of its minimum n-gram under each random permutation.

        Two sketches match at a given position with probability equal to the Jaccard similarity of their texts.
        """
        non_empty = np.flatnonzero(self.counts)
        min_hashes = np.zeros((len(self.counts), SKETCH_SIZE), np.uint64)
        permuted_hashes = np.empty_like(self.hashes)
        for perm_idx, multiplier in enumerate(
            np.random.PCG64(seed).random_raw(SKETCH_SIZE) | 1
        ):
            np.multiply(self.hashes, multiplier, out=permuted_hashes)
            min_hashes[non_empty, perm_idx] = np.minimum.reduceat(
                permuted_hashes, self.offsets[non_empty]
            )
        return mix64(min_hashes).astype(np.int32)

    def similarities(
        self, start: int, end: int, left: slice, right: slice
    ) -> np.ndarray:
        """Return the exact Jaccard similarity matrix between two slices of the texts from ``start`` to ``end``."""
        num_texts = end - start
        ngram_codes, unique_hashes = pd.factorize(
            self.hashes[self.offsets[start] : self.offsets[end]]
        )
        entries = np.sort(
            pd.unique(
                ngram_codes * num_texts
                + np.repeat(np.arange(num_texts), self.counts[start:end])
            )
        )
        ngram_idx, text_idx = np.divmod(entries, num_texts)
        set_sizes = np.bincount(text_idx, minlength=num_texts)

        # Only n-grams in multiple texts affect intersections. Build their incidence matrix in column chunks.
        is_shared = np.bincount(ngram_idx, minlength=len(unique_hashes)) > 1
        col_idx = (np.cumsum(is_shared) - 1)[ngram_idx[is_shared[ngram_idx]]]
        text_idx = text_idx[is_shared[ngram_idx]]
        intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
        num_cols = int(is_shared.sum())
        for chunk_start in range(
            0, num_cols, chunk_width := _MATRIX_CELLS // num_texts + 1
        ):
            entry_slice = slice(
                *np.searchsorted(col_idx, [chunk_start, chunk_start + chunk_width])
            )
            chunk = np.zeros(
                (num_texts, min(chunk_width, num_cols - chunk_start)), np.float32
            )
            chunk[text_idx[entry_slice], col_idx[entry_slice] - chunk_start] = 1
            intersections += chunk[left] @ chunk[right].T
        return intersections / (
            set_sizes[left, None] + set_sizes[None, right] - intersections
        )
