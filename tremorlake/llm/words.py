"""Split a batch of texts into word hashes and offsets, without creating a Python object per word.

A word is a case-insensitive run of letters, digits and combining marks. Chinese and Japanese are written
without spaces, so each of their characters is treated as a word.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets

# Kana and Han ideographs.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
# Characters per chunk, chosen so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply a function to an array of code points, calling it once for each distinct character."""
    present = np.zeros(sys.maxunicode + 1, bool)
    present[points] = True
    lookup_table = np.zeros(len(present), dtype)
    lookup_table[present] = [func(chr(point)) for point in np.flatnonzero(present)]
    return lookup_table[points]


class Words:
    """Flattened word arrays for a batch of texts. Null texts have no words.

    ``points`` holds the texts' code points, with a newline after each text. ``folded`` is its lowercase version with
    non-word characters zeroed. Word ``i`` spans ``starts[i]:ends[i]`` in both and has the hash ``hashes[i]``.
    Text ``t`` begins at ``text_starts[t]`` and contains the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        joined = "\n".join([*strings, ""])
        self.text_starts = sizes_to_offsets([len(string) + 1 for string in strings])
        self.points = code_points(joined)
        self.folded = map_code_points(self.points, _fold_case, np.uint32)
        chunks = [
            _find_words(self.folded[start:end], start)
            for start, end in _iter_chunk_bounds(joined)
        ]
        self.starts, self.ends, self.hashes = map(np.concatenate, zip(*chunks))
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced_out(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with ``padding`` zeros before, between and after the texts, and each word's new index."""
        positions = np.arange(len(self.hashes)) + padding * (self.text_of + 1)
        padded = np.zeros(
            len(self.hashes) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[positions] = self.hashes
        return padded, positions


def masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of words, including only the positions set to 1 in a mask such as ``1101``."""
    num_windows = max(len(hashes) - len(mask) + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            combined *= GOLDEN_GAMMA
            combined += hashes[offset : offset + num_windows]
    return mix64(combined + np.uint64(int(mask, 2)))


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _iter_chunk_bounds(text: str) -> Iterator[tuple[int, int]]:
    whitespace, start = re.compile(r"\s"), 0
    while boundary := whitespace.search(text, start + _CHUNK_SIZE):
        yield start, boundary.start()
        start = boundary.start()
    yield start, len(text)


def _find_words(
    folded: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    in_word = folded != 0
    is_joinable = in_word.copy()
    for low, high in _UNSPACED_SCRIPT_RANGES:
        is_joinable &= (folded < low) | (folded > high)
    is_continuation = np.zeros(len(folded) + 1, bool)
    is_continuation[1:-1] = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    # Polynomial rolling hash over the chunk; dividing by the power at a word's start makes it position-independent.
    powers = np.full(len(folded), GOLDEN_GAMMA).cumprod()
    inverse_powers = np.full(
        len(folded), np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    ).cumprod()
    prefix_sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(folded * powers, out=prefix_sums[1:])
    return (
        starts + offset,
        ends + offset,
        mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
    )
