"""Rabin-Karp fingerprints of texts and arbitrary spans, computed from polynomial prefix hashes.

After one pass over a text, any two spans can be compared in constant time, and the longest common extension of two
positions is found by binary search. Positions are zero-based code point offsets. Null text is treated as empty.

Each hash is three polynomials modulo 2**31 - 1. This resists accidental collisions, but not adversarial input.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, struct

from tremorlake.llm.arrays import sizes_to_offsets, to_struct_array
from tremorlake.llm.corpus import limit_arrow_batch_size
from tremorlake.llm.words import code_points

PRIME = (1 << 31) - 1
# Primitive roots modulo PRIME, so every position in a text gets a distinct power.
BASES = (742938285, 950706376, 1226874159)
# The sum of this many (code point * power) terms fits in 64 bits, which avoids a modular reduction per term.
_BLOCK_SIZE = 2048
_COMPARISON_SCHEMA = "struct<left_fingerprint string, right_fingerprint string, common_prefix long, common_suffix long, likeness double>"


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Methods are vectorized, taking and returning one value per text."""

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        offsets = sizes_to_offsets([len(string) for string in strings])
        self._origins = offsets[:-1]
        self.lengths = np.diff(offsets)
        # Leave index 0 empty so the prefix sum at index i covers the first i characters.
        points = np.zeros((offsets[-1] // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.uint32)
        points.reshape(-1)[1 : offsets[-1] + 1] = code_points("".join(strings))

        in_block_powers, self._block_powers = _power_tables(1, len(points))
        self._inverse_in_block, self._inverse_block_powers = _power_tables(
            -1, len(points)
        )
        self._sums_in_block = points * in_block_powers[:, None, :]
        np.cumsum(self._sums_in_block, axis=2, out=self._sums_in_block)
        block_sums = self._sums_in_block[:, :, -1] % PRIME * self._block_powers % PRIME
        self._sums_before_block = np.cumsum(block_sums, axis=1) - block_sums

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return span hashes, one row per base. Each span must lie within its text."""
        global_start = self._origins + start
        block, offset = np.divmod(global_start, _BLOCK_SIZE)
        inverse_power = (
            self._inverse_block_powers[:, block]
            * self._inverse_in_block[:, offset]
            % PRIME
        )
        return (
            (self._prefix(global_start + length) + PRIME - self._prefix(global_start))
            * inverse_power
            % PRIME
        )

    def fingerprints(self) -> pa.Array:
        parts = np.vstack([self.lengths.astype(np.uint64), self.span(0, self.lengths)])
        return pa.array(
            [row.tobytes().hex() for row in parts.T.astype(">u4")], pa.string()
        )

    def room(self, start: np.ndarray) -> np.ndarray:
        """Return the number of characters from ``start`` to the end, or a negative value if it is out of bounds."""
        return np.where(start < 0, -1, self.lengths - start)

    def _prefix(self, length: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(length, _BLOCK_SIZE)
        partial_sum = (
            self._sums_in_block[:, block, offset] % PRIME * self._block_powers[:, block]
        )
        return (self._sums_before_block[:, block] + partial_sum) % PRIME


def fingerprint(text: Column | str) -> Column:
    """Return a text's length and hash as 32 hexadecimal digits. Equal texts have equal fingerprints."""
    return _apply_arrow_udf(
        lambda texts: PrefixHashes(texts).fingerprints(), "string", text
    )


def spans_equal(
    left: Column | str,
    left_start: Column | str,
    right: Column | str,
    right_start: Column | str,
    length: Column | str,
) -> Column:
    """Return whether two spans are equal. False if a start or length is null or negative, or a span is out of bounds."""

    def equal(left_texts, left_starts, right_texts, right_starts, lengths):
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        left_pos, right_pos, size = map(
            _to_int64_array, (left_starts, right_starts, lengths)
        )
        in_bounds = (size >= 0) & (
            size <= np.minimum(left_hashes.room(left_pos), right_hashes.room(right_pos))
        )
        return pa.array(
            in_bounds
            & (
                left_hashes.span(left_pos * in_bounds, size * in_bounds)
                == right_hashes.span(right_pos * in_bounds, size * in_bounds)
            ).all(0)
        )

    return _apply_arrow_udf(
        equal, "boolean", left, left_start, right, right_start, length
    )


def longest_common_extension(
    left: Column | str,
    left_start: Column | str,
    right: Column | str,
    right_start: Column | str,
) -> Column:
    """Return the match length of two texts from the given positions, or 0 if a position is null or out of bounds."""

    def extend(left_texts, left_starts, right_texts, right_starts):
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        left_pos, right_pos = _to_int64_array(left_starts), _to_int64_array(
            right_starts
        )
        max_length = np.minimum(
            left_hashes.room(left_pos), right_hashes.room(right_pos)
        ).clip(0)
        left_pos, right_pos = left_pos * (max_length > 0), right_pos * (max_length > 0)
        return pa.array(
            _longest_match_length(
                lambda size: left_hashes.span(left_pos, size)
                == right_hashes.span(right_pos, size),
                max_length,
            )
        )

    return _apply_arrow_udf(extend, "long", left, left_start, right, right_start)


def compare(left: Column | str, right: Column | str) -> Column:
    """Return a struct of both fingerprints, the ``common_prefix`` and ``common_suffix`` lengths, and ``likeness``.

    The suffix never overlaps the prefix, so all differences between two versions of a document lie between them.
    ``likeness`` is the fraction of the longer text they cover. It is 1 only for equal texts, including empty ones.
    """
    return _apply_arrow_udf(
        lambda left_texts, right_texts: _compare_prefix_and_suffix(
            PrefixHashes(left_texts), PrefixHashes(right_texts)
        ),
        _COMPARISON_SCHEMA,
        left,
        right,
    )


def compare_versions(
    df: DataFrame, text_col: str, version_cols: Collection[str]
) -> DataFrame:
    """Replace each of ``version_cols`` with its :func:`compare` result against ``text_col``, and drop ``text_col``.

    Other columns are preserved. Unlike repeated calls to :func:`compare`, this hashes the text once, and the executor
    does not buffer a copy of the rows while Python processes them.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = (
        df.withColumns(
            {name: lit(None).cast(_COMPARISON_SCHEMA) for name in version_cols}
        )
        .drop(text_col)
        .schema
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            pa.RecordBatch.from_struct_array(packed["row"]) for packed in batches
        ):
            original_hashes = PrefixHashes(batch[text_col])
            columns = {name: batch[name] for name in schema.names}
            yield pa.record_batch(
                columns
                | {
                    name: _compare_prefix_and_suffix(
                        original_hashes, PrefixHashes(batch[name])
                    )
                    for name in version_cols
                }
            )

    # Wrap rows in a struct, because Spark cannot otherwise pass columns with dots in their names.
    return df.select(struct("*").alias("row")).mapInArrow(compare_batches, schema)


def _compare_prefix_and_suffix(
    left: PrefixHashes, right: PrefixHashes
) -> pa.StructArray:
    min_length = np.minimum(left.lengths, right.lengths)
    max_length = np.maximum(left.lengths, right.lengths)
    prefix_length = _longest_match_length(
        lambda size: left.span(0, size) == right.span(0, size), min_length
    )
    suffix_length = _longest_match_length(
        lambda size: left.span(left.lengths - size, size)
        == right.span(right.lengths - size, size),
        min_length - prefix_length,
    )
    return to_struct_array(
        left_fingerprint=left.fingerprints(),
        right_fingerprint=right.fingerprints(),
        common_prefix=prefix_length,
        common_suffix=suffix_length,
        likeness=np.where(
            max_length > 0, (prefix_length + suffix_length) / max_length.clip(1), 1.0
        ),
    )


def _apply_arrow_udf(func, return_type: str, *columns: Column | str) -> Column:
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(func, return_type)(*columns)


def _to_int64_array(values: pa.Array) -> np.ndarray:
    return values.cast(pa.int64()).fill_null(-1).to_numpy()


def _longest_match_length(hashes_match, upper_bound: np.ndarray) -> np.ndarray:
    """Binary search for the largest length up to ``upper_bound`` at which the hashes match for all bases."""
    lower_bound = np.zeros_like(upper_bound)
    while (lower_bound < upper_bound).any():
        mid = (lower_bound + upper_bound + 1) // 2
        is_match = hashes_match(mid).all(axis=0)
        lower_bound = np.where(is_match, mid, lower_bound)
        upper_bound = np.where(is_match, upper_bound, mid - 1)
    return lower_bound


def _power_tables(sign: int, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the bases (of their inverses if ``sign`` is -1) for in-block offsets and for block starts."""

    def compute_powers(step: int, count: int) -> np.ndarray:
        table = np.ones((len(BASES), 1), np.uint64)
        while table.shape[1] < count:
            factors = np.array(
                [[pow(base, step * table.shape[1], PRIME)] for base in BASES], np.uint64
            )
            table = np.hstack([table, table * factors % PRIME])
        return table[:, :count]

    return compute_powers(sign, _BLOCK_SIZE), compute_powers(
        sign * _BLOCK_SIZE, num_blocks
    )
