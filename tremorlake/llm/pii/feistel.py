"""A keyed permutation of mixed-radix numbers, represented as arrays of digits.

It uses a Feistel network: each round adds a hash of one half to the other half, digit by digit. Every digit stays
within its radix, so no cycle walking is needed. This is not a certified cipher such as FF1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat_ws,
    lit,
    pmod,
    sha2,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.llm.columns import let

_ROUNDS = 10


def shift_in_keyed_cycle(
    digits: Column, radices: Column, key: Column, direction: int
) -> Column:
    """Return the next (1) or previous (-1) number in a keyed cycle over all numbers with these radices.

    Encryption alone can map a number to itself. Encrypting, incrementing and then decrypting has no fixed points.
    """
    shifted = let(
        _feistel(digits, radices, key, 1),
        lambda encrypted: _increment_digits(encrypted, radices, direction),
    )
    return _feistel(shifted, radices, key, -1)


def _feistel(digits: Column, radices: Column, key: Column, direction: int) -> Column:
    mid = shiftright(size(radices), 1)

    def apply_round(state: Column, round_index: Column) -> Column:
        updates_left = round_index % 2 == 0
        other_half = when(updates_left, F.slice(state, mid + 1, mid + 1)).otherwise(
            F.slice(state, 1, mid)
        )

        def add_round_hash(seed: Column) -> Column:
            def update_digit(digit: Column, i: Column) -> Column:
                shifted = pmod(
                    digit + direction * pmod(xxhash64(seed, i), radices[i]), radices[i]
                )
                return when((i < mid) == updates_left, shifted).otherwise(digit)

            return transform(state, update_digit)

        return let(
            sha2(
                concat_ws(":", key, round_index, other_half.cast("array<string>")), 384
            ),
            add_round_hash,
        )

    rounds = lit(list(range(_ROUNDS))[::direction])
    return aggregate(rounds, digits.cast("array<long>"), apply_round)


def _increment_digits(digits: Column, radices: Column, sign: int) -> Column:
    """Add or subtract one from a little-endian mixed-radix number, wrapping on overflow or underflow."""
    absorbs_carry = zip_with(
        digits, radices, lambda digit, radix: (digit + sign).between(0, radix - 1)
    )

    def propagate_carry(carry_end: Column) -> Column:
        def update_digit(digit: Column, i: Column) -> Column:
            return when(
                (carry_end == 0) | (i < carry_end), pmod(digit + sign, radices[i])
            ).otherwise(digit)

        return transform(digits, update_digit)

    return let(array_position(absorbs_carry, True), propagate_carry)
