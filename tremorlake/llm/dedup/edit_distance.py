"""Check whether two strings are within a given Levenshtein distance."""

from __future__ import annotations

from os.path import commonprefix


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether two strings differ by at most ``max_edits`` character insertions, deletions and substitutions.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). Integer bit vectors hold the deltas
    between the ``2 * max_edits + 1`` relevant cells of a column, and the band shifts down one row per column.
    """
    length_diff = len(left) - len(right)
    if abs(length_diff) > max_edits:
        return False
    for _ in ("beginning", "end"):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]

    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    row_chars = [None] * max_edits + list(left)
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    distance = abs(length_diff)
    for column, char in enumerate(right):
        matches = sum(
            1 << bit
            for bit, row_char in enumerate(row_chars[column : column + width])
            if row_char == char
        )
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        # Track the distance along the diagonal that ends in the final cell, where it never decreases.
        distance += not diag_zero >> (max_edits + length_diff) & 1
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_shifted = diag_zero >> 1
        vert_pos = (horiz_neg | ~(diag_shifted | horiz_pos)) & band_mask
        vert_neg = diag_shifted & horiz_pos
    return True
