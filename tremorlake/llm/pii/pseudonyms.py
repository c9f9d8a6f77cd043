"""Replace PII with keyed, format-preserving pseudonyms, in a single pass with no shuffle.

A pseudonym depends only on the value and the key, so equal values stay linkable across documents and runs, distinct
values stay distinct, and no lookup table is stored. Anyone with the key can restore the original values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tremorlake.llm.columns import interleave, let
from tremorlake.llm.pii.feistel import shift_in_keyed_cycle
from tremorlake.llm.pii.formats import FORMATS, Format


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_replaced`` and ``pseudonyms`` for each document.

    ``pseudonyms`` is an array of ``(kind, value)`` structs. Every valid value is changed. Candidates that fail
    validation, such as a number with a wrong check digit or February 30, are left unchanged, as is all other text.
    Null text stays null and has no pseudonyms.

    A hash of the key appears in the query plan, so protect event logs as you would the key itself.
    """
    rewritten = docs.select(
        "doc_id", _rewrite(col("text"), key, formats, 1).alias("result")
    )
    pseudonyms = coalesce("result.replacements", array())
    return rewritten.select(
        "doc_id",
        "result.text",
        size(pseudonyms).cast("long").alias("n_replaced"),
        pseudonyms.alias("pseudonyms"),
    )


def restore(text: Column, key: str, formats: Sequence[Format] = FORMATS) -> Column:
    """Reverse :func:`pseudonymize` to recover the original text, given the same key and formats."""
    return _rewrite(text, key, formats, -1)["text"]


def _rewrite(
    text: Column, key: str, formats: Sequence[Format], direction: int
) -> Column:
    # A match must not be adjacent to letters or digits, except that a time may follow a date.
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
    key_hash = hashlib.sha256(key.encode()).hexdigest()
    candidates = regexp_extract_all(text, lit(pattern), 0)

    def substitute(values: Column) -> Column:
        new_text = when(
            size(values) > 0, interleave(split(text, pattern), values["value"])
        ).otherwise(text)
        replacements = F.filter(values, lambda value: value["kind"].isNotNull())
        return struct(new_text.alias("text"), replacements.alias("replacements"))

    return let(
        transform(
            candidates,
            lambda value: _replace_candidate(value, key_hash, formats, direction),
        ),
        substitute,
    )


def _replace_candidate(
    value: Column, key_hash: str, formats: Sequence[Format], direction: int
) -> Column:
    """Return a candidate's ``kind`` and replacement ``value``, or a null kind and the original value if invalid."""

    def build_replacement(format_index: Column) -> Column:
        def dispatch(selector: Callable[[Format], Column | str]) -> Column:
            return coalesce(
                *(
                    when(format_index == i, selector(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: fmt.kind)

        def permute_digits(encoded: Column) -> Column:
            key = concat_ws(":", lit(key_hash), kind, size(encoded))
            return let(
                encoded["radix"],
                lambda radices: shift_in_keyed_cycle(
                    encoded["digit"], radices, key, direction
                ),
            )

        digits = let(dispatch(lambda fmt: fmt.read(value)), permute_digits)
        replacement = let(
            digits,
            lambda new_digits: dispatch(lambda fmt: fmt.write(value, new_digits)),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(replacement).alias("value"),
        )

    format_checks = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
        for fmt in formats
    )
    return let(
        coalesce(*(when(is_valid, i) for i, is_valid in enumerate(format_checks))),
        build_replacement,
    )
