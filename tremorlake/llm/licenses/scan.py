"""Detect licences in text, in a single pass with no shuffle.

Rules are prefiltered by keyword, so most texts never need to be matched against a rule's regular expression.
Positions are zero-based word indices. A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    exists,
    expr,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tremorlake.llm.columns import let
from tremorlake.llm.corpus import text_or_empty
from tremorlake.llm.licenses.rules import RULES, Rule

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches the position marker that precedes each word in an indexed text.
_WORD_INDEX_PATTERN = r"(?:<\d+>)"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``base_matches`` and ``detections`` for each document.

    Both arrays hold ``(first_word, last_word, priority, label, confidence)`` structs sorted by position, and are empty
    for null or empty text. ``base_matches`` contains every match of a base rule. ``detections`` contains the matches of
    all rules after resolving overlaps in two steps: drop matches contained in another match, then drop those that
    overlap a match of an earlier rule. For identical spans, the earliest rule takes precedence.
    """
    words = array_remove(split(lower(text_or_empty()), _WORD_SEPARATOR_PATTERN), "")
    keywords = expr(
        _to_sql_array(sorted({keyword for rule in rules for keyword in rule.keywords}))
    )
    rule_array = expr(
        f"array({', '.join(_rule_to_sql_struct(rule, priority) for priority, rule in enumerate(rules))})"
    )

    def prefilter_rules(hits: Column) -> Column:
        return F.filter(
            rule_array,
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(hits, word)
            ),
        )

    candidate_rules = let(array_intersect("words", keywords), prefilter_rules)
    matched_docs = docs.select("doc_id", words.alias("words")).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        let(
            candidate_rules, lambda candidates: _find_matches(col("words"), candidates)
        ).alias("matches"),
    )
    base_priorities = [priority for priority, rule in enumerate(rules) if rule.is_base]
    return matched_docs.select(
        "doc_id",
        "n_words",
        F.filter(
            "matches", lambda match: match["priority"].isin(base_priorities)
        ).alias("base_matches"),
        let(col("matches"), _resolve_overlaps).alias("detections"),
    )


def _to_sql_array(words: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, words))})"


def _rule_to_sql_struct(rule: Rule, priority: int) -> str:
    body = rule.pattern.replace(" ", _WORD_INDEX_PATTERN).replace(r"\S", "[^<>]")
    pattern = f"{_WORD_INDEX_PATTERN}(?:{body})(?=<|\\z)"
    fields = f"{priority} AS priority, {rule.label!r} AS label, {rule.confidence}D AS confidence"
    return f"struct({fields}, {_to_sql_array(rule.keywords)} AS keywords, {pattern!r} AS pattern)"


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by start position, then by descending length, then by priority."""
    # Prefix each word with its index (<0>the<1>mit<2>license) so positions can be parsed from the matched text.
    indexed_text = array_join(
        transform(words, lambda word, i: concat(lit("<"), i, lit(">"), word)), ""
    )

    def match_rule(text: Column, rule: Column) -> Column:
        def parse_match(matched_text: Column) -> Column:
            first = regexp_extract(matched_text, r"^<(\d+)", 1).cast("long")
            last = regexp_extract(matched_text, r"<(\d+)>[^<]*\z", 1).cast("long")
            rule_fields = (
                rule[field].alias(field)
                for field in ("priority", "label", "confidence")
            )
            match = struct(
                first.alias("first_word"), last.alias("last_word"), *rule_fields
            )
            return struct(
                first.alias("first"), (-last).alias("longest"), match.alias("match")
            )

        return transform(regexp_extract_all(text, rule["pattern"], 0), parse_match)

    matches = let(
        when(size(rules) > 0, indexed_text),
        lambda text: transform(rules, lambda rule: match_rule(text, rule)),
    )
    return sort_array(flatten(matches))["match"]


def _resolve_overlaps(matches: Column) -> Column:
    def contains(other: Column, match: Column) -> Column:
        return (other["first_word"] < match["first_word"]) & (
            other["last_word"] >= match["last_word"]
        )

    def takes_precedence(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            other["last_word"] >= match["first_word"]
        )
        return overlaps & (other["priority"] < match["priority"])

    def is_first_at_position(match: Column, i: Column) -> Column:
        return ~get(matches, i - 1)["first_word"].eqNullSafe(match["first_word"])

    return _suppress(
        _suppress(F.filter(matches, is_first_at_position), contains), takes_precedence
    )


def _suppress(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each match for which ``suppresses(other, match)`` is true for some overlapping match.

    Matches are sorted and have distinct start positions, so the longest span bounds how many neighbours can overlap.
    """

    def drop_suppressed(spans: Column, radius: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            neighbours = F.slice(
                spans, greatest(i - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(neighbours, lambda other: suppresses(other, match))

        return F.filter(spans, should_keep)

    def get_search_radius(spans: Column) -> Column:
        return array_max(
            transform(spans, lambda match: match["last_word"] - match["first_word"])
        ).cast("int")

    return let(
        matches,
        lambda spans: let(
            get_search_radius(spans), lambda radius: drop_suppressed(spans, radius)
        ),
    )
