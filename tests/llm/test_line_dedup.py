from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import find_component_ids, create_documents_df, generate_text
from tremorlake.llm.dedup.edit_distance import is_within_edit_distance
from tremorlake.llm.dedup.lines import LineDedup
from tremorlake.llm.dedup.templates import (
    segment_keys_at_boundaries,
    choose_segment_boundaries,
)
from tremorlake.llm.dedup.tiles import map_tiles


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (right_char != left_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(line: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt a line with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice(["", "é", "𝄞" + line[pos]]) + line[pos + 1 :]
    return line.strip()


@settings(max_examples=1500, deadline=None)
@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 2, 3, 5])
def test_finds_all_pairs_within_edit_threshold(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [generate_text(seed)[: rng.randint(40, 70)].strip() for seed in range(600)]
    pairs = [
        (line, add_typos(line, max_edits + rng.randint(0, 1), rng)) for line in lines
    ]
    actual_df = LineDedup(max_edits).report(
        create_documents_df(spark, enumerate(map("\n".join, pairs)))
    )
    expected = [int(edit_distance(*pair) <= max_edits) for pair in pairs]
    assert_same_rows(actual_df.select("doc_id", "n_removed"), enumerate(expected))


def test_short_lines_allow_one_edit_per_ten_characters(spark):
    rng = random.Random(6)
    lines = [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in range(14, 38)
        for _ in range(60)
    ]
    pairs = [(line, add_typos(line, rng.randint(1, 4), rng)) for line in lines]
    min_lengths = [min(map(len, pair)) for pair in pairs]
    edit_limits = [
        min(length // 10, 3) if length >= 16 else 0 for length in min_lengths
    ]
    expected = [
        int(edit_distance(*pair) <= max_edits)
        for pair, max_edits in zip(pairs, edit_limits)
    ]
    assert {length for length, removed in zip(min_lengths, expected) if removed} >= set(
        range(16, 36)
    )
    actual_df = LineDedup().report(
        create_documents_df(spark, enumerate(map("\n".join, pairs)))
    )
    assert_same_rows(actual_df.select("doc_id", "n_removed"), enumerate(expected))


def test_skewed_template_split_into_blocks_matches_brute_force(spark, configure):
    configure("spark.tremorlake.broadcastBytes", 0)
    rng = random.Random(4)
    lines = [
        f"This page was served to the visitor number {rng.randrange(10**7)}"
        for _ in range(70)
    ]
    lines += rng.choices(lines, k=30)
    edges = [
        (a, b)
        for a, b in combinations(range(100), 2)
        if edit_distance(lines[a][43:], lines[b][43:]) <= 3
    ]
    component_ids = find_component_ids(100, edges)
    docs = create_documents_df(
        spark, [(n, "\n".join(lines[n : n + 4])) for n in range(0, 100, 4)]
    )
    expected = [
        (n, "\n".join(lines[i] for i in range(n, n + 4) if component_ids[i] == i))
        for n in range(0, 100, 4)
    ]
    assert 20 < len(set(component_ids)) < 70
    assert_same_rows(
        LineDedup(block_lines=9).report(docs).select("doc_id", "text"), expected
    )


def generate_log_lines(count: int, rng: random.Random) -> list[str]:
    """Generate synthetic log lines from a single template with variable-length fields."""
    template = "The gateway has handed request {:x} over to worker {:x} and closed the connection afterwards"
    return [
        template.format(rng.getrandbits(rng.choice([48, 56, 64])), rng.getrandbits(48))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "cuts", [[0], [0, 7], [0, 1, 2, 3], [0, 4, 9, 11], [0, 3, 30, 40]]
)
def test_similar_short_lines_share_segment_key_for_any_boundaries(spark, cuts):
    rng = random.Random(len(cuts))
    lines = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 16)))
        for _ in range(2000)
    ]
    pairs = [
        (line, add_typos(f"{line}$", len(cuts) - 1, rng).rstrip("$")) for line in lines
    ]
    pairs = [pair for pair in pairs if edit_distance(*pair) < len(cuts)]
    lines_df = create_documents_df(
        spark,
        [(line, cuts) for pair in pairs for line in pair],
        "line string, cuts array<int>",
    )
    keys = {
        row.line: row
        for row in lines_df.select(
            "line", *segment_keys_at_boundaries(len(cuts))
        ).collect()
    }
    assert all(
        set(keys[a].indexed) & {*keys[b].indexed, *keys[b].probed} for a, b in pairs
    )


def test_low_variation_lines_are_not_resegmented():
    assert (
        choose_segment_boundaries(
            [f"You are reading page {number} of the archive" for number in range(99)], 4
        )
        is None
    )
    assert choose_segment_boundaries(["A single line"], 4) is None


def test_template_with_outliers_splits_into_small_buckets_without_losing_matches(
    spark, any_limits, monkeypatch
):
    rng, max_bucket_sizes = random.Random(5), []
    lines = generate_log_lines(400, rng)
    lines += [add_typos(line, rng.randint(1, 4), rng) for line in lines[:120]]

    def map_tiles_spy(members_df, *args):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return map_tiles(members_df, *args)

    monkeypatch.setattr("tremorlake.llm.dedup.lines.map_tiles", map_tiles_spy)
    actual_df = LineDedup(block_lines=30).report(
        create_documents_df(spark, enumerate(lines))
    )
    expected = [0] * 400 + [
        int(edit_distance(*pair) <= 3) for pair in zip(lines, lines[400:])
    ]
    assert_same_rows(actual_df.select("doc_id", "n_removed"), enumerate(expected))
    assert max_bucket_sizes[0] <= 30


def test_keeps_first_line_per_cluster(spark):
    long_line = generate_text(1, 3000)
    rows = [
        (None, "Share this page\nOnly in the document without an id"),
        (3, f"Yes.\n\n  Share this page\r\nShare this cage\n#{long_line[1:-1]}#\n"),
        (2, f"Share this page\nYes.\n\nShare this page\n{long_line}"),
        (4, "Share this page\n" * 20_000),
        (5, None),
    ]
    expected = [
        (None, "Only in the document without an id", 2, 1),
        (3, "\nShare this cage\n", 6, 3),
        (2, f"Share this page\nYes.\n\n{long_line}", 5, 1),
        (4, "", 20_001, 20_000),
        (5, None, 0, 0),
    ]
    assert_same_rows(LineDedup().report(create_documents_df(spark, rows)), expected)
    assert_same_rows(
        LineDedup().clean(create_documents_df(spark, rows)),
        [row[:2] for row in expected if row[0] != 4],
    )


def test_removes_short_exact_duplicates_and_preserves_blank_lines(spark):
    rows = [
        (1, "Top.\n\nx\n \t\r\nx"),
        (2, " Top.\r\n\nTip.\n \t\r\ny"),
        (3, "Buy it.\n" * 200 + "Bye."),
    ]
    expected = [
        (1, "Top.\n\nx\n \t\r", 5, 1),
        (2, "\nTip.\n \t\r\ny", 5, 1),
        (3, "Buy it.\nBye.", 201, 199),
    ]
    assert_same_rows(LineDedup().report(create_documents_df(spark, rows)), expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(LineDedup().clean(odd_docs), collect_sorted_rows(odd_docs))
    assert LineDedup().report(no_docs).collect() == []
