from __future__ import annotations

import random
from os.path import commonprefix

from pyspark.sql.functions import col, lit, substring

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tremorlake.llm.fingerprints import (
    BASES,
    PRIME,
    longest_common_extension,
    compare,
    compare_versions,
    fingerprint,
    spans_equal,
)


def compute_horner_fingerprint(text: str | None) -> str:
    hashes = [0] * len(BASES)
    for character in reversed(text or ""):
        hashes = [
            (value + ord(character)) * base % PRIME
            for value, base in zip(hashes, BASES)
        ]
    return "".join(f"{value:08x}" for value in (len(text or ""), *hashes))


def test_fingerprint_matches_polynomial_hash_of_full_text(odd_docs, no_docs):
    expected = [
        (doc_id, compute_horner_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(odd_docs.select("doc_id", fingerprint("text")), expected)
    assert no_docs.select(fingerprint("text")).collect() == []


def test_max_code_point_does_not_overflow(spark):
    text = "\U0010ffff" * 5000
    assert create_documents_df(spark, [(1, text)]).select(fingerprint("text")).first()[
        0
    ] == compute_horner_fingerprint(text)


def test_span_equality_and_longest_common_extension_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], []
    for case_id in range(300):
        left, right = (
            "".join(rng.choices("a𝄞", [200, 1], k=rng.choice([0, 3, 90, 2500])))
            for _ in "lr"
        )
        left_start = rng.randint(-1, len(left) + 1)
        right_start = rng.randint(-1, len(right) + 1)
        size = rng.randint(-1, 60)
        max_size = (
            min(len(left) - left_start, len(right) - right_start)
            if min(left_start, right_start) >= 0
            else -1
        )
        is_equal = (
            0 <= size <= max_size
            and left[left_start : left_start + size]
            == right[right_start : right_start + size]
        )
        rows.append((case_id, left, left_start, right, right_start, size))
        expected.append(
            (
                case_id,
                is_equal,
                (
                    len(commonprefix([left[left_start:], right[right_start:]]))
                    if max_size > 0
                    else 0
                ),
            )
        )
    pairs_df = create_documents_df(
        spark,
        [*rows, (-1, *[None] * 5)],
        "n int, a string, i int, b string, j long, size int",
    )
    actual_df = pairs_df.select(
        "n",
        spans_equal("a", "i", "b", "j", "size"),
        longest_common_extension("a", "i", "b", "j"),
    )
    assert_same_rows(actual_df, [*expected, (-1, False, 0)])


def test_compare_reports_common_prefix_and_suffix(spark):
    long_text = generate_text(1, 5000)
    size = len(long_text)
    cases = [
        ("one cat here", "one dog here", 4, 5, 0.75),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        (None, "", 0, 0, 1.0),
        ("text", None, 0, 0, 0.0),
        (
            long_text,
            long_text[:9000] + "#" + long_text[9001:],
            9000,
            size - 9001,
            (size - 1) / size,
        ),
    ]
    pairs_df = create_documents_df(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    actual_df = pairs_df.select(compare("a", "b").alias("found")).select("found.*")
    assert_same_rows(
        actual_df,
        [
            (
                compute_horner_fingerprint(left),
                compute_horner_fingerprint(right),
                *metrics,
            )
            for left, right, *metrics in cases
        ],
    )


def test_compare_versions_matches_pairwise_compare_and_preserves_other_columns(
    odd_docs, no_docs
):
    versions = {
        "cut": substring("text", 2, 100),
        "same": col("text"),
        "gone": lit(None).cast("string"),
    }
    versions_df = odd_docs.withColumns(versions)
    expected_df = versions_df.withColumns(
        {name: compare("text", name) for name in versions}
    ).drop("text")
    actual_df = compare_versions(versions_df, "text", list(versions))
    assert actual_df.columns == expected_df.columns
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert (
        compare_versions(
            no_docs.withColumns(versions), "text", list(versions)
        ).collect()
        == []
    )
