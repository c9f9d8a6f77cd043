from __future__ import annotations

import random
import re

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tremorlake.llm.corpus import read_table
from tremorlake.llm.licenses.rules import RULES, Rule
from tremorlake.llm.licenses.scan import scan_licenses
from tremorlake.llm.queries import BASE_LICENSE_NAMES_SQL, license_scan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC-BY-NC-SA, or else cc by": ["cc-by-nc-sa", "cc-by"],
    "// SPDX-License-Identifier: MIT\n// License text follows": ["mit"],
    "GNU Lesser General Public License v2.1; see https://apache.org/licenses/LICENSE-2.0": [
        "lgpl-2.1",
        "apache-2.0",
    ],
    "© 2020. ALL RIGHTS RESERVED. TOUS DROITS RÉSERVÉS.": ["all-rights-reserved"] * 2,
    "Kaffee mit Milch, a permit license, an acc by the door, apache licenseé": [],
}


def generate_rule_examples(rule: Rule) -> list[str]:
    examples = []

    @settings(
        max_examples=4,
        derandomize=True,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(rule.pattern.replace(r"\S", "[a-z]"), fullmatch=True))
    def collect(text):
        examples.append(text)

    collect()
    return examples


def detect_by_brute_force(text: str) -> list[tuple[int, int, int]]:
    """Apply every rule to normalised text without keyword prefiltering, then resolve overlapping matches pairwise."""
    matches = [
        (text.count(" ", 0, match.start()), text.count(" ", 0, match.end()), priority)
        for priority, rule in enumerate(RULES)
        for match in re.finditer(rf"(?<!\S)(?:{rule.pattern})(?!\S)", text)
    ]

    def is_subsumed(inner, outer):
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    candidates = [
        inner
        for inner in matches
        if not any(is_subsumed(inner, outer) for outer in matches)
    ]
    return sorted(
        a
        for a in candidates
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in candidates)
    )


def test_assigns_most_specific_label_to_notices(spark):
    actual_df = scan_licenses(create_documents_df(spark, enumerate(NOTICES))).select(
        "doc_id", "detections.label"
    )
    assert_same_rows(actual_df, enumerate(NOTICES.values()))


def test_individual_and_concatenated_rule_examples_match_brute_force(spark):
    examples = [text for rule in RULES for text in generate_rule_examples(rule)]
    rng = random.Random(1)
    fragments = [text for text in examples if text.count(" ") < 4] + [
        "license",
        "gnu",
        "version 3",
        "nc",
        "2 0",
    ] * 20
    texts = examples + [" ".join(rng.choices(fragments, k=12)) for _ in range(150)]
    rows = scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    assert len(RULES) >= 200 and len(rows) == len(texts)
    for row in rows:
        assert (
            [tuple(detection)[:3] for detection in row.detections]
            == detect_by_brute_force(texts[row.doc_id])
            != []
        )


@pytest.mark.parametrize(
    "pattern", ["gplv?3", "mit|bsd license", "(mit license)", "non ?commercial"]
)
def test_rejects_rule_without_prefilter_keyword(no_docs, pattern):
    with pytest.raises(ValueError, match="plain word"):
        scan_licenses(no_docs, [Rule("any", pattern, 1.0)])


def test_base_license_names_match_reference_sql(spark, sample_folder, tmp_path):
    texts = [
        *NOTICES,
        "cc by " * 20_000,
        "MIT\x7fLicense_mit license mİt license",
        "x<1>cc<2>by<3>",
    ]
    sample_df = read_table(spark, sample_folder, "documents").select("doc_id", "text")
    docs = sample_df.unionByName(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 5000)])
    )
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        expected = conn.sql(BASE_LICENSE_NAMES_SQL).to_arrow_table()
    actual_df = license_scan(spark, str(tmp_path))
    actual_table = actual_df.toArrow()
    assert_same_table(actual_table.select(expected.column_names), expected)
    for row in actual_table.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])
    assert not re.search(
        "Python|Arrow|Exchange",
        actual_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).collect() == []
