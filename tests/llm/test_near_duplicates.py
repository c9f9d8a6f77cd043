from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_component_ids,
    create_documents_df,
    generate_text,
    replace_words,
    words_of,
)
from tremorlake.llm.corpus import read_table
from tremorlake.llm.dedup.chosen_path import ChosenPath
from tremorlake.llm.dedup.documents import JaccardJoin
from tremorlake.llm.queries import near_duplicate_classes


def cluster_by_brute_force(texts: list[str]) -> list[tuple[int, int, int]]:
    words_by_doc = list(map(words_of, texts))
    shingles = [
        {
            hash(tuple(words[pos : pos + 5]))
            for pos in range(max(len(words) - 4, bool(words)))
        }
        for words in words_by_doc
    ]

    def are_near_duplicates(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return (
            texts[a] == texts[b]
            or 0 < 4 * (len(shingles[a]) + len(shingles[b]) - overlap) <= 5 * overlap
        )

    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if are_near_duplicates(*pair)
    ]
    return [
        (node, component_id, sum(node in pair for pair in edges))
        for node, component_id in enumerate(find_component_ids(len(texts), edges))
    ]


def test_sample_corpus_clusters_match_brute_force(spark, sample_folder):
    rows = read_table(spark, sample_folder, "documents").orderBy("doc_id").collect()
    assignments = cluster_by_brute_force([row.text for row in rows])
    expected = [
        (rows[node].doc_id, rows[component_id].doc_id, degree)
        for node, component_id, degree in assignments
    ]
    assert_same_rows(near_duplicate_classes(spark, sample_folder), expected)


def test_skewed_buckets_and_groups_split_into_blocks_match_brute_force(
    spark, configure
):
    configure("spark.tremorlake.broadcastBytes", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 70)
    sliding_window_words = generate_text(3, 400).split()
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 4)))
        for _ in range(90)
    ]
    texts += [
        f"{generate_text(seed, rng.randint(3, 60))} {passage}" for seed in range(10, 60)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 200])
        for start in range(0, 200, 15)
    ]
    texts += ["Two words", "two, WORDS!", "two words more", "...", "...", "!!!"]
    join = JaccardJoin(
        search=ChosenPath(0.8, bucket_limit=8, block_sets=16), block_texts=12
    )
    assert_same_rows(
        join.classes(create_documents_df(spark, enumerate(texts))),
        cluster_by_brute_force(texts),
    )


@pytest.mark.parametrize("recall", [0.7, 0.9999])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    base_texts = [generate_text(seed, 104) for seed in range(500)]
    texts = [" ".join(text.split()[:size]) for text in base_texts for size in (104, 84)]
    join = JaccardJoin(search=ChosenPath(0.8, recall=recall, bucket_limit=1))
    assert join.classes(create_documents_df(spark, enumerate(texts))).filter(
        "n_links = 1"
    ).count() >= recall * len(texts)


def test_higher_recall_requires_more_runs():
    assert (
        1
        == ChosenPath(1.0).runs
        < ChosenPath(0.8, recall=0.9).runs
        < ChosenPath(0.8).runs
        < ChosenPath(0.5).runs
    )


def test_keeps_one_row_per_cluster(spark, odd_docs, no_docs):
    expected = [
        row
        for row in collect_sorted_rows(odd_docs)
        if row[:2] not in [(2, ""), (None, None)]
    ]
    expected.remove(next(row for row in expected if row[:2] == (5, generate_text(2))))
    assert len(expected) == len(EDGE_CASE_ROWS) - 3
    assert_same_rows(JaccardJoin().keep_one(odd_docs), expected)
    assert JaccardJoin().classes(no_docs).collect() == []


def test_handles_duplicate_and_null_ids_within_cluster(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (None, text_a),
        (7, f"{text_a} a"),
        (7, f"{text_a} b"),
        (9, f"{text_a} a"),
        (None, text_b),
        (None, f"{text_b} a"),
    ]
    assert_same_rows(
        JaccardJoin().keep_one(create_documents_df(spark, rows)).select("doc_id"),
        [(7,), (None,)],
    )
