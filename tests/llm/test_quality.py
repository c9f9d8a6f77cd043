from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)
from tremorlake.llm.corpus import bounded_sample, read_table
from tremorlake.llm.quality.blocklist import learn_blocklist
from tremorlake.llm.quality.classifier import QualityClassifier
from tremorlake.llm.quality.label_model import LabelModel
from tremorlake.llm.queries import quality_scores
from tremorlake.llm.words import Words


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.8, 0.97])
    accuracy_on_bad = np.array([0.6, 0.9, 0.75, 0.85, 0.3])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.015
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good[:, 0])
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good[:, 0])
        > majority_vote_accuracy
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    labels = read_table(spark, sample_folder, "labels")
    classifier = QualityClassifier.train(
        docs.join(labels, "doc_id", "left_anti"), max_examples=400
    )
    rows = (
        docs.join(labels, "doc_id")
        .select("quality", classifier.judge("text")["keep"])
        .collect()
    )
    assert np.mean([keep for quality, keep in rows if quality]) > 0.99
    assert np.mean([keep for quality, keep in rows if not quality]) < 0.1


def test_classifier_keeps_all_documents_in_clean_corpus(spark):
    docs = create_documents_df(
        spark, [(seed, generate_text(seed, 1 + seed * 3)) for seed in range(150)]
    )
    assert (
        docs.filter(QualityClassifier.train(docs).judge("text")["keep"]).count() == 150
    )


def test_learned_blocklist_rejects_labeled_and_unlabeled_toxic_documents(spark):
    # "zorg" and "blarn" are placeholders for toxic words.
    rows = [
        (
            seed,
            f"{generate_text(seed)} Zorg, blarn." if seed < 10 else generate_text(seed),
        )
        for seed in range(60)
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            (60, f"Zorg {generate_text(60)} zorg."),
            (61, f"{generate_text(61)} Blarn."),
        ],
    )
    labels = create_documents_df(
        spark,
        [*((n, int(n < 10)) for n in range(60)), (None, 1), (61, None)],
        "doc_id long, toxic int",
    )
    blocklist = learn_blocklist(docs, labels)
    rejected_df = docs.filter(
        ~QualityClassifier.train(docs).judge("text", blocked=blocklist)["keep"]
    )
    assert len(blocklist) == 2 and sorted(
        row.doc_id for row in rejected_df.collect()
    ) == [*range(10), 60]
    assert len(learn_blocklist(docs, labels.limit(0))) == 0


def test_blocklist_tolerates_label_noise_and_sparse_hits_in_long_texts(spark):
    # "zorg" and "blarn" are placeholders for toxic words. Five of the 30 texts containing them are mislabeled as non-toxic.
    rows = [
        (
            seed,
            (
                f"{generate_text(seed)} Zorg, blarn, zorg."
                if seed < 30
                else generate_text(seed)
            ),
        )
        for seed in range(400)
    ]
    labels = create_documents_df(
        spark, [(seed, int(seed < 25)) for seed in range(400)], "doc_id long, toxic int"
    )
    blocklist = learn_blocklist(create_documents_df(spark, rows), labels)
    texts = [
        f"Blarn {generate_text(500)} zorg blarn.",
        f"Blarn {generate_text(501, 20_000)} zorg blarn.",
        "Zorg.",
        "",
        None,
    ]
    hits, is_abusive = blocklist.scan(Words(pa.array(texts)))
    assert len(blocklist) == 2 and hits.tolist() == [3, 3, 1, 0, 0]
    assert is_abusive.tolist() == [True, False, False, False, False]


def test_blocklist_is_accurate_on_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64("doc_id"), 4) == 0
    test_set = docs.join(
        labels.filter(is_held_out).filter("quality = 1"), "doc_id"
    ).toArrow()
    _, is_abusive = learn_blocklist(docs, labels.filter(~is_held_out)).scan(
        Words(test_set["text"])
    )
    is_toxic = test_set["toxic"].to_numpy() == 1
    assert is_abusive[is_toxic].mean() > 0.85 and is_abusive[~is_toxic].mean() < 0.005


def test_quality_scores_keep_clean_documents_in_sample_corpus(spark, sample_folder):
    rows = (
        quality_scores(spark, sample_folder)
        .join(read_table(spark, sample_folder, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.keep for row in rows if row.quality and not row.toxic]) > 0.99
    assert np.mean([row.keep for row in rows if not row.quality]) < 0.05


def test_classifier_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    rows = odd_docs.select(
        "text", QualityClassifier.train(odd_docs).judge("text")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= prediction.score <= 1 for _, prediction in rows
    )
    assert all(
        prediction == (False, 0, 0) for text, prediction in rows if not words_of(text)
    )
    assert all(
        prediction.keep for text, prediction in rows if len(words_of(text)) >= 60
    )
    assert (
        no_docs.select(QualityClassifier.train(no_docs).judge("text")).collect() == []
    )


def test_sample_is_bounded_and_deterministic(spark):
    df = spark.range(5000).selectExpr("if(id < 1500, 0, id) AS id")
    sample = collect_sorted_rows(bounded_sample(df, 100, 5000))
    assert len(set(sample)) == 100 and sample == collect_sorted_rows(
        bounded_sample(df.repartition(3), 100, 5000)
    )
