from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tremorlake.llm.arrays import sizes_to_offsets
from tremorlake.llm.language import LanguageModel, viterbi
from tremorlake.llm.queries import language_predictions

TRAINING_SAMPLES = [
    (
        "en",
        "the weather is fine and the children are playing with their friends in the garden behind the house",
    ),
    (
        "de",
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten hinter dem großen Haus",
    ),
    ("ru", "погода хорошая и дети играют со своими друзьями в саду за домом"),
    ("zh", "天气很好孩子们在花园里玩"),
    ("en", None),
    (None, "words without a label teach nothing"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.learn(
        create_documents_df(spark, TRAINING_SAMPLES, "lang string, text string")
    )


def identify(spark, model, text, **options):
    return (
        create_documents_df(spark, [(1, text)])
        .select(model.identify("text", **options))
        .first()[0]
    )


def test_viterbi_finds_optimal_path():
    offsets = sizes_to_offsets([0, 1, 6, 3, 0, 6, 5, 2] * 4)
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    path = viterbi(scores, offsets, penalty=0.7)
    for start, end in pairwise(offsets):

        def score_path(states, emissions=scores[start:end]):
            return sum(row[state] for row, state in zip(emissions, states)) - 0.7 * sum(
                a != b for a, b in pairwise(states)
            )

        assert score_path(path[start:end]) == pytest.approx(
            max(map(score_path, product(range(3), repeat=end - start)))
        )


def test_segments_mixed_language_text_into_spans(spark, model):
    german = "die Kinder spielen mit ihren Freunden im großen Haus"
    parts = ["The children are playing with their friends", german, "щука"]
    text = f"👋 {parts[0]}, 42; {parts[1]}: {parts[2]}!"
    prediction = identify(spark, model, text)
    assert [(text[start:end], lang) for start, end, lang in prediction.spans] == list(
        zip(parts, ["en", "de", "ru"])
    )
    assert prediction.lang == "de" and prediction.score == pytest.approx(
        44 / 85, abs=0.01
    )


def test_switch_penalty_prevents_split_on_single_loanword(spark, model):
    text = "the children are playing schön with their friends"
    assert [span.lang for span in identify(spark, model, text).spans] == ["en"]
    assert [
        span.lang for span in identify(spark, model, text, switch_penalty=0.5).spans
    ] == ["en", "de", "en"]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    assert (
        identify(spark, model, "龍鳳").lang,
        identify(spark, model, "фэщ").lang,
    ) == ("zh", "ru")
    unknown_script = identify(spark, model, "καλημέρα")
    assert unknown_script.lang in model.languages and unknown_script.score < 0.9


def test_handles_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    rows = odd_docs.select("text", model.identify("text")).collect()
    assert model.languages == ["de", "en", "ru", "zh"] and len(rows) == len(
        EDGE_CASE_ROWS
    )
    for text, prediction in rows:
        assert (
            prediction.lang in model.languages
            if any(map(str.isalpha, text or ""))
            else prediction == ("und", 0, [])
        )
    untrained_model = LanguageModel.learn(no_docs.withColumn("lang", lit("en")))
    assert {
        prediction.lang
        for (prediction,) in odd_docs.select(untrained_model.identify("text")).collect()
    } == {"und"}
    empty_text_model = LanguageModel.learn(
        odd_docs.filter("doc_id IN (1, 2)").withColumn("lang", lit("en"))
    )
    assert (
        empty_text_model.languages == ["en"]
        and no_docs.select(empty_text_model.identify("text")).collect() == []
    )


def test_accuracy_on_held_out_documents(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        language_predictions(spark, sample_folder)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 250 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
