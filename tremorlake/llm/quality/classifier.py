"""Train and apply the weakly supervised quality classifier.

Heuristic labeling functions vote on every document, and the distinct vote patterns are counted. A label model uses
those counts to estimate each function's reliability. Its posteriors are the soft labels for a logistic regression over
hashed features, which then scores every document, including those where the labeling functions abstain or conflict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from tremorlake.llm.arrays import to_list_array, to_struct_array
from tremorlake.llm.corpus import bounded_sample, limit_arrow_batch_size
from tremorlake.llm.quality.blocklist import EMPTY_BLOCKLIST, Blocklist
from tremorlake.llm.quality.label_model import LabelModel, sigmoid
from tremorlake.llm.quality.signals import (
    FEATURE_BITS,
    LABELING_FUNCTIONS,
    TextProfile,
    hashed_features,
    apply_labeling_functions,
)

_NUM_FEATURES = 1 << FEATURE_BITS
_WEIGHT_DECAY = 1e-5
_NUM_EPOCHS = 120


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: np.ndarray
    """One weight per hashed feature, followed by the intercept."""

    @classmethod
    def train(cls, docs: DataFrame, max_examples: int = 10_000) -> QualityClassifier:
        """Fit the label model on all documents and the scorer on a deterministic sample of at most ``max_examples``."""
        limit_arrow_batch_size(docs.sparkSession)

        @arrow_udf("binary")
        def compute_votes(texts: pa.Array) -> pa.Array:
            return pa.array(
                [row.tobytes() for row in apply_labeling_functions(TextProfile(texts))],
                pa.binary(),
            )

        # Safe to collect: there are at most 3 ** len(LABELING_FUNCTIONS) vote patterns, regardless of corpus size.
        patterns = (
            docs.select(compute_votes("text").alias("votes"))
            .groupBy("votes")
            .count()
            .collect()
        )
        counts = np.array([count for _, count in patterns], float)
        votes = np.frombuffer(b"".join(row.votes for row in patterns), np.int8).reshape(
            -1, len(LABELING_FUNCTIONS)
        )
        label_model = LabelModel.fit(votes, counts)

        sample = bounded_sample(
            docs.select("doc_id", "text"), max_examples, int(counts.sum())
        )
        examples = sample.mapInArrow(
            lambda batches: _build_training_examples(batches, label_model),
            "good double, features array<int>, values array<float>",
        )
        weight_rows = (
            examples.groupBy(lit("sample"))
            .applyInArrow(_fit_scorer, "weights array<double>")
            .collect()
        )
        return cls(
            label_model,
            (
                np.array(weight_rows[0].weights)
                if weight_rows
                else np.zeros(_NUM_FEATURES + 1)
            ),
        )

    def judge(
        self,
        text: Column | str,
        threshold: float = 0.5,
        blocked: Blocklist = EMPTY_BLOCKLIST,
    ) -> Column:
        """Classify a text, returning a struct of a ``keep`` flag, a ``score`` in [0, 1] and a ``blocked_words`` count.

        A text is kept if it scores at least ``threshold`` and is not rejected by the ``blocked`` blocklist (see
        :func:`~tremorlake.llm.quality.blocklist.learn_blocklist`). Null text or text with no words scores 0.
        """
        limit_arrow_batch_size(SparkSession.active())
        weights = self.weights

        @arrow_udf("keep boolean, score double, blocked_words long")
        def judge(texts: pa.Array) -> pa.Array:
            profile = TextProfile(texts)
            partial_logits = (
                np.bincount(rows, weights[cols] * values, len(texts))
                for rows, cols, values in hashed_features(profile)
            )
            score = sigmoid(weights[-1] + sum(partial_logits)) * (
                profile.words.counts > 0
            )
            hits, is_toxic = blocked.scan(profile.words)
            return to_struct_array(
                keep=(score >= threshold) & ~is_toxic, score=score, blocked_words=hits
            )

        return judge(text)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], label_model: LabelModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profile = TextProfile(batch["text"])
        text_ids, feature_ids, values = map(
            np.concatenate, zip(*hashed_features(profile))
        )
        unique_keys, inverse_indices = np.unique(
            text_ids * _NUM_FEATURES + feature_ids, return_inverse=True
        )
        offsets = np.searchsorted(
            unique_keys, np.arange(len(batch) + 1) * _NUM_FEATURES
        )
        yield pa.record_batch(
            {
                "good": label_model.posterior(apply_labeling_functions(profile)),
                "features": to_list_array(
                    offsets, (unique_keys % _NUM_FEATURES).astype(np.int32)
                ),
                "values": to_list_array(
                    offsets, np.bincount(inverse_indices, values).astype(np.float32)
                ),
            }
        )


def _fit_scorer(examples: pa.Table) -> pa.Table:
    """Fit a logistic regression on soft labels, using Adam with a learning rate that decays linearly to zero."""
    labels = examples["good"].to_numpy()
    features = examples["features"].combine_chunks()
    offsets = features.offsets.to_numpy()[:-1]
    lengths = features.value_lengths().to_numpy()
    indices = features.values.to_numpy().astype(np.int64)
    values = examples["values"].combine_chunks().values.to_numpy()
    weights, first_moment, second_moment = np.zeros((3, _NUM_FEATURES + 1))
    for epoch in range(1, _NUM_EPOCHS + 1):
        errors = (
            sigmoid(weights[-1] + np.add.reduceat(weights[indices] * values, offsets))
            - labels
        ) / len(labels)
        gradient = (
            np.bincount(indices, np.repeat(errors, lengths) * values, _NUM_FEATURES + 1)
            + _WEIGHT_DECAY * weights
        )
        gradient[-1] += errors.sum()
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        update = (
            first_moment
            / (1 - 0.8**epoch)
            / (np.sqrt(second_moment / (1 - 0.9**epoch)) + 1e-4)
        )
        weights -= (1 - epoch / _NUM_EPOCHS) * update
    return pa.table({"weights": [weights]})
