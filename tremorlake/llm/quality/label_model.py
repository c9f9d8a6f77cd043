"""Estimate labeling function accuracies from their agreement, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudocounts of (correct, incorrect) votes per labeling function, for good and bad texts. A heuristic rarely
# rejects a good text, but it detects only one kind of defect.
_PRIOR_ON_GOOD = (9.9, 0.1)
_PRIOR_ON_BAD = (1.0, 1.0)
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Binary (good/bad) label model that assumes non-abstaining votes are independent given the true label."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation, given the distinct rows of votes (1, -1 or 0) and their text counts."""
        prob_good = 0.25 ** (votes < 0).sum(axis=1)
        while True:
            model = cls(
                (counts @ prob_good + 1) / (counts.sum() + 2),
                _accuracy(votes, counts * prob_good, _PRIOR_ON_GOOD),
                _accuracy(-votes, counts * (1 - prob_good), _PRIOR_ON_BAD),
            )
            prev_prob_good = prob_good
            prob_good = model.posterior(votes)
            if np.allclose(prev_prob_good, prob_good, rtol=0, atol=_TOLERANCE):
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        positive_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        negative_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes > 0) @ positive_log_ratio
            + (votes < 0) @ negative_log_ratio
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _accuracy(
    votes: np.ndarray, weights: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (weights @ (votes > 0) + prior[0]) / (weights @ (votes != 0) + sum(prior))
