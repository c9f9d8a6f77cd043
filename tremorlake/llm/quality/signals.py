"""Text quality signals: heuristic labeling function votes and hashed features for the linear classifier."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa

from tremorlake.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, mark_run_starts
from tremorlake.llm.words import Words, map_code_points, masked_hashes

FEATURE_BITS = 16
# Added to the word count when normalising feature counts, so that short texts provide only weak evidence.
_SMOOTHING_WORDS = 20


class CharClass(IntEnum):
    SPACE, LOWER, UPPER, DIGIT, STOP, SHOUT, PUNCTUATION, SYMBOL = range(8)


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if character.isspace():
        return CharClass.SPACE
    if category[0] in "LMN":
        return (
            CharClass.UPPER
            if character.isupper()
            else CharClass.DIGIT if category[0] == "N" else CharClass.LOWER
        )
    if character in ".,;:?!。、，؟،।":
        return CharClass.SHOUT if character == "!" else CharClass.STOP
    return (
        CharClass.PUNCTUATION
        if character in "'\"" or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else CharClass.SYMBOL
    )


class TextProfile:
    """Character and word statistics for a batch of texts. Each method returns one value per text.

    ``stutters`` flags words equal to the previous word, and ``echoes`` flags words that start a trigram already
    seen in the same text. ``visible`` counts non-whitespace characters.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        self.text_of = words.text_of
        self.word_lengths = words.ends - words.starts
        self.kinds = map_code_points(words.points, _classify_char, np.uint8)
        starts = words.text_starts[:-1]
        self._characters = [
            np.add.reduceat(self.kinds == char_class.value, starts, dtype=np.int32)
            for char_class in CharClass
        ]
        self.visible = np.diff(words.text_starts) - self.characters(CharClass.SPACE)
        self.stutters = ~mark_run_starts(self.text_of, words.hashes)
        padded, positions = words.spaced_out(2)
        self.echoes = pd.Index(
            masked_hashes(padded, "111")[positions] + self.text_of.astype(np.uint64)
        ).duplicated()

    def characters(self, *char_classes: CharClass) -> np.ndarray:
        return sum(self._characters[char_class] for char_class in char_classes)

    def share(self, *char_classes: CharClass) -> np.ndarray:
        return self.characters(*char_classes) / self.visible.clip(1)

    def per_word(self, totals: np.ndarray) -> np.ndarray:
        return totals / self.words.counts.clip(1)

    def share_of_words(self, word_mask: np.ndarray) -> np.ndarray:
        return self.per_word(np.diff(sizes_to_offsets(word_mask)[self.words.offsets]))


@dataclass(frozen=True)
class LabelingFunction:
    """Heuristic that votes 1 at or beyond the ``good`` threshold, -1 at or beyond ``bad``, and otherwise abstains."""

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good: float
    bad: float
    least_characters: int = 20

    def votes(self, profile: TextProfile) -> np.ndarray:
        severity = (self.measure(profile) - self.good) / (self.bad - self.good)
        return ((severity <= 0).astype(np.int8) - (severity >= 1)) * (
            profile.visible >= self.least_characters
        )


LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", lambda profile: profile.share(CharClass.SYMBOL), 0.02, 0.07
    ),
    LabelingFunction(
        "symbols per word",
        lambda profile: profile.per_word(profile.characters(CharClass.SYMBOL)),
        0.1,
        0.4,
    ),
    LabelingFunction(
        "few letters",
        lambda profile: profile.share(CharClass.LOWER, CharClass.UPPER),
        0.88,
        0.72,
        80,
    ),
    LabelingFunction(
        "digits", lambda profile: profile.share(CharClass.DIGIT), 0.1, 0.5, 80
    ),
    LabelingFunction(
        "capitals", lambda profile: profile.share(CharClass.UPPER), 0.15, 0.4
    ),
    LabelingFunction(
        "exclamations",
        lambda profile: profile.per_word(profile.characters(CharClass.SHOUT)),
        0.05,
        0.4,
    ),
    LabelingFunction(
        "stuttering",
        lambda profile: profile.share_of_words(profile.stutters),
        0.08,
        0.4,
        40,
    ),
    LabelingFunction(
        "repeated phrases",
        lambda profile: profile.share_of_words(profile.echoes),
        0.2,
        0.5,
        40,
    ),
    LabelingFunction(
        "no sentences",
        lambda profile: profile.per_word(profile.characters(CharClass.STOP)),
        0.04,
        0.005,
        400,
    ),
    LabelingFunction(
        "no short words",
        lambda profile: profile.share_of_words(profile.word_lengths <= 3),
        0.2,
        0.1,
        200,
    ),
    LabelingFunction(
        "overlong words", lambda profile: profile.per_word(profile.visible), 10, 20, 80
    ),
)


def apply_labeling_functions(profile: TextProfile) -> np.ndarray:
    """Return the label matrix (texts by labeling functions): 1 for good, -1 for bad and 0 for abstain."""
    return np.stack(
        [labeling_fn.votes(profile) for labeling_fn in LABELING_FUNCTIONS], axis=1
    )


def hashed_features(
    profile: TextProfile,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return sparse feature vectors as groups of ``(text, feature, value)`` arrays. Duplicate entries are additive.

    Word-level features cover the unigram, its shape, trailing punctuation and repetition flags. Text-level features
    are the character class frequencies.
    """
    words, classes = profile.words, profile.kinds
    shapes = (
        profile.word_lengths.clip(max=24) * len(CharClass) + classes[words.starts]
    ) * len(CharClass) + classes[words.ends - 1]
    second_pos = np.minimum(words.ends + 1, words.text_starts[profile.text_of + 1] - 1)
    first_sep, second_sep = (
        np.where(words.folded[pos], 0, words.points[pos])
        for pos in (words.ends, second_pos)
    )
    word_features = (
        words.hashes,
        shapes,
        first_sep * GOLDEN_GAMMA + second_sep,
        2 * profile.stutters + profile.echoes,
    )
    weight = 1 / (words.counts + _SMOOTHING_WORDS)[profile.text_of]
    groups = [(profile.text_of, keys, weight) for keys in word_features]

    text_ids = np.arange(len(words.counts))
    smoothed_lengths = profile.visible + 5 * _SMOOTHING_WORDS
    groups += [
        (
            text_ids,
            np.zeros_like(text_ids),
            profile.characters(char_class) / smoothed_lengths,
        )
        for char_class in list(CharClass)[1:]
    ]
    salts = mix64(np.arange(1, len(groups) + 1, dtype=np.uint64))
    return [
        (
            rows,
            (
                (keys.astype(np.uint64) ^ salt) * GOLDEN_GAMMA >> (64 - FEATURE_BITS)
            ).astype(np.int64),
            values,
        )
        for salt, (rows, keys, values) in zip(salts, groups)
    ]
