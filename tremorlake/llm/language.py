"""Span-level language identification.

Each word's script determines its candidate languages, which are scored on the word's character n-grams. The Viterbi
algorithm then selects the best language sequence, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tremorlake.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    to_struct_array,
)
from tremorlake.llm.corpus import limit_arrow_batch_size
from tremorlake.llm.words import Words, map_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256
"""Limits the size of the broadcast model, which takes half a megabyte per language."""

# Unicode letter ranges by script. All other letters fall into one catch-all script.
_SCRIPTS = {
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 17
# Feature layout: hashed n-grams, a placeholder for n-grams that cross a word boundary, then the scripts.
_BLANK_FEATURE = 1 << _NGRAM_HASH_BITS
_NUM_FEATURES = _BLANK_FEATURE + 1 + len(_SCRIPTS) + 1
_UNSEEN_FREQUENCY = 1e-6
# Per-word penalties in nats: the maximum for a candidate language, and the fixed penalty for a non-candidate.
_WORD_LIMIT, _RULED_OUT = 6.0, 1000.0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    """Contribution to a word's log-likelihood, indexed by language and n-gram."""
    written_in: np.ndarray
    """Candidate language mask, indexed by script and language."""

    @classmethod
    def learn(cls, docs: DataFrame) -> LanguageModel:
        """Train a model on the n-gram and script counts of every ``text`` with a non-null ``lang``."""
        limit_arrow_batch_size(docs.sparkSession)
        labelled_df = docs.where(col("lang").isNotNull()).select("lang", "text")
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")
        partial_counts_df = labelled_df.mapInArrow(
            _count_features, "lang string, feature int, count double"
        )
        totals = (
            partial_counts_df.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas()
        )
        counts = np.zeros((len(languages), _NUM_FEATURES))
        counts[pd.Index(languages).get_indexer(totals["lang"]), totals["feature"]] = (
            totals["count"]
        )

        ngram_freqs, script_freqs = (
            part / part.sum(1, keepdims=True).clip(1)
            for part in np.hsplit(counts, [_BLANK_FEATURE + 1])
        )
        candidate_mask = script_freqs.T >= _MIN_SCRIPT_SHARE
        candidate_mask[~candidate_mask.any(axis=1)] = True
        return cls(
            languages,
            (np.log(ngram_freqs + _UNSEEN_FREQUENCY) / _MAX_NGRAM_LENGTH).astype(
                np.float32
            ),
            candidate_mask,
        )

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct of the text's primary ``lang``, its ``score`` and ``spans``, an array of ``(start, end, lang)``.

        Spans use zero-based, end-exclusive code point offsets. The primary language is the one whose spans contain the
        most letters, with ties broken by name. The score is its fraction of all letters, weighted by the confidence of
        each span. Returns ``und`` with score 0 if the text has no letters or the model has no languages.
        """
        spark = SparkSession.active()
        limit_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        @arrow_udf(
            "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"
        )
        def identify(texts: pa.Array) -> pa.Array:
            return _predict_languages(
                _Vocabulary(texts),
                LanguageModel(**broadcast_model.value),
                switch_penalty,
            )

        return identify(text)


class _Vocabulary:
    """The words in a batch that contain letters, with features computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        codes, unique_hashes = pd.factorize(words.hashes)
        representative_idx = np.zeros(len(unique_hashes), np.int64)
        representative_idx[codes] = np.arange(len(codes))
        # Pad each distinct word with a zero at both ends.
        self.sizes = (words.ends - words.starts)[representative_idx] + 2
        self.offsets = sizes_to_offsets(self.sizes)
        self.spelling = words.folded[
            concat_ranges(words.starts[representative_idx] - 1, self.sizes)
        ]
        self.spelling[self.offsets[:-1]] = self.spelling[self.offsets[1:] - 1] = 0
        script_ids = map_code_points(self.spelling, _get_script_id, np.int8)
        self.letters = np.diff(sizes_to_offsets(script_ids >= 0)[self.offsets])
        self.scripts = np.maximum.reduceat(
            script_ids.clip(0), self.offsets[:-1]
        ).astype(np.int64)

        valid_idx = np.flatnonzero(self.letters[codes])
        self.texts = len(texts)
        self.codes = codes[valid_idx]
        self.text_of = words.text_of[valid_idx]
        self.starts, self.ends = (
            positions[valid_idx] - words.text_starts[self.text_of]
            for positions in (words.starts, words.ends)
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the feature index at every position of ``spelling``."""
        remaining_chars = np.repeat(self.offsets[1:], self.sizes) - np.arange(
            len(self.spelling)
        )
        hashes = np.zeros(len(self.spelling), np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes + np.roll(self.spelling, -offset) + np.uint64(1)
            ) * GOLDEN_GAMMA
            yield np.where(
                remaining_chars > offset,
                (hashes >> (64 - _NGRAM_HASH_BITS)).astype(np.int64),
                _BLANK_FEATURE,
            )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best state (column index) at every step of each sequence ``scores[offsets[i]:offsets[i + 1]]``.

    The path maximizes the total score minus ``penalty`` for each state change.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[:-1][longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    path_scores = np.zeros((len(starts), scores.shape[1]))
    is_self_transition = np.zeros(scores.shape, bool)
    best_prev_state = np.zeros(len(scores), np.int64)
    for step, count in enumerate(active_counts):
        idx = starts[:count] + step
        prev_scores = path_scores[:count]
        switch_score = prev_scores.max(axis=1, keepdims=True) - penalty
        is_self_transition[idx], best_prev_state[idx] = (
            prev_scores >= switch_score,
            prev_scores.argmax(axis=1),
        )
        path_scores[:count] = np.maximum(prev_scores, switch_score) + scores[idx]

    path = np.zeros(len(scores), np.int64)
    state = path_scores.argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        idx = starts[:count] + step
        path[idx] = state[:count]
        state[:count] = np.where(
            is_self_transition[idx, path[idx]], path[idx], best_prev_state[idx]
        )
    return path


def _get_script_id(character: str) -> int:
    """Return the character's script id, or -1 if it is not a letter."""
    if not character.isalpha():
        return -1
    script_matches = (
        any(low <= ord(character) <= high for low, high in ranges)
        for ranges in _SCRIPTS.values()
    )
    return [*script_matches, True].index(True)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in batches:
        words = _Vocabulary(batch["text"])
        langs = batch["lang"].dictionary_encode()
        word_lang_ids = langs.indices.to_numpy()[words.text_of]
        ngrams = list(words.grams())
        for lang_id, lang in enumerate(langs.dictionary.to_pylist()):
            word_counts = np.bincount(
                words.codes[word_lang_ids == lang_id], minlength=len(words.sizes)
            )
            word_ids = np.flatnonzero(word_counts)
            positions = concat_ranges(words.offsets[word_ids], words.sizes[word_ids])
            weights = np.repeat(word_counts[word_ids], words.sizes[word_ids])
            totals[lang] += np.bincount(
                _BLANK_FEATURE + 1 + words.scripts, word_counts, _NUM_FEATURES
            )
            for features in ngrams:
                totals[lang][:_BLANK_FEATURE] += np.bincount(
                    features[positions], weights, _BLANK_FEATURE
                )[:_BLANK_FEATURE]
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


def _word_scores(words: _Vocabulary, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods by language and distinct word, relative to each word's best candidate language."""
    ngrams = list(words.grams())
    candidate_mask = model.written_in[words.scripts].T
    scores = np.array(
        [
            np.add.reduceat(
                sum(row[features] for features in ngrams), words.offsets[:-1]
            )
            for row in model.weights
        ]
    )
    scores -= scores.max(axis=0, where=candidate_mask, initial=-np.inf)
    return np.where(candidate_mask, scores.clip(-_WORD_LIMIT), np.float32(-_RULED_OUT))


def _find_viterbi_steps(
    words: _Vocabulary, scores: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the indices of the words that start a Viterbi step.

    If a run of words shares a top language whose margins sum to at least two switch penalties, an optimal path assigns
    that language to the whole run. Such runs collapse into a single step, so most texts need only a few steps.
    """
    margins = (
        -np.sort(scores, axis=0)[-2]
        if len(scores) > 1
        else np.full(scores.shape[1], _RULED_OUT)
    )
    is_run_start = mark_run_starts(words.text_of, scores.argmax(axis=0)[words.codes])
    run_ids = np.cumsum(is_run_start) - 1
    return np.flatnonzero(
        is_run_start
        | (np.bincount(run_ids, margins[words.codes]) < 2 * penalty)[run_ids]
    )


def _predict_languages(
    words: _Vocabulary, model: LanguageModel, penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    empty_positions = np.zeros(0, np.int64)
    if not model.languages or not len(words.codes):
        empty_spans = to_list_array(
            np.zeros(words.texts + 1),
            to_struct_array(
                start=empty_positions, end=empty_positions, lang=labels[:0]
            ),
        )
        return to_struct_array(
            lang=pa.repeat(UNDETERMINED, words.texts),
            score=np.zeros(words.texts),
            spans=empty_spans,
        )

    scores = _word_scores(words, model)
    text_ids = np.arange(words.texts + 1)
    steps = _find_viterbi_steps(words, scores, penalty)
    step_scores = np.stack(
        [np.add.reduceat(row[words.codes], steps, dtype=float) for row in scores],
        axis=1,
    )
    path = viterbi(
        step_scores, np.searchsorted(words.text_of[steps], text_ids), penalty
    )

    first_steps = np.flatnonzero(mark_run_starts(words.text_of[steps], path))
    first_words = steps[first_steps]
    span_langs = path[first_steps]
    last_words = np.append(first_words[1:], len(words.codes)) - 1
    span_text_ids = words.text_of[first_words]
    span_scores = np.add.reduceat(step_scores, first_steps)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    span_letters = np.add.reduceat(words.letters[words.codes], first_words)
    letter_counts, weighted_counts = np.zeros((2, words.texts, len(model.languages)))
    np.add.at(letter_counts, (span_text_ids, span_langs), span_letters)
    np.add.at(
        weighted_counts,
        (span_text_ids, span_langs),
        span_letters
        * (
            likelihoods[np.arange(len(span_langs)), span_langs]
            / likelihoods.sum(axis=1)
        ),
    )

    primary_langs = letter_counts.argmax(axis=1)
    spans = to_struct_array(
        start=words.starts[first_words],
        end=words.ends[last_words],
        lang=labels.take(span_langs),
    )
    return to_struct_array(
        lang=labels.take(
            np.where(letter_counts.any(axis=1), primary_langs, len(model.languages))
        ),
        score=weighted_counts[text_ids[:-1], primary_langs]
        / letter_counts.sum(axis=1).clip(1),
        spans=to_list_array(np.searchsorted(span_text_ids, text_ids), spans),
    )
