"""A word blocklist, learned from documents labelled toxic, that rejects documents regardless of their quality score.

Labels are noisy, and clean texts occasionally use toxic words. A listed word therefore need not be exclusive to toxic
texts, and a text is rejected only if it has more listed words than expected by chance for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tremorlake.llm.corpus import bounded_sample, limit_arrow_batch_size
from tremorlake.llm.words import Words

_COUNT_COLUMNS = ("toxic_texts", "clean_texts", "toxic_uses", "clean_uses")
# Log-likelihood ratio thresholds (natural log, relative to chance) for listing a word and for rejecting a text.
_WORD_EVIDENCE, _TEXT_EVIDENCE = 10, 4


@dataclass(frozen=True)
class Blocklist:
    hashes: np.ndarray
    weights: np.ndarray
    """Log ratio of each word's share of blocklist hits in toxic texts to its relative frequency in clean texts."""

    def __len__(self) -> int:
        return len(self.hashes)

    def scan(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's blocklist hit count and whether it is rejected. A single hit never rejects a text."""
        word_ids = pd.Index(self.hashes).get_indexer(words.hashes)
        text_ids = words.text_of[word_ids >= 0]
        weights = self.weights[word_ids[word_ids >= 0]]
        hits = np.bincount(text_ids, minlength=len(words.counts))
        # Log-likelihood ratio of the hits: toxic words mixed in at the observed rate versus a clean text.
        hit_rate = hits.clip(1) / words.counts.clip(1)
        llr = np.bincount(text_ids, weights, len(hits)) + hits * (np.log(hit_rate) - 1)
        return hits, (hits > 1) & (llr > _TEXT_EVIDENCE)


EMPTY_BLOCKLIST = Blocklist(np.zeros(0, np.uint64), np.zeros(0))


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_toxic_texts: int = 5,
    min_lift: float = 8,
) -> Blocklist:
    """Learn a blocklist of words that are overrepresented in toxic texts.

    A word must occur in at least ``min_toxic_texts`` toxic texts and be at least ``min_lift`` times as common in toxic
    texts as in clean ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) columns. Rows with nulls are ignored, and at most ``max_examples``
    of the rest are used. Texts are deduplicated and count as toxic if any duplicate is. The blocklist is empty unless
    both classes are present.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sample = broadcast(bounded_sample(valid_labels, max_examples, valid_labels.count()))
    texts = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    batch_counts = texts.mapInArrow(
        _count_words, ", ".join(f"{name} long" for name in ("word", *_COUNT_COLUMNS))
    )
    word_counts = batch_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    counts = word_counts.where(
        col("word").isNull() | (col("toxic_texts") >= min_toxic_texts)
    ).toArrow()
    totals = counts.filter(counts["word"].is_null()).to_pylist()
    if not totals or not all(totals[0][name] for name in _COUNT_COLUMNS):
        return EMPTY_BLOCKLIST
    return _select_toxic_words(counts.drop_null().to_pandas(), totals[0], min_lift)


def _select_toxic_words(
    words: pd.DataFrame, totals: dict[str, int], min_lift: float
) -> Blocklist:
    """Select words with a log-likelihood ratio test (Dunning, 1993) and compute their weights."""
    toxic = words.toxic_texts
    clean = words.clean_texts
    base_rate = (toxic + clean) / (totals["toxic_texts"] + totals["clean_texts"])
    toxic_lift = toxic / (base_rate * totals["toxic_texts"])
    clean_lift = clean / (base_rate * totals["clean_texts"])
    llr = toxic * np.log(toxic_lift) + clean * np.log(clean_lift.where(clean > 0, 1))
    selected = words[(llr >= _WORD_EVIDENCE) & (toxic_lift >= min_lift * clean_lift)]
    toxic_freq = selected.toxic_uses / selected.toxic_uses.sum()
    clean_freq = (selected.clean_uses + 0.5) / totals["clean_uses"]
    return Blocklist(
        selected.word.to_numpy().view(np.uint64),
        np.log(toxic_freq / clean_freq).to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class document and term frequencies for each batch, plus a totals row with a null ``word``."""
    for batch in batches:
        words = Words(batch["text"])
        text_ids, (word_ids, vocabulary) = words.text_of, pd.factorize(
            words.hashes.view(np.int64)
        )
        is_toxic = batch["toxic"].to_numpy()[text_ids] > 0
        is_first = ~pd.Index(text_ids * len(vocabulary) + word_ids).duplicated()
        masks = (is_toxic & is_first, ~is_toxic & is_first, is_toxic, ~is_toxic)
        counts = [
            np.append(
                np.bincount(word_ids[mask], minlength=len(vocabulary)), mask.sum()
            )
            for mask in masks
        ]
        word_hashes = pa.concat_arrays([pa.array(vocabulary), pa.nulls(1, pa.int64())])
        yield pa.record_batch([word_hashes, *counts], ["word", *_COUNT_COLUMNS])
