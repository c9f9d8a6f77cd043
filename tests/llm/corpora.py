"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from tremorlake.sources.frames import create_local_df

CONFLICTING_COLUMNS = (
    "row digest document node bucket place lot bytes shard slot score keep words line number class_id n_links removed "
    "result matches verdict toxic item_id _salt"
).split()
"""Column names that the operators use internally."""


def generate_text(seed: int, words: int = 60, line_words: int = 0) -> str:
    """Generate sentences of synthetic words, with a line break roughly every ``line_words`` words if set."""
    rng = random.Random(seed)
    sentences = []
    word_count = 0
    syllables = "ka to mi ren sul fa dor vin el ba nu shi".split()
    while word_count < words:
        sentence_length = min(rng.randint(6, 12), words - word_count)
        sentence_words = [
            "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3])))
            for _ in range(sentence_length)
        ]
        ends_line = (
            line_words
            and (word_count + sentence_length) // line_words > word_count // line_words
        )
        sentences.append(
            " ".join(sentence_words).capitalize() + (".\n" if ends_line else ". ")
        )
        word_count += sentence_length
    return "".join(sentences).strip()


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"other{pos}x{suffix}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_df(spark, StructType.fromDDL(schema), rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        extra_columns
        | {"with.dot": lit(None).cast("int"), "tags": create_map(lit("a"), lit(1))}
    )


def find_component_ids(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest node index in its connected component."""
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "?! …"),
    (None, generate_text(1)),
    (None, None),
    (5, generate_text(2)),
    (5, generate_text(2)),
    (5, generate_text(3)),
    (-(2**63), "Straße ΟΔΟΣ İstanbul 東京都 👩‍🚀 é \x00 x"),
    (2**63 - 1, generate_text(4, 60_000, line_words=40)),
    (6, "a" * 20_000),
]
"""Null and empty values, duplicate rows and ids, boundary ids, mixed scripts, a very long text and a very long word."""
