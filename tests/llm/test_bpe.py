from __future__ import annotations

import hashlib
import json
import os
import random
import struct
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tremorlake.llm.arrays import sizes_to_offsets
from tremorlake.llm.bpe.automaton import compile_merges
from tremorlake.llm.bpe.splitter import PreTokenizer
from tremorlake.llm.bpe.tokenizer import Tokenizer
from tremorlake.llm.corpus import read_table
from tremorlake.llm.queries import token_digests

EDGE_CASE_TEXTS = [
    "It's 1234, isn't it?! We'LL see...\x1c\x85\xa0 done",
    "<|startoftext|>one<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΣΊΣΥΦΟΣ ǅ ẞ K Å \U0001e900\U0001e944 Ა 🫠 ½ ٣",
    "=" * 301 + " " * 40 + "ha" * 77,
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def apply_merges_sequentially(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        pos = 0
        while pos < len(word) - 1:
            if word[pos : pos + 2] == [left, right]:
                word = [*word[:pos], merged, *word[pos + 2 :]]
            pos += 1
    return word


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,), (2,)]
    merges = []
    while len(merges) < 25:
        left, right = (int(len(vocab) * rng.random() ** 2) for _ in "lr")
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges([0, 1, 2], merges, len(vocab))
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 30)) for _ in range(100)]
    tokens, offsets = automaton.encode(
        np.concatenate(words), sizes_to_offsets([len(word) for word in words])
    )
    assert [tokens[a:b].tolist() for a, b in pairwise(offsets)] == [
        apply_merges_sequentially(word, merges) for word in words
    ]

    reachable_tokens = [
        token
        for token, symbols in enumerate(vocab)
        if apply_merges_sequentially([*symbols], merges) == [token]
    ]
    for token, next_token in (
        (token, next_token)
        for token in reachable_tokens
        for next_token in reachable_tokens
    ):
        is_valid_pair = apply_merges_sequentially(
            [*vocab[token], *vocab[next_token]], merges
        ) == [token, next_token]
        assert automaton.lacks(automaton.target[token], next_token) != is_valid_pair


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="made after it"):
        compile_merges([0, 1], [(2, 0, 3), (0, 1, 2)], 4)


def test_pre_tokenizer_matches_reference_across_unicode():
    path = get_vocabulary_path("word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(str(path))
    pre_tokenizer = PreTokenizer(json.loads(path.read_text()))
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 97),
    ]
    for text in (
        f"A{chr(code_point)}́ {chr(code_point)}1{chr(code_point)}."
        for code_point in code_points
    ):
        normalized = reference.normalizer.normalize_str(text)
        assert pre_tokenizer.words(text) == [
            normalized[a:b]
            for _, (a, b) in reference.pre_tokenizer.pre_tokenize_str(normalized)
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, no_docs, name):
    reference = tokenizers.Tokenizer.from_file(str(get_vocabulary_path(name)))
    tokenizer = Tokenizer(spark, get_vocabulary_path(name))
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 100)]
    encoded_df = create_documents_df(spark, rows).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    decoded_df = encoded_df.withColumn("decoded", tokenizer.decode("ids"))
    assert_same_rows(
        decoded_df,
        [
            (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )
    assert no_docs.select(tokenizer.decode(tokenizer.encode("text"))).collect() == []

    invalid_ids_df = create_documents_df(
        spark, [(None,), ([],), ([64, None, -1, 99_999, 127],)], "ids array<int>"
    )
    assert_same_rows(
        invalid_ids_df.select(tokenizer.decode("ids")),
        [("",), ("",), (reference.decode([64, 127]),)],
    )


def test_sample_corpus_token_digests_match_reference(spark, sample_folder):
    reference = tokenizers.Tokenizer.from_file(
        str(get_vocabulary_path("word_bpe_49k.json"))
    )
    expected = []
    for row in read_table(spark, sample_folder, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests_df = token_digests(spark, sample_folder)
    assert_same_rows(digests_df, expected)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("encode(text")
        == 1
    )
