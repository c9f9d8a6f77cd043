"""Encode a corpus to token ids and decode it back to text, without a shuffle."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tremorlake.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from tremorlake.llm.bpe.automaton import Automaton, compile_merges
from tremorlake.llm.bpe.splitter import PreTokenizer
from tremorlake.llm.corpus import limit_arrow_batch_size


class Tokenizer:
    """A byte-level BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's output.

    The merges are compiled once and broadcast. Table size depends only on the vocabulary: 50,000 tokens take 8 MB.
    It does not truncate, pad or insert special tokens. Unsupported config options raise ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("Only plain BPE models are supported.")
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only the ByteLevel decoder, or none, is supported.")
        self._splitter = PreTokenizer(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        vocab = model["vocab"] | self._added
        alphabet = _byte_alphabet()
        suffixes = ("", model.get("end_of_word_suffix") or "")
        if any(char + suffix not in vocab for char in alphabet for suffix in suffixes):
            raise ValueError("The vocabulary must have a token for every byte.")
        self._byte_ids = np.array(
            [[vocab[char + suffix] for char in alphabet] for suffix in suffixes],
            np.int32,
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        automaton = compile_merges(
            np.unique(self._byte_ids).tolist(), merges, max(vocab.values()) + 1
        )

        # Without a decoder, decoding joins the raw vocabulary entries with spaces.
        self._separator = b"" if config["decoder"] else b" "
        labels: list[bytes | None] = [None] * automaton.end
        for token, token_id in vocab.items():
            is_byte_level = config["decoder"] and token not in self._added
            labels[token_id] = (
                bytes(map(alphabet.index, token)) if is_byte_level else token.encode()
            )
        self._tables = spark.sparkContext.broadcast(vars(automaton))
        self._labels = spark.sparkContext.broadcast(pa.array(labels, pa.binary()))
        limit_arrow_batch_size(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null or empty text yields an empty array."""
        tables = self._tables
        pre_tokenizer = self._splitter
        byte_ids = self._byte_ids
        added_tokens = self._added

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            words = pa.array(
                (pre_tokenizer.words(text or "") for text in texts.to_pylist()),
                pa.list_(pa.string()),
            )
            encoded = words.flatten().dictionary_encode()
            tokens, starts, sizes = _encode_words(
                encoded.dictionary, Automaton(**tables.value), byte_ids, added_tokens
            )
            word_ids = encoded.indices.to_numpy()
            return to_list_array(
                sizes_to_offsets(sizes[word_ids])[words.offsets.to_numpy()],
                tokens[concat_ranges(starts[word_ids], sizes[word_ids])],
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every downstream use of the column.
        return encode.asNondeterministic()(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null and unknown ids are skipped, and a null array yields ``''``.

        Invalid UTF-8 bytes, such as those in a truncated sequence, become replacement characters.
        """
        labels, separator = self._labels, self._separator

        @arrow_udf("string")
        def decode(sequences: pa.Array) -> pa.Array:
            ids = sequences.flatten().fill_null(-1).to_numpy()
            token_bytes = labels.value.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(labels.value)))
            )
            valid_offsets = sizes_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )
            offsets = valid_offsets[
                sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
            ]
            text_bytes = pc.binary_join(
                to_list_array(offsets, token_bytes.drop_null()), separator
            )
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )

        return decode(token_ids)


def _byte_alphabet() -> str:
    """Return the byte-to-character table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    code_points = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and chr(byte) != " " else next(code_points))
        for byte in range(256)
    )


def _encode_words(
    words: pa.StringArray,
    automaton: Automaton,
    byte_ids: np.ndarray,
    added_tokens: dict[str, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode a batch's distinct words, returning the token ids and each word's start offset and token count."""
    offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
    utf8 = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
    is_last = np.zeros(len(utf8), np.uint8)
    is_last[offsets[1:] - 1] = 1
    tokens, offsets = automaton.encode(byte_ids[is_last, utf8], offsets)
    starts, sizes = offsets[:-1], np.diff(offsets)
    added_idx = (
        pc.index_in(words, pa.array(list(added_tokens), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    tokens[starts[added_idx >= 0]] = np.array(list(added_tokens.values()), np.int32)[
        added_idx[added_idx >= 0]
    ]
    sizes[added_idx >= 0] = 1
    return tokens, starts, sizes
