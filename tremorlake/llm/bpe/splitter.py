"""Split text into words for BPE, using the normalizer and pre-tokenizer settings of a tokenizer config."""

from __future__ import annotations

import json
import unicodedata

import regex
import tokenizers

# The pattern that the tokenizer file format specifies for a ByteLevel step with use_regex.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NORMAL_FORMS = ("NFC", "NFD", "NFKC", "NFKD")


class PreTokenizer:
    """Normalizes text and splits it into words. Each added token, such as an end-of-text marker, is a separate word."""

    def __init__(self, config: dict):
        self._normalizers = _get_config_steps(config["normalizer"], "normalizers")
        if unsupported := {step["type"] for step in self._normalizers} - {
            *_NORMAL_FORMS,
            "Lowercase",
            "Replace",
        }:
            raise ValueError(f"Unsupported normalizers: {sorted(unsupported)}.")
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported."
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word = regex.compile(
            _get_word_pattern(
                _get_config_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )
        self._beyond_latin = regex.compile(r"[^\x00-ſ]")
        self._without_model = json.dumps(
            {**config, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def words(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._added.split(text)):
            words += [part] if index % 2 else self._ordinary_words(part)
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        if not all(map(_has_stable_category, set(self._beyond_latin.findall(text)))):
            # Libraries disagree on newer characters, so use the Unicode tables that the vocabulary was trained with.
            reference = tokenizers.Tokenizer.from_str(self._without_model)
            text = (
                reference.normalizer.normalize_str(text) if self._normalizers else text
            )
            return [
                text[start:end]
                for _, (start, end) in reference.pre_tokenizer.pre_tokenize_str(text)
            ]
        for step in self._normalizers:
            text = _normalize(text, step)
        return self._word.findall(text)


def _has_stable_category(character: str) -> bool:
    """Return whether the character was assigned in Unicode 3.2 and still has the same general category."""
    return (
        unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
        != "Cn"
    )


def _get_config_steps(section: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if section is None
        else section[steps_key] if section["type"] == "Sequence" else [section]
    )


def _normalize(text: str, step: dict) -> str:
    match step:
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases one character at a time, so the final sigma rule does not apply.
            return text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return regex.sub(pattern, content.replace("\\", r"\\"), text)
        case {"type": "Replace", "pattern": {"String": string}, "content": content}:
            return text.replace(string, content)
    return unicodedata.normalize(step["type"], text)


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Only byte-level pre-tokenizers that find words with one pattern are supported."
    )
