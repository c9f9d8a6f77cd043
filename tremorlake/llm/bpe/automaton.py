"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state that accepts any
symbol sequence. Each merge ``u v`` adds a transition ``uv`` alongside every path ``u, v`` and redirects ``u`` to a copy
of its previous target state with no transition on ``v``. Every word has exactly one accepting path.

All transitions on the same token share a target state, so a state is represented by its set of disallowed tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tremorlake.llm.arrays import sizes_to_offsets

Merge = tuple[int, int, int]
"""The ids of the left, right and merged tokens."""

# Each state's disallowed tokens form a bitset, split into blocks of this size. States share nearly all their blocks.
_BLOCK_BITS = 512
# With fewer words remaining than this, the overhead of vectorization outweighs the benefit.
_SMALL_BATCH_WORDS = 8


@dataclass(frozen=True)
class Automaton:
    """DFA transition tables. The last id, ``end``, is an end-of-word sentinel that every state accepts."""

    target: np.ndarray
    """Target state of each token's transitions."""
    column: np.ndarray
    """Bit index of each token in a state's bitset."""
    rows: np.ndarray
    """Indices of the blocks that make up each state's bitset."""
    blocks: np.ndarray
    """Bytes of each bitset block."""
    length: np.ndarray
    """Length of each token, in symbols."""
    shorter: np.ndarray
    """For each token, the longest token that is a proper prefix of it."""
    spelling_steps: np.ndarray
    """For each node of the token trie, its parent and symbol encoded as a single key."""
    spelled: np.ndarray
    """For each trie node, the longest token that is a prefix of its path."""

    @property
    def end(self) -> int:
        return len(self.target) - 1

    def lacks(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return a mask of the (state, token) pairs that have no transition."""
        column = self.column[token]
        block = self.rows[state, column // _BLOCK_BITS]
        return (
            self.blocks[block, (column & (_BLOCK_BITS - 1)) >> 3] >> (column & 7)
        ) & 1 == 1

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words ``symbols[offsets[i]:offsets[i + 1]]`` into token ids and per-word offsets."""
        # Append a sentinel to each word so that tokens cannot cross word boundaries.
        terminated = np.insert(symbols, offsets[1:], self.end)
        starts = offsets + np.arange(len(offsets))
        tokens = self._longest_tokens(terminated)
        self._keep_accepted(tokens, starts[:-1], starts[1:] - 2)

        on_path = np.zeros(len(terminated), bool)
        positions = starts[:-1]
        while positions.size:
            on_path[positions] = True
            positions = positions + self.length[tokens[positions]]
            positions = positions[tokens[positions] != self.end]
        return tokens[on_path], sizes_to_offsets(on_path)[starts]

    def _longest_tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching token starting at each position."""
        trie_index = pd.Index(self.spelling_steps)
        longest = np.full(len(symbols), self.end, np.int32)
        positions = np.flatnonzero(symbols != self.end)
        nodes = np.zeros(len(positions), np.int64)
        depth = 0
        while positions.size:
            nodes = trie_index.get_indexer(
                nodes * len(self.target) + symbols[positions + depth]
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            longest[positions] = self.spelled[nodes]
        return longest

    def _keep_accepted(
        self, tokens: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> None:
        """Scan words right to left, shortening each token in place until its target state accepts the next token."""

        def is_rejected(indices: np.ndarray) -> np.ndarray:
            token = tokens[indices]
            return self.lacks(self.target[token], tokens[indices + self.length[token]])

        while len(positions) >= _SMALL_BATCH_WORDS:
            pending = positions
            while (pending := pending[is_rejected(pending)]).size:
                tokens[pending] = self.shorter[tokens[pending]]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts] - 1,
            )
        for start, last in zip(starts, positions):
            for position in range(last, start - 1, -1):
                while is_rejected(position):
                    tokens[position] = self.shorter[tokens[position]]


def compile_merges(
    symbols: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> Automaton:
    """Build the automaton from merges in rank order. Token ids must be less than ``vocab_size``.

    Each token must be defined exactly once, before it is used. Unreachable merges add no transitions.
    """
    columns, widths = _assign_column_indices(symbols, merges, vocab_size)
    allow_all = (0,) * (vocab_size // _BLOCK_BITS + 1)
    disallowed = dict.fromkeys(symbols, allow_all)
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for (left, right, merged), width in zip(merges, widths):
        block, bit = divmod(columns[right], _BLOCK_BITS)
        if (
            left in token_symbols
            and right in token_symbols
            and not disallowed[left][block] >> bit & 1
        ):
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
            disallowed[merged] = disallowed[right]
            disallowed[left] = _set_bits(disallowed[left], columns[right], width)

    states, blocks = {allow_all: 0}, {0: 0}
    targets = [
        states.setdefault(disallowed.get(token, allow_all), len(states))
        for token in range(vocab_size + 1)
    ]
    rows = [
        [blocks.setdefault(block, len(blocks)) for block in state] for state in states
    ]
    block_bytes = b"".join(
        block.to_bytes(_BLOCK_BITS // 8, "little") for block in blocks
    )
    return Automaton(
        np.array(targets, np.int32),
        np.array(columns, np.int32),
        np.array(rows, np.int32),
        np.frombuffer(block_bytes, np.uint8).reshape(len(blocks), -1),
        np.array(
            [len(token_symbols.get(token, ())) for token in range(vocab_size + 1)],
            np.int32,
        ),
        *_build_trie(token_symbols, vocab_size + 1),
    )


def _assign_column_indices(
    symbols: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the number of columns that each merge disallows.

    A state that disallows ``v`` also disallows the tokens that later merges build by extending ``v``. Their columns
    directly follow that of ``v``, latest first, so a merge can disallow them up front as one contiguous bit range.
    """
    defined = set(symbols)
    for left, right, merged in merges:
        if left not in defined or right not in defined or merged in defined:
            raise ValueError(
                f"Token {merged} is made twice, or from a token that is made after it."
            )
        defined.add(merged)

    subtree_sizes = [1] * vocab_size
    parent_offsets = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(merges):
        parent_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    columns = [vocab_size] * (vocab_size + 1)
    next_column = 0
    for symbol in symbols:
        columns[symbol], next_column = next_column, next_column + subtree_sizes[symbol]
    for left, _, merged in merges:
        columns[merged] = columns[left] + parent_offsets[merged]
    return columns, widths[::-1]


def _set_bits(bitset: tuple[int, ...], start: int, count: int) -> tuple[int, ...]:
    block, bit = divmod(start, _BLOCK_BITS)
    updated = list(bitset)
    mask = ((1 << count) - 1) << bit
    while mask:
        updated[block] |= mask & ((1 << _BLOCK_BITS) - 1)
        block, mask = block + 1, mask >> _BLOCK_BITS
    return tuple(updated)


def _build_trie(
    token_symbols: dict[int, tuple[int, ...]], n_labels: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefix_tokens = np.zeros(n_labels, np.int32)
    nodes, node_tokens = {-1: 0}, [n_labels - 1]
    for token, symbols in sorted(
        token_symbols.items(), key=lambda entry: len(entry[1])
    ):
        node = 0
        for symbol in symbols:
            parent = node
            node = nodes.setdefault(node * n_labels + symbol, len(nodes))
            if node == len(node_tokens):
                node_tokens.append(node_tokens[parent])
        prefix_tokens[token], node_tokens[node] = node_tokens[node], token
    return (
        prefix_tokens,
        np.array(list(nodes), np.int64),
        np.array(node_tokens, np.int32),
    )
