"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The DFA starts as a single state with a self-loop for every byte, and each merge rule updates it
with a small gadget (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA",
2024). Each word then has exactly one path whose arc labels spell it, which is its encoding, so
the merge rules are not needed at encoding time. To find that path, an Aho-Corasick matcher scans
the word's bytes and reports the arc labels that end at each position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_START_STATE = 0
# Maximum word length in bytes for vectorized encoding. Longer words are encoded one at a time.
_LOCKSTEP_BYTES = 96


class Automaton(NamedTuple):
    """Transition tables. Their size depends only on the vocabulary: 32 MB for 50,000 merges."""

    # Every arc labelled with a token leads to the state target[token]. Tokens with the same source
    # states share a column. The arc exists if bit (column % 8) of arcs[column // 8, state] is set.
    target: np.ndarray
    column: np.ndarray
    arcs: np.ndarray
    # Label matcher transitions: the next node is by_low[by_high[node, byte // 16], byte % 16].
    by_high: np.ndarray
    by_low: np.ndarray
    # Longest matching label per node; next shorter suffix label and byte length per token.
    longest: np.ndarray
    shorter: np.ndarray
    length: np.ndarray

    def has_arc(self, state, token):
        """Return 1 where ``state`` has an outgoing arc for ``token``, otherwise 0."""
        column = self.column[token]
        return self.arcs[column >> 3, state] >> (column & 7) & 1

    def read(self, node, byte):
        """Return the label matcher's next node after consuming ``byte``."""
        return self.by_low[self.by_high[node, byte >> 4], byte & 15]


class _CopyOnWriteIndex:
    """Maps tokens to rows or columns of the arc table, which are shared until modified."""

    def __init__(self, token_count: int, initial_ref_count: int) -> None:
        self.of = [0] * token_count
        self.users = [initial_ref_count]

    def inherit(self, new_token: int, source_token: int) -> None:
        self.of[new_token] = self.of[source_token]
        self.users[self.of[source_token]] += 1

    def separate(self, token: int) -> tuple[int, int]:
        """Ensure the token's index is not shared, and return its old and new index."""
        old_index = self.of[token]
        if self.users[old_index] > 1:
            self.users[old_index] -= 1
            self.of[token] = len(self.users)
            self.users.append(1)
        return old_index, self.of[token]


def compile_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> Automaton:
    """Build the automaton from token bytes and (left, right, merged) rules in rank order."""
    reachable = {token for token, label in enumerate(labels) if len(label) == 1}
    defined = set(reachable)
    if len({labels[token] for token in reachable}) != 256 or len(reachable) != 256:
        raise ValueError("the vocabulary must have one token for each byte")
    # The start of a word holds an extra reference to state 0, so its arcs are never removed.
    states = _CopyOnWriteIndex(len(labels), 257)
    columns = _CopyOnWriteIndex(len(labels), 256)
    arcs = np.zeros((len(merges) // 8 + 1, len(merges) + 1), np.uint8)
    arcs[0, _START_STATE] = 1
    for left, right, merged in merges:
        if left not in defined or right not in defined or merged in defined:
            raise ValueError(
                "each merge must make a new token from tokens made earlier"
            )
        defined.add(merged)
        column = columns.of[right]
        if {left, right} <= reachable and arcs[column >> 3, states.of[left]] >> (
            column & 7
        ) & 1:
            _add_gadget(arcs, states, columns, left, right, merged)
            reachable.add(merged)
    return Automaton(
        np.array(states.of, np.int32),
        np.array(columns.of, np.int32),
        arcs[: len(columns.users) // 8 + 1, : len(states.users)].copy(),
        *_build_label_matcher(labels, sorted(reachable)),
        np.array([len(label) for label in labels], np.int32),
    )


def _add_gadget(
    arcs: np.ndarray,
    states: _CopyOnWriteIndex,
    columns: _CopyOnWriteIndex,
    left: int,
    right: int,
    merged: int,
) -> None:
    """Replace every path ``left, right`` with a single ``merged`` arc.

    The old path is removed by redirecting ``left`` to a copy of its target state without the
    ``right`` arc. If both are the same token, ``merged`` shares the cleared column. This is
    intended, because BPE merges a run of identical tokens from left to right.
    """
    active_arcs = arcs[:, : len(states.users)]
    old_index, column = columns.separate(right)
    active_arcs[column >> 3] |= (
        active_arcs[old_index >> 3] >> (old_index & 7) & 1
    ) << (column & 7)
    columns.inherit(merged, left)
    states.inherit(merged, right)
    active_arcs = arcs[: len(columns.users) // 8 + 1]
    old_index, state = states.separate(left)
    if state != old_index:
        active_arcs[:, state] = active_arcs[:, old_index]
    arcs[column >> 3, state] &= 255 ^ 1 << (column & 7)


def _build_label_matcher(
    labels: Sequence[bytes], tokens: Sequence[int]
) -> list[np.ndarray]:
    """Build an Aho-Corasick automaton over the labels, sharing unchanged transition blocks."""
    children: list[dict[int, int]] = [{}]
    token_by_node = {}
    for token in tokens:
        node = 0
        for byte in labels[token]:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        token_by_node[node] = token
    by_high = [[0] * 16] * len(children)
    by_low = [[0] * 16]
    longest = [0] * len(children)
    shorter = [0] * len(labels)
    queue = [(0, 0)]
    for node, suffix_link in queue:
        longest[node] = token_by_node.get(node, longest[suffix_link])
        if node in token_by_node:
            shorter[token_by_node[node]] = longest[suffix_link]
        suffix_row = by_high[suffix_link]
        row = list(by_high[suffix_link])
        for byte, child in children[node].items():
            high, low = divmod(byte, 16)
            if row[high] == suffix_row[high]:
                row[high] = len(by_low)
                by_low.append(list(by_low[suffix_row[high]]))
            by_low[row[high]][low] = child
            queue.append((child, by_low[suffix_row[high]][low]))
        by_high[node] = row
    return [np.array(table, np.int32) for table in (by_high, by_low, longest, shorter)]


def encode_words(
    automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode the words and return the token that ends at each byte of ``data``, or -1 if none."""
    token_ids = np.full(len(data), -1, np.int32)
    is_short = ends - starts <= _LOCKSTEP_BYTES
    _encode_words_vectorized(
        automaton, data, starts[is_short], ends[is_short], token_ids
    )
    for start, end in zip(starts[~is_short], ends[~is_short]):
        _encode_single_word(automaton, data[start:end].tobytes(), token_ids[start:end])
    return token_ids


def _encode_single_word(automaton: Automaton, word: bytes, out: np.ndarray) -> None:
    """Encode into ``out``: record the last token of each prefix's unique path, then backtrack."""
    tables = Automaton(*map(memoryview, automaton))
    node, states, last_tokens = 0, [_START_STATE], []
    for byte in word:
        node = tables.read(node, byte)
        token = tables.longest[node]
        while not tables.has_arc(states[-tables.length[token]], token):
            token = tables.shorter[token]
        last_tokens.append(token)
        states.append(tables.target[token])
    pos = len(word) - 1
    while pos >= 0:
        out[pos] = last_tokens[pos]
        pos -= tables.length[last_tokens[pos]]


def _encode_words_vectorized(
    automaton: Automaton,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    out: np.ndarray,
) -> None:
    """Encode many words at once, using the same algorithm as ``_encode_single_word``."""
    states = np.full(len(data), _START_STATE, np.int32)
    last_tokens = np.zeros(len(data), np.int32)
    pos = starts
    end = ends
    nodes = np.zeros(len(starts), np.int32)
    while len(pos):
        nodes = automaton.read(nodes, data[pos])
        pending, tokens = pos, automaton.longest[nodes]
        while len(pending):
            last_tokens[pending] = tokens
            no_arc = (
                automaton.has_arc(
                    states[pending + 1 - automaton.length[tokens]], tokens
                )
                == 0
            )
            pending = pending[no_arc]
            tokens = automaton.shorter[tokens[no_arc]]
        has_next = pos + 1 < end
        pos = pos[has_next] + 1
        end = end[has_next]
        nodes = nodes[has_next]
        states[pos] = automaton.target[last_tokens[pos - 1]]
    pos, start = ends - 1, starts
    while len(pos):
        out[pos] = last_tokens[pos]
        pos = pos - automaton.length[last_tokens[pos]]
        pos, start = pos[pos >= start], start[pos >= start]
