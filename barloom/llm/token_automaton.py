"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction starts from one state with a self-loop for every byte. Each merge ``u v -> w``, in rank
order, then adds an arc ``w`` parallel to every path ``u v``, and a new target state for ``u`` that
has no arc ``v`` (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
Any byte string matches exactly one path in the DFA, and that path's labels are its encoding.

All arcs with the same label share a target state, so the transition table only records which arcs
each state is missing. Labels are ordered so that each merge removes one contiguous interval, which
makes each row of the table a short list of interval boundaries.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from barloom.llm.batches import lengths_to_offsets
from barloom.llm.words import Ragged

_START_STATE = 0
_NONE = -1
_N_BYTES = 256
# At or below this many words, a vectorized NumPy step is slower than a plain Python loop.
_SMALL_BATCH_WORDS = 48

# The token ids of the left part, the right part and the merged result.
Merge = tuple[int, int, int]


class LabelTrie:
    """A trie that finds the labels matching the input at a given position, longest first."""

    def __init__(self, labels: dict[bytes, int], n_ids: int) -> None:
        node_ids, node_edges = {b"": 0}, [{}]
        self.next_shorter = np.full(n_ids, _NONE, np.int32)
        for label, token in labels.items():
            for size in range(1, len(label) + 1):
                parent_prefix = label[: size - 1]
                if label[:size] not in node_ids:
                    node_edges[node_ids[parent_prefix]][label[size - 1]] = node_ids[
                        label[:size]
                    ] = len(node_ids)
                    node_edges.append({})
                if parent_prefix in labels:
                    self.next_shorter[token] = labels[parent_prefix]
        self.token = np.array(
            [labels.get(prefix, _NONE) for prefix in node_ids], np.int32
        )

        # Each node reserves slots from its min to its max byte, and marks those it uses in ``parent``.
        min_bytes = np.array([min(edges, default=0) for edges in node_edges])
        max_bytes = np.array([max(edges, default=-1) for edges in node_edges])
        slot_offsets = _N_BYTES + lengths_to_offsets(max_bytes - min_bytes + 1)
        self.base = (slot_offsets[:-1] - min_bytes).astype(np.int32)
        self.parent, self.child = np.full(
            (2, slot_offsets[-1] + _N_BYTES), _NONE, np.int32
        )
        for node, (base, edges) in enumerate(zip(self.base.tolist(), node_edges)):
            for byte, child in edges.items():
                self.parent[base + byte], self.child[base + byte] = node, child

    def longest(self, words: Ragged) -> np.ndarray:
        """Return the longest label that starts at each byte position and ends within its word."""
        matches = np.full(len(words.values) + 1, _NONE, np.int32)
        starts = np.arange(len(words.values))
        remaining = np.repeat(words.offsets[1:], words.lengths()) - starts
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            slots = self.base[nodes] + words.values[starts + depth]
            has_child = self.parent[slots] == nodes
            nodes, depth = self.child[slots], depth + 1
            tokens = self.token[nodes]
            is_label = has_child & (tokens != _NONE)
            matches[starts[is_label]] = tokens[is_label]
            active = np.flatnonzero(has_child & (remaining > depth))
            starts = starts[active]
            nodes = nodes[active]
            remaining = remaining[active]
        return matches


class TokenAutomaton:
    """A BPE tokenization DFA, built from each token id's bytes (``labels``) and rank-ordered ``merges``."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]) -> None:
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len({labels[token] for token in byte_tokens}) != _N_BYTES:
            raise ValueError(
                "The vocabulary must have a token for each of the 256 bytes"
            )
        positions, widths = _assign_label_positions(len(labels), byte_tokens, merges)

        rows = [array("i")]
        targets = dict.fromkeys(byte_tokens, _START_STATE)
        defined = set(byte_tokens)
        for (left, right, merged), width in zip(merges, widths):
            if merged in defined or not {left, right} <= defined:
                raise ValueError(
                    "Each token must come from one merge of earlier tokens"
                )
            defined.add(merged)
            if left not in targets or right not in targets:
                continue
            row = rows[targets[left]]
            if bisect_right(row, positions[right]) % 2 == 0:
                targets[merged] = targets[right]
                targets[left] = len(rows)
                rows.append(
                    _remove_label_range(row, positions[right], positions[right] + width)
                )

        self.labels = Ragged(
            np.frombuffer(b"".join(labels), np.uint8),
            lengths_to_offsets([len(x) for x in labels]),
        )
        self.trie = LabelTrie({labels[token]: token for token in targets}, len(labels))
        self._pack(rows, targets, positions)

    def _pack(
        self, rows: list[array], targets: dict[int, int], positions: list[int]
    ) -> None:
        """Concatenate the transition rows of the states still in use into one sorted array."""
        stride = len(positions) + 1
        live_states = sorted({_START_STATE, *targets.values()})
        state_offsets = {
            state: index * stride for index, state in enumerate(live_states)
        }
        dtype = np.min_scalar_type(len(live_states) * stride)
        row_offsets = lengths_to_offsets([len(rows[state]) for state in live_states])
        self.borders = np.empty(row_offsets[-1], dtype)
        for state, start, stop in zip(live_states, row_offsets, row_offsets[1:]):
            self.borders[start:stop] = (
                np.array(rows[state], np.int64) + state_offsets[state]
            )
        self.places = np.array(positions, dtype)
        self.targets = np.zeros(len(positions), dtype)
        self.targets[list(targets)] = [
            state_offsets[state] for state in targets.values()
        ]

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self.borders, states + self.places[tokens], "right") % 2
            == 0
        )

    def encode(self, words: Ragged) -> Ragged:
        """Run all words through the automaton in lockstep and return the token ids of their paths.

        The search tries the longest label first and backtracks at dead ends. Each prefix of a word
        also has a unique path, so no position is entered twice and the running time is linear.
        """
        lengths = self.labels.lengths()
        next_shorter = self.trie.next_shorter
        longest = self.trie.longest(words)
        token_ending_at = np.full(len(words.values), _NONE, np.int32)
        start, end = words.offsets[:-1], words.offsets[1:]
        position, token = start, longest[start]
        while len(active := np.flatnonzero(position < end)) > _SMALL_BATCH_WORDS:
            start = start[active]
            end = end[active]
            position = position[active]
            token = token[active]
            prev_token = token_ending_at[position - 1]
            states = np.where(position == start, _START_STATE, self.targets[prev_token])
            backtrack = token == _NONE
            advance = ~backtrack & self.has_arc(states, token)

            token_ending_at[position[backtrack] - 1] = _NONE
            position += advance * lengths[token] - backtrack * lengths[prev_token]
            token_ending_at[position[advance] - 1] = token[advance]
            token = np.where(
                advance,
                longest[position],
                next_shorter[np.where(backtrack, prev_token, token)],
            )
        for cursor in np.column_stack([start, end, position, token])[active].tolist():
            self._finish(*cursor, *map(memoryview, (lengths, longest, token_ending_at)))
        is_token_end = token_ending_at != _NONE
        return Ragged(
            token_ending_at[is_token_end],
            lengths_to_offsets(is_token_end)[words.offsets],
        )

    def _finish(
        self, start: int, end: int, position: int, token: int, *buffers: memoryview
    ) -> None:
        """Finish encoding one word with a scalar version of the loop in ``encode``."""
        lengths, longest, token_ending_at = buffers
        tables = self.trie.next_shorter, self.borders, self.places, self.targets
        next_shorter, boundaries, label_positions, targets = map(memoryview, tables)
        while position < end:
            prev_token = token_ending_at[position - 1]
            state = _START_STATE if position == start else targets[prev_token]
            if token == _NONE:
                token_ending_at[position - 1] = _NONE
                position = position - lengths[prev_token]
                token = next_shorter[prev_token]
            elif bisect_right(boundaries, state + label_positions[token]) % 2 == 0:
                position += lengths[token]
                token_ending_at[position - 1], token = token, longest[position]
            else:
                token = next_shorter[token]

    def decode(self, token_ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to its bytes."""
        return token_ids.expand(self.labels)


def _assign_label_positions(
    n_ids: int, byte_tokens: list[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each label's position and the width of the interval that each merge removes.

    A state that loses the arc ``v`` never gains the arcs that later merges derive from ``v``, so
    those labels are positioned directly after ``v``, latest merge first.
    """
    subtree_sizes = [1] * n_ids
    relative_offsets = [0] * n_ids
    widths = []
    for left, right, merged in reversed(merges):
        relative_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    positions, next_position = [0] * n_ids, 0
    for token in byte_tokens:
        positions[token], next_position = (
            next_position,
            next_position + subtree_sizes[token],
        )
    for left, _, merged in merges:
        positions[merged] = positions[left] + relative_offsets[merged]
    return positions, widths[::-1]


def _remove_label_range(row: array, start: int, stop: int) -> array:
    """Return a copy of a state's transition row that also excludes the labels in ``[start, stop)``."""
    first = bisect_left(row, start)
    last = bisect_right(row, stop)
    new_boundaries = [
        boundary for boundary, index in ((start, first), (stop, last)) if index % 2 == 0
    ]
    return row[:first] + array("i", new_boundaries) + row[last:]
