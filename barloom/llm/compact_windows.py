"""Compact windows of token sequences, and the interval arithmetic for joining them.

In the Cartesian tree of a sequence's hashes, a node at ``centre`` spans ``left`` to ``right``.
Every subsequence that lies within that span and covers the centre has the centre's token as its
min-hash, so one window represents all of them (Peng, Wang and Deng, 2023). Of ``n`` tokens, about
``2 n / width`` have a span of ``width`` or more.
"""

from typing import NamedTuple

import numpy as np

from barloom.llm.batches import concat_ranges, stable_argsort, run_start_mask
from barloom.llm.words import Ragged

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


class CompactWindows(NamedTuple):
    """Each window's text index and token positions within that text. Bounds are inclusive."""

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Intervals(NamedTuple):
    """Closed intervals from ``first`` to ``last``, each with an integer group id."""

    group: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_compact_windows(hashes: Ragged, width: int) -> CompactWindows:
    """Return the nodes of each text's Cartesian tree that span at least ``width`` tokens.

    Hashes are compared by their upper 32 bits, with ties going to the leftmost position. Ancestors
    of a qualifying node also qualify, so the tree is built from the qualifying nodes only.
    """
    positions = np.arange(len(hashes.values), dtype=np.uint64)
    keys = hashes.values >> _POSITION_BITS << _POSITION_BITS | positions
    starts = concat_ranges(
        hashes.offsets[:-1], np.maximum(hashes.lengths() - width + 1, 0)
    )
    minima = _sliding_minima(keys, width)[starts]
    nodes = minima[run_start_mask(minima)]
    centres = (nodes & _POSITION_MASK).astype(np.int64)
    text_indices = np.searchsorted(hashes.offsets, centres, "right") - 1

    # The monotonic stack holds the tree's right spine. A smaller node ends the spans of those it pops.
    values, stack = nodes.tolist(), []
    prev_smaller = [-1] * len(values)
    next_smaller = [len(values)] * len(values)
    for node, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            next_smaller[stack.pop()] = node
        if stack:
            prev_smaller[node] = stack[-1]
        stack.append(node)

    bounds = np.concatenate([centres, [len(keys), -1]])
    text_starts = hashes.offsets[text_indices]
    text_ends = hashes.offsets[text_indices + 1]
    lefts = np.maximum(bounds[prev_smaller] + 1, text_starts)
    rights = np.minimum(bounds[next_smaller], text_ends) - 1
    return CompactWindows(
        text_indices, lefts - text_starts, centres - text_starts, rights - text_starts
    )


def find_covered_runs(intervals: Intervals, min_depth: int) -> Intervals:
    """Return the sorted maximal runs covered by at least ``min_depth`` intervals of one group."""
    group_offsets = intervals.group.astype(np.int64) << _POSITION_BITS
    events = np.concatenate(
        [group_offsets + intervals.first, group_offsets + intervals.last + 1]
    )
    order = np.argsort(events, kind="stable")
    depths = np.cumsum(np.where(order < len(group_offsets), 1, -1))
    is_last_at_point = np.roll(run_start_mask(events[order]), -1)
    points = events[order][is_last_at_point]
    is_covered = depths[is_last_at_point] >= min_depth
    boundaries = points[np.diff(is_covered, prepend=False)]
    firsts = boundaries[::2]
    lasts = boundaries[1::2] - 1
    return Intervals(
        firsts >> _POSITION_BITS, firsts & _POSITION_MASK, lasts & _POSITION_MASK
    )


def clip_intervals(intervals: Intervals, runs: Intervals) -> Intervals:
    """Intersect intervals with the runs of the same group from ``find_covered_runs``.

    In the result, ``group`` is the index of the input interval that each intersection came from.
    """
    offsets, run_offsets = (
        x.group.astype(np.int64) << _POSITION_BITS for x in (intervals, runs)
    )
    lows = np.searchsorted(run_offsets + runs.last, offsets + intervals.first)
    highs = np.searchsorted(run_offsets + runs.first, offsets + intervals.last, "right")
    interval_idx = np.repeat(np.arange(len(offsets)), highs - lows)
    run_idx = concat_ranges(lows, highs - lows)
    firsts = np.maximum(intervals.first[interval_idx], runs.first[run_idx])
    return Intervals(
        interval_idx,
        firsts,
        np.minimum(intervals.last[interval_idx], runs.last[run_idx]),
    )


def sliding_jaccard(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Compute the Jaccard similarity of each ``width``-token window of two aligned sequences."""
    union_size = _sliding_distinct_count(np.column_stack([a, b]).ravel(), 2 * width)[
        ::2
    ]
    return (
        _sliding_distinct_count(a, width)
        + _sliding_distinct_count(b, width)
        - union_size
    ) / union_size


def _sliding_distinct_count(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count distinct tokens per window, skipping any whose previous occurrence is in the window."""
    order = stable_argsort(tokens)
    previous = np.where(run_start_mask(tokens[order]), -1, np.roll(order, 1))
    n_entering = np.bincount(
        np.maximum(previous, order - width) + 1, minlength=len(tokens)
    )
    return (np.cumsum(n_entering) - np.arange(len(tokens)))[: len(tokens) - width + 1]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
