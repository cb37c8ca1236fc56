"""Align two tokenizations of the same bytes by skipping along diagonals.

While two tokenizers agree, token ``i`` of one ends where token ``i + shift`` of the other does. A
cursor probes that diagonal in blocks of doubling width and jumps to the first mismatch. It then
steps through that irregular (not 1:1) group and resumes on a diagonal with a new shift.

Each probe compares the whole block. Checking only the last offset is not enough, because a 1:2
group and a 2:1 group cancel out. Cursors are vectorized, each running from a common boundary to
the next cursor's start, so the number of NumPy calls does not grow with text length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TOKENS_PER_CURSOR = 32
_FIRST_PROBE, _WIDEST_PROBE = 4, 1024
# Fall back to binary search if a group has not ended after this many steps.
_MAX_STEPS = 32


def find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask per tokenization that marks the last token of each aligned group.

    Both inputs are increasing byte offsets with the same last value. Texts may be concatenated.
    """
    a_is_boundary = np.ones(len(a_ends), bool)
    b_is_boundary = np.ones(len(b_ends), bool)
    i, j, stop = _init_cursors(a_ends, b_ends)
    # Row n is the block starting at token n. Different padding values terminate every diagonal.
    a = sliding_window_view(
        np.append(a_ends, np.full(_WIDEST_PROBE, -1)), _WIDEST_PROBE
    )
    b = sliding_window_view(
        np.append(b_ends, np.full(_WIDEST_PROBE, -2)), _WIDEST_PROBE
    )
    while len(i):
        run_lengths = _diagonal_lengths(a, b, i, j, stop - i)
        active = np.flatnonzero(i + run_lengths < stop)
        i = (i + run_lengths)[active]
        j = (j + run_lengths)[active]
        stop = stop[active]
        _skip_irregular_groups(a_ends, b_ends, i, j, stop, a_is_boundary, b_is_boundary)
    return a_is_boundary, b_is_boundary


def _init_cursors(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cursor's start indices in ``a`` and ``b``, and its stop index in ``a``."""
    candidates = np.arange(_TOKENS_PER_CURSOR, len(a), _TOKENS_PER_CURSOR)
    b_indices = np.searchsorted(b, a[candidates - 1])
    is_common = b[b_indices] == a[candidates - 1]
    i = np.append(0, candidates[is_common])
    j = np.append(0, b_indices[is_common] + 1)
    return i, j, np.append(i[1:], len(a))


def _diagonal_lengths(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count consecutive 1:1 token matches from each cursor, probing until ``limits`` is reached."""
    run_lengths = np.zeros(len(i), np.int64)
    active = np.arange(len(i))
    width = _FIRST_PROBE
    while len(active):
        n_matched = run_lengths[active]
        mismatches = (
            a[i[active] + n_matched, :width] != b[j[active] + n_matched, :width]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_match = (first_mismatch == 0) & ~mismatches[:, 0]
        run_lengths[active] = n_matched = n_matched + first_mismatch + all_match * width
        active = active[all_match & (n_matched < limits[active])]
        width = min(2 * width, _WIDEST_PROBE)
    return run_lengths


def _skip_irregular_groups(
    a: np.ndarray,
    b: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    stop: np.ndarray,
    a_is_boundary: np.ndarray,
    b_is_boundary: np.ndarray,
) -> None:
    """Advance each cursor past its irregular group and unmark the inner tokens, in place."""
    active = np.arange(len(i))
    for _ in range(_MAX_STEPS):
        offset_diff = a[i[active]] - b[j[active]]
        for is_boundary, cursor, is_behind in (
            (a_is_boundary, i, offset_diff < 0),
            (b_is_boundary, j, offset_diff > 0),
        ):
            advancing = active[is_behind]
            is_boundary[cursor[advancing]] = False
            cursor[advancing] += 1
        if not len(active := active[offset_diff != 0]):
            break
    for k in active.tolist():
        remaining_ends = a[i[k] : stop[k]]
        b_indices = np.searchsorted(b, remaining_ends)
        n_inner = np.argmax(b[b_indices] == remaining_ends)
        a_is_boundary[i[k] : i[k] + n_inner] = b_is_boundary[
            j[k] : b_indices[n_inner]
        ] = False
        i[k], j[k] = i[k] + n_inner, b_indices[n_inner]
    i += 1
    j += 1
