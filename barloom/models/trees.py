"""Fully grown, bagged classification trees for one ticker's rows (Breiman, 2001).

MLlib fits one model per Spark job, which rules it out for a forest per ticker. These helpers run
inside the grouped Spark jobs of :mod:`barloom.models.per_ticker`. A *subforest* is a subset of a
forest's trees that shares one random number generator. Subforests of many series are trained in
batches, one level at a time, so that NumPy operations are vectorized across all their nodes.
Indices are always in range; ``take`` uses ``mode="wrap"`` only because it is faster.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from math import gcd, isqrt
from typing import NamedTuple

import numpy as np
from numpy.random import Generator, default_rng

LEAF = -1

# Limits on rows times trees, per subforest and per training batch. They bound a task's memory.
_SAMPLES_PER_SUBFOREST = 60_000
_MAX_SAMPLES_PER_BATCH = 1_000_000

# Longer series are batched separately, so that the sort keys of shorter ones fit in 16 bits.
_MAX_SHORT_ROWS = 2_047

# Nodes are padded to the next of these sizes and split in blocks that fit in the CPU cache.
# Larger nodes, and those with too few others of similar size, are processed as one flat array.
_BLOCK_HEIGHTS = (
    2,
    3,
    4,
    6,
    8,
    12,
    16,
    20,
    24,
    32,
    40,
    48,
    64,
    80,
    96,
    112,
    128,
    160,
    192,
    256,
)
_BLOCK_HEIGHTS += (320, 384, 512)
_MIN_BLOCK_SAMPLES = 3_000
_MAX_BLOCK_SAMPLES = 40_000

# Blocks with at least this width-to-height ratio are sorted and summed with whole-row operations.
_WIDE_BLOCK_THRESHOLD = 30

# Up to this many rows are scored with bitsets, whose memory use is quadratic in the row count.
_MAX_BITSET_ROWS = 1_024

# Number of traversal steps between removals of the rows that have reached a leaf.
_STEPS_PER_SWEEP = 4

# Once a block this large has been freed, glibc keeps the memory of smaller arrays for reuse. Until
# then it returns that memory to the OS, and every tree level has to allocate new pages.
_REUSED_BYTES = 31 * 2**20


class SubForest(NamedTuple):
    """Trees stored in level order: the roots, then the two children of each split node."""

    n_trees: int
    inputs: np.ndarray  # index of the node's split feature, or LEAF
    values: np.ndarray  # split threshold, or the positive-class fraction for a leaf


class TrainingSeries(NamedTuple):
    """Float32 features ``x``, binary labels ``y``, and the shard of the forest to train."""

    x: np.ndarray
    y: np.ndarray
    share: int = 0
    n_shares: int = 1


class _BootstrapSamples(NamedTuple):
    """The bootstrap samples and random number generator of one subforest."""

    series_no: int
    first_row: int  # offset of the series in the concatenated rows of all series
    draws: np.ndarray  # for each tree, how many times each row of the series was drawn
    rng: Generator


class _NodeSamples(NamedTuple):
    """The sampled rows of the nodes still to be split, stored contiguously by node.

    This lets ``repeat`` broadcast per-node values to samples, which is far faster than indexing.
    """

    row: np.ndarray
    code: np.ndarray  # 2 * draw count + label


def grow_forest(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int,
    seed: int,
    share: int = 0,
    n_shares: int = 1,
) -> Iterator[SubForest]:
    """Yield the subforests of a single series. See :func:`grow_forests`."""
    return (
        subforest
        for _, subforest in grow_forests(
            [TrainingSeries(x, y, share, n_shares)], n_trees, seed
        )
    )


def grow_forests(
    series: Sequence[TrainingSeries], n_trees: int, seed: int
) -> Iterator[tuple[int, SubForest]]:
    """Train a forest for each non-empty series, yielding ``(series index, subforest)`` pairs.

    Each subforest has its own random number generator, so the result does not depend on how a
    forest is sharded or on which other series are in the batch.
    """
    np.empty(_REUSED_BYTES, np.uint8)
    sorted_values, ranks = map(
        np.hstack, zip(*(_rank_inputs(item.x) for item in series))
    )
    y = np.concatenate([item.y for item in series]).astype(np.int32)
    for bags in _batch_subforests(_draw_bootstrap_samples(series, n_trees, seed)):
        yield from zip(
            (bag.series_no for bag in bags),
            _grow_subforests(sorted_values, ranks, y, bags),
        )


def count_votes(subforest: SubForest, x: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each row of ``x``, summed over the trees."""
    leaf_probs = subforest.values.compress(subforest.inputs == LEAF)
    if len(x) <= _MAX_BITSET_ROWS and ((leaf_probs == 0) | (leaf_probs == 1)).all():
        return _count_votes_bitset(subforest, x)
    return _votes_by_walking(subforest, x)


def _count_votes_bitset(subforest: SubForest, x: np.ndarray) -> np.ndarray:
    """Count votes bottom-up with a bitset of positive rows per node. Requires pure leaves."""
    (split_nodes,) = (subforest.inputs != LEAF).nonzero()
    goes_right = _threshold_bitsets(
        x, subforest.inputs.take(split_nodes), subforest.values.take(split_nodes)
    )
    positive_bits = (-(subforest.values == 1).astype(np.int64))[:, None].repeat(
        goes_right.shape[1], axis=1
    )
    left = positive_bits[subforest.n_trees :: 2]
    right = positive_bits[subforest.n_trees + 1 :: 2]

    level_starts = [0]
    while level_starts[-1] < len(split_nodes):
        level_starts.append(
            int(split_nodes.searchsorted(subforest.n_trees + 2 * level_starts[-1]))
        )
    for end, start in pairwise(reversed(level_starts)):
        level = slice(start, end)
        positive_bits[split_nodes[level]] = left[level] ^ (
            (left[level] ^ right[level]) & goes_right[level]
        )
    predictions = np.unpackbits(
        positive_bits[: subforest.n_trees].view(np.uint8), axis=1, count=len(x)
    )
    return predictions.sum(axis=0, dtype=float)


def _threshold_bitsets(
    x: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return, per split, a bitset of the rows above its threshold. NaN is never above it."""
    n_rows = len(x)
    features = np.arange(x.shape[1])[:, None]
    keys = _encode_sort_keys(features, np.fmax(x.T, -np.inf, dtype=np.float32))
    row_bits = n_rows.bit_length()
    packed = np.sort(keys << row_bits | np.arange(n_rows))
    keys = packed >> row_bits
    order = packed & ((1 << row_bits) - 1)
    top_rows = np.zeros((n_rows + 1, len(features), -(-n_rows // 64)), np.int64)
    top_rows.view(np.uint8)[np.arange(n_rows, 0, -1), features, order >> 3] = 128 >> (
        order & 7
    )
    np.bitwise_or.accumulate(
        top_rows, out=top_rows
    )  # entry n holds each feature's top n rows

    split_features = split_features.astype(np.intp)
    n_below = keys.ravel().searchsorted(
        _encode_sort_keys(split_features, np.fmin(thresholds, np.inf)), "right"
    )
    indices = ((split_features + 1) * n_rows - n_below) * len(features) + split_features
    return top_rows.reshape(-1, top_rows.shape[2]).take(indices, axis=0)


def _encode_sort_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode integer keys that sort by feature index, then by float32 value."""
    bits = values.view(np.int32)
    return (features << 32) + (bits >> 31 | 1) * (bits & (2**31 - 1))


def _votes_by_walking(subforest: SubForest, x: np.ndarray) -> np.ndarray:
    """Count votes by traversing every tree for every row."""
    is_leaf = subforest.inputs == LEAF
    # A leaf is its own left child and never sends a row to the right.
    left = np.where(
        is_leaf,
        np.arange(len(is_leaf)),
        subforest.n_trees + 2 * np.cumsum(~is_leaf) - 2,
    )
    threshold = np.where(is_leaf, np.inf, subforest.values)
    leaf_prob = np.where(is_leaf, subforest.values, 0)
    column_start = np.maximum(subforest.inputs, 0, dtype=np.intp) * len(x)
    flat_x = x.ravel("F")

    votes = np.zeros(len(x))  # in float64, the probabilities sum exactly in any order
    node, row = np.indices((subforest.n_trees, len(x))).reshape(2, -1)
    while len(node):
        for _ in range(_STEPS_PER_SWEEP):
            flat_idx = column_start.take(node, mode="wrap")
            flat_idx += row
            goes_right = flat_x.take(flat_idx, mode="wrap") > threshold.take(
                node, mode="wrap"
            )
            node = left.take(node, mode="wrap")
            node += goes_right
        votes += np.bincount(row, leaf_prob.take(node, mode="wrap"), len(x))
        active = np.flatnonzero(~is_leaf.take(node, mode="wrap"))
        node, row = node.take(active), row.take(active)
    return votes


def _rank_inputs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's sorted values and each row's rank (the number of smaller values)."""
    columns = np.ascontiguousarray(x.T)
    sorted_values = np.sort(columns)
    return sorted_values, np.array(
        list(map(np.ndarray.searchsorted, sorted_values, columns)), np.int32
    )


def _draw_bootstrap_samples(
    series: Sequence[TrainingSeries], n_trees: int, seed: int
) -> Iterator[_BootstrapSamples]:
    """Yield the bootstrap samples of each subforest."""
    first_row = 0
    for series_no, (_, y, share, n_shares) in enumerate(series):
        if not (n_rows := len(y)):
            continue
        trees_per_subforest = max(1, _SAMPLES_PER_SUBFOREST // n_rows)
        for first_tree in range(0, n_trees, trees_per_subforest)[share::n_shares]:
            rng = default_rng([seed, first_tree])
            size = min(trees_per_subforest, n_trees - first_tree)
            indices = (
                rng.integers(n_rows, size=(size, n_rows))
                + n_rows * np.arange(size)[:, None]
            )
            draws = np.bincount(indices.ravel(), minlength=indices.size).reshape(
                indices.shape
            )
            yield _BootstrapSamples(series_no, first_row, draws, rng)
        first_row += n_rows


def _batch_subforests(
    bags: Iterable[_BootstrapSamples],
) -> Iterator[list[_BootstrapSamples]]:
    """Group subforests into size-limited batches, keeping long and short series separate."""
    pending = {}
    for bag in bags:
        is_long = bag.draws.shape[1] > _MAX_SHORT_ROWS
        pending.setdefault(is_long, []).append(bag)
        if (
            sum(queued.draws.size for queued in pending[is_long])
            >= _MAX_SAMPLES_PER_BATCH
        ):
            yield pending.pop(is_long)
    yield from pending.values()


def _init_roots(
    bag: _BootstrapSamples, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows and codes of a subforest's samples, and the counts of its root nodes."""
    n_trees, n_rows = bag.draws.shape
    indices = np.flatnonzero(bag.draws > 0)
    tree_offsets = np.arange(0, bag.draws.size + 1, n_rows)
    starts = indices.searchsorted(tree_offsets)
    sizes = np.diff(starts)
    row = indices - (tree_offsets[:-1] - bag.first_row).repeat(sizes)
    draws = bag.draws.take(indices, mode="wrap").astype(y.dtype)
    labels = y.take(row, mode="wrap")
    counts = [
        sizes,
        np.full(n_trees, n_rows),
        np.add.reduceat(draws * labels, starts[:-1]),
    ]
    return row, 2 * draws + labels, np.array(counts, np.int32)


def _grow_subforests(
    sorted_values: np.ndarray,
    ranks: np.ndarray,
    y: np.ndarray,
    bags: Sequence[_BootstrapSamples],
) -> list[SubForest]:
    """Train all trees of a batch together, then partition the nodes by subforest."""
    # ``counts`` holds, for each node of a level: distinct rows, total draws and positive draws.
    row, code, counts = map(np.hstack, zip(*(_init_roots(bag, y) for bag in bags)))
    n_trees, n_rows = zip(*(bag.draws.shape for bag in bags))
    rngs = [bag.rng for bag in bags]
    bag_ids = np.arange(len(bags)).repeat(n_trees)

    code_bits = int(code.max()).bit_length()
    key_type = np.uint16 if (max(n_rows) + 1) << code_bits <= 2**16 else np.int32
    ranks = (ranks << code_bits).astype(
        key_type
    )  # pre-shifted to their position in the sort keys
    samples = _NodeSamples(row, code.astype(key_type))

    # All left children are processed before the right ones. ``nodes`` holds level-order indices.
    nodes = np.arange(len(bag_ids))
    n_nodes = len(bag_ids)
    levels = [(nodes, bag_ids, counts)]
    level_splits = []
    is_impure = _is_impure(counts)
    nodes = nodes[is_impure]
    bag_ids = bag_ids[is_impure]
    samples, counts = _filter_nodes(samples, counts, is_impure)
    while len(nodes):
        node_ranks = _level_order_ranks(nodes)
        splits = _choose_splits(
            ranks, code_bits, samples, counts, node_ranks, bag_ids, rngs
        )
        is_split = (
            splits[1] < splits[2]
        )  # false if a node's rows differ only in their labels
        if not is_split.all():
            nodes, (samples, counts) = nodes[is_split], _filter_nodes(
                samples, counts, is_split
            )
            splits = splits[:, is_split]
            node_ranks = _level_order_ranks(nodes)
            bag_ids = bag_ids[is_split]
        level_splits.append((nodes, bag_ids, splits[:3]))

        left_nodes = n_nodes + 2 * node_ranks
        sizes = counts[0].astype(np.intp)
        nodes = np.concatenate([left_nodes, left_nodes + 1])
        bag_ids = np.tile(bag_ids, 2)
        counts = np.concatenate([splits[3:], counts - splits[3:]], axis=1)
        levels.append((nodes, bag_ids, counts))
        n_nodes += len(nodes)

        is_impure, split_ranks = _is_impure(counts), (splits[1] << code_bits).astype(
            key_type
        )
        samples = _partition_samples(
            ranks, samples, sizes, splits[0], split_ranks, is_impure
        )
        nodes, bag_ids, counts = (
            arr.compress(is_impure, axis=-1) for arr in levels[-1]
        )

    features = np.full(n_nodes, LEAF, np.int16)
    values = np.empty(n_nodes, np.float32)
    all_bag_ids = np.empty(n_nodes, np.min_scalar_type(len(bags)))
    for nodes, bag_ids, (_, n_draws, n_positives) in levels:
        all_bag_ids[nodes], values[nodes] = bag_ids, n_positives / n_draws
    first_rows = np.array([bag.first_row for bag in bags])
    for nodes, bag_ids, splits in level_splits:
        indices = splits[1:] + (
            splits[0] * sorted_values.shape[1] + first_rows.take(bag_ids)
        )
        features[nodes], values[nodes] = splits[0], _split_threshold(
            *sorted_values.take(indices)
        )
    nodes_by_bag = np.split(
        all_bag_ids.argsort(kind="stable"), np.bincount(all_bag_ids).cumsum()[:-1]
    )
    return [
        SubForest(n, features.take(idx), values.take(idx))
        for n, idx in zip(n_trees, nodes_by_bag)
    ]


def _is_impure(counts: np.ndarray) -> np.ndarray:
    return (counts[2] > 0) & (counts[2] < counts[1])


def _level_order_ranks(nodes: np.ndarray) -> np.ndarray:
    """Return the zero-based level-order rank of each of ``nodes``, which must be distinct."""
    offsets_from_end = nodes.max(initial=0) - nodes
    return len(nodes) - np.bincount(offsets_from_end).cumsum().take(offsets_from_end)


def _filter_nodes(
    samples: _NodeSamples, counts: np.ndarray, node_mask: np.ndarray
) -> tuple[_NodeSamples, np.ndarray]:
    """Return the samples and counts of the nodes selected by ``node_mask``."""
    sample_mask = node_mask.repeat(counts[0])
    return (
        _NodeSamples(samples.row[sample_mask], samples.code[sample_mask]),
        counts[:, node_mask],
    )


def _partition_samples(
    ranks: np.ndarray,
    samples: _NodeSamples,
    sizes: np.ndarray,
    split_features: np.ndarray,
    split_ranks: np.ndarray,
    child_mask: np.ndarray,
) -> _NodeSamples:
    """Partition samples among the children in ``child_mask``, with all left children first."""
    indices = np.multiply(split_features, ranks.shape[1], dtype=np.intp).repeat(sizes)
    indices += samples.row
    goes_right = ranks.take(indices, mode="wrap") > split_ranks.repeat(sizes)
    masks = child_mask.reshape(2, -1).repeat(sizes, axis=1)
    order = np.concatenate(
        [*(masks[0] > goes_right).nonzero(), *(masks[1] & goes_right).nonzero()]
    )
    return _NodeSamples(
        samples.row.take(order, mode="wrap"), samples.code.take(order, mode="wrap")
    )


def _split_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    midpoint = lower + (upper - lower) / 2
    return np.where(midpoint < upper, midpoint, lower)


def _choose_splits(
    ranks: np.ndarray,
    code_bits: int,
    samples: _NodeSamples,
    counts: np.ndarray,
    node_ranks: np.ndarray,
    bag_ids: np.ndarray,
    rngs: Sequence[Generator],
) -> np.ndarray:
    """Find each node's best split among sqrt(n) random features, or all if those are constant."""
    n_features = len(ranks)
    candidates = _sample_features(
        n_features, isqrt(n_features), node_ranks, bag_ids, rngs
    )
    splits = _cuts_by_size(ranks, code_bits, samples, counts, candidates)
    if (unsplit := splits[1] == splits[2]).any():
        all_features = _sample_features(
            n_features,
            n_features,
            _level_order_ranks(node_ranks[unsplit]),
            bag_ids[unsplit],
            rngs,
        )
        splits[:, unsplit] = _best_cuts(
            ranks, code_bits, *_filter_nodes(samples, counts, unsplit), all_features
        )
    return splits


def _sample_features(
    n_features: int,
    n_candidates: int,
    node_ranks: np.ndarray,
    bag_ids: np.ndarray,
    rngs: Sequence[Generator],
) -> np.ndarray:
    """Sample features without replacement for each node, using its subforest's generator.

    Each permutation of the features is divided among several consecutive nodes of a subforest.
    """
    nodes_per_shuffle = n_features // n_candidates
    n_nodes = np.bincount(bag_ids)
    n_shuffles = n_nodes // nodes_per_shuffle + (n_nodes > 0)
    random_keys = [
        rng.random((n, n_features), np.float32) for rng, n in zip(rngs, n_shuffles) if n
    ]
    candidates = (
        np.concatenate(random_keys)
        .argsort()[:, : nodes_per_shuffle * n_candidates]
        .reshape(-1, n_candidates)
    )
    n_unused = nodes_per_shuffle * n_shuffles - n_nodes
    return candidates.take(
        node_ranks + (n_unused.cumsum() - n_unused).take(bag_ids), axis=0
    )


def _cuts_by_size(
    ranks: np.ndarray,
    code_bits: int,
    samples: _NodeSamples,
    counts: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Find the same splits as :func:`_best_cuts`, bucketing similarly sized nodes into blocks."""
    sizes = counts[0]
    splits = np.empty((6, len(candidates)), np.int32)
    starts = sizes.cumsum() - sizes
    is_remaining = np.ones(len(sizes), bool)
    buckets = (
        np.searchsorted(_BLOCK_HEIGHTS, np.arange(sizes.max() + 1))
        .astype(np.uint8)
        .take(sizes)
    )
    for bucket, (height, bucket_size) in enumerate(
        zip(_BLOCK_HEIGHTS, np.bincount(buckets).tolist())
    ):
        if bucket_size * height < _MIN_BLOCK_SAMPLES:
            continue
        (bucket_nodes,) = (buckets == bucket).nonzero()
        is_remaining[bucket_nodes] = False
        step = bucket_size // (bucket_size * height // _MAX_BLOCK_SAMPLES + 1) + 1
        for offset in range(0, bucket_size, step):
            nodes = bucket_nodes[offset : offset + step]
            indices = starts.take(nodes) + np.arange(height)[:, None]
            block = _NodeSamples(*(arr.take(indices, mode="wrap") for arr in samples))
            splits[:, nodes] = _find_block_splits(
                ranks,
                code_bits,
                block,
                counts.take(nodes, axis=1),
                candidates.take(nodes, axis=0),
            )
    if len(remaining := np.flatnonzero(is_remaining)):
        sizes = sizes.take(remaining)
        indices = (starts.take(remaining) - sizes.cumsum() + sizes).repeat(
            sizes
        ) + np.arange(sizes.sum())
        flat_samples = _NodeSamples(
            *(arr.take(indices, mode="wrap") for arr in samples)
        )
        splits[:, remaining] = _best_cuts(
            ranks, code_bits, flat_samples, counts[:, remaining], candidates[remaining]
        )
    return splits


def _find_block_splits(
    ranks: np.ndarray,
    code_bits: int,
    block: _NodeSamples,
    counts: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Find the best splits in a block with one column per node, padded with subsequent samples.

    Many short sorts are cheaper than one long one. Array axes are (position, candidate, node), so
    that all other steps are vectorized across nodes. Gains must round exactly as in
    :func:`_best_cuts`, or a tree would depend on how many others are in its batch.
    """
    (height, n_nodes), (sizes, n_draws, n_positives) = block.row.shape, counts
    indices = block.row[:, None] + np.multiply(candidates.T, ranks.shape[1], order="C")
    keys = ranks.take(indices, mode="wrap")
    del indices
    # With all bits set, padding sorts last, and its gain is -1.
    padding = (
        sizes.astype(np.int16) - np.arange(1, height + 1, dtype=np.int16)[:, None]
    ) >> 15
    keys |= (block.code | padding.astype(keys.dtype) & np.iinfo(keys.dtype).max)[
        :, None
    ]
    keys = _sort_columns(keys.reshape(height, -1)).reshape(keys.shape)

    left_draws = keys[:-1] >> 1
    left_draws &= (1 << code_bits - 1) - 1
    left_positives = keys[:-1] & 1
    left_positives *= left_draws
    _cumsum_in_place(left_draws)
    _cumsum_in_place(left_positives)

    left = left_draws.astype(np.float32)
    gain = left_positives.astype(np.float32)
    scratch = left * (n_positives / n_draws).astype(np.float32)
    gain -= scratch
    gain *= gain
    left *= np.subtract(n_draws.astype(np.float32), left, out=scratch)
    with np.errstate(
        divide="ignore", invalid="ignore"
    ):  # occurs at and after a node's last sample
        gain /= left
    keys >>= code_bits
    gain = gain.view(np.int32)
    gain |= -(keys[1:] == keys[:-1]).view(np.int8)

    gain_by_pos = gain.max(axis=1)
    gain_by_pos |= padding[1:]
    best_pos = gain_by_pos.argmax(axis=0)
    nodes = np.arange(n_nodes)
    flat_idx = best_pos * candidates.size + nodes
    best_candidate = gain.take(
        flat_idx[:, None] + np.arange(0, candidates.size, n_nodes)
    ).argmax(axis=1)
    flat_idx += best_candidate * n_nodes
    boundary_ranks = keys.take(flat_idx), keys.take(flat_idx + candidates.size)
    left_counts = best_pos + 1, left_draws.take(flat_idx), left_positives.take(flat_idx)
    return np.array(
        [candidates[nodes, best_candidate], *boundary_ranks, *left_counts], np.int32
    )


def _sort_columns(keys: np.ndarray) -> np.ndarray:
    """Return ``keys`` with each column sorted. The input array is overwritten.

    NumPy's sort has a per-column overhead, while a sorting network is vectorized across columns.
    """
    height, width = keys.shape
    if width < _WIDE_BLOCK_THRESHOLD * height:
        columns = keys.T.astype(
            np.int32, order="C"
        )  # few CPUs sort 16-bit integers quickly
        columns.sort()
        keys[:] = columns.T
        return keys
    rows, scratch = list(keys), np.empty_like(keys[0])
    for low, high in _sorting_network(height):
        np.minimum(rows[low], rows[high], out=scratch)
        np.maximum(rows[low], rows[high], out=rows[high])
        rows[low], scratch = scratch, rows[low]
    return np.array(rows)


@cache
def _sorting_network(size: int) -> list[tuple[int, int]]:
    """Return the compare-and-swap index pairs of Batcher's merge exchange (Knuth, 5.2.2 M)."""
    strides = [1 << bit for bit in reversed(range((size - 1).bit_length()))]
    pairs = []
    for i, stride in enumerate(strides):
        for gap, side in [
            (stride, 0),
            *((prev_stride - stride, stride) for prev_stride in strides[:i]),
        ]:
            pairs += [
                (low, low + gap) for low in range(size - gap) if low & stride == side
            ]
    return pairs


def _cumsum_in_place(counts: np.ndarray) -> None:
    """Compute cumulative sums along axis 0 in place. None overflows, so several can share a word."""
    rows = counts.reshape(len(counts), -1)
    if rows.shape[1] >= _WIDE_BLOCK_THRESHOLD * len(rows):
        for prev_row, row in pairwise(rows):
            row += prev_row
    else:
        words = rows.view(f"u{gcd(rows[0].nbytes, 8)}")
        np.add.accumulate(words, dtype=words.dtype, out=words)


def _best_cuts(
    ranks: np.ndarray,
    code_bits: int,
    samples: _NodeSamples,
    counts: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return each node's best Gini split: feature, ranks on either side, and left child counts."""
    sizes = counts[0].astype(np.intp)
    n_draws = counts[1]
    n_positives = counts[2]
    ends = sizes.cumsum()
    rank_bits = ranks.shape[1].bit_length()
    starts, last_idx = ends - sizes, ends - 1
    rank_keys, code = _sort_by_candidates(ranks, code_bits, samples, sizes, candidates)
    left_draws, left_positives = _cumulative_counts(code, counts, starts, rank_bits)
    del code  # lets the next array reuse this memory while it is still in the CPU cache

    # Gini gain is proportional to (left positives - expected left positives)^2 / (left * right).
    left = left_draws.astype(np.float32)
    gain = left_positives.astype(np.float32)
    gain -= left * (n_positives / n_draws).astype(np.float32).repeat(sizes)
    gain *= gain
    total = n_draws.astype(np.float32).repeat(sizes)
    total[last_idx] = (
        0  # avoid dividing by zero at a node's last sample, whose gain is ignored
    )
    left *= total - left
    gain /= left
    # Gains are non-negative, so their int32 views order the same way. All bits set means -1.
    gain = gain.view(np.int32)
    rank_keys = rank_keys.ravel()
    gain.ravel()[:-1] |= -(rank_keys[1:] == rank_keys[:-1]).view(
        np.int8
    )  # cannot split between ties

    gain_by_pos = gain.max(axis=0)
    gain_by_pos[last_idx] = -2  # cannot split after a node's last sample
    (max_positions,) = (
        gain_by_pos == np.maximum.reduceat(gain_by_pos, starts).repeat(sizes)
    ).nonzero()
    best_pos = max_positions.take(max_positions.searchsorted(starts))
    best_candidate = gain.take(best_pos, axis=1).argmax(axis=0)
    flat_idx = best_candidate * len(gain_by_pos) + best_pos
    split_features = candidates.take(
        best_candidate + np.arange(0, candidates.size, candidates.shape[1])
    )
    left_counts = (
        best_pos - starts + 1,
        left_draws.take(flat_idx),
        left_positives.take(flat_idx),
    )
    splits = np.array(
        [
            split_features,
            rank_keys.take(flat_idx),
            rank_keys.take(flat_idx + 1),
            *left_counts,
        ]
    )
    splits[1:3] &= (1 << rank_bits) - 1
    return splits.astype(np.int32)


def _sort_by_candidates(
    ranks: np.ndarray,
    code_bits: int,
    samples: _NodeSamples,
    sizes: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the samples' sorted (node, rank) keys and codes, with one row per candidate feature.

    Node, rank and code are packed into one integer, since sorting is far faster than ``argsort``.
    """
    n_rows = ranks.shape[1]
    node_shift = n_rows.bit_length() + code_bits
    key_type = np.int32 if len(candidates).bit_length() + node_shift < 32 else np.int64
    indices = np.multiply(candidates.T, n_rows, order="C").repeat(sizes, axis=1)
    indices += samples.row
    keys = ranks.take(indices, mode="wrap").astype(key_type, copy=False)
    keys |= (np.arange(len(sizes), dtype=key_type) << node_shift).repeat(
        sizes
    ) | samples.code
    keys.sort()
    rank_keys = keys >> code_bits
    keys &= (1 << code_bits) - 1
    return rank_keys, keys


def _cumulative_counts(
    code: np.ndarray, counts: np.ndarray, starts: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative draws and positives within each node. Both must fit in ``n_bits``.

    They are packed into one running sum, which is reset at each node boundary by subtracting the
    previous node's totals.
    """
    n_draws, n_positives = counts[1], counts[2]
    sum_type = np.int32 if 2 * n_bits < 32 else np.int64
    sums = (code & 1).astype(sum_type, copy=False)
    sums |= 1 << n_bits
    sums *= code >> 1
    prev_totals = np.zeros(code.shape[1], sum_type)
    prev_totals[starts[1:]] = (n_draws.astype(sum_type) << n_bits | n_positives)[:-1]
    sums -= prev_totals
    sums.cumsum(axis=1, dtype=sum_type, out=sums)
    draws = sums >> n_bits
    sums &= (1 << n_bits) - 1
    return draws, sums
