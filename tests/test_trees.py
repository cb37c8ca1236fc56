"""The trees that the per-ticker jobs grow inside their tasks."""

import multiprocessing
import resource

import numpy as np
import pytest

from barloom.models import trees


def fit_and_predict(x, y, wanted, n_shares=1):
    shares = [
        trees.grow_forest(x, y, 100, 42, share, n_shares) for share in range(n_shares)
    ]
    groves = [grove for share in shares for grove in share]
    assert sum(grove.n_trees for grove in groves) == 100
    return sum(trees.count_votes(grove, wanted) for grove in groves) / 100


def make_noisy_dataset(n_rows: int, n_inputs: int, seed: int = 0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, n_inputs)).round(1).astype(np.float32)
    return x, (x[:, 0] + rng.normal(size=n_rows) > 0).astype(np.int32)


def compute_split_impurity(y, draws, goes_left) -> float:
    total = 0.0
    for side in (goes_left, ~goes_left):
        share = np.average(y[side], weights=draws[side])
        total += draws[side].sum() * share * (1 - share)
    return total


@pytest.mark.parametrize("seed", range(4))
def test_every_cut_is_the_best_for_its_input_and_every_leaf_is_final(seed):
    x, y = make_noisy_dataset(120, 1 + 3 * seed, seed)
    (tree,) = trees.grow_forest(x, y, n_trees=1, seed=seed)
    draws = np.bincount(
        np.random.default_rng([seed, 0]).integers(120, size=120), minlength=120
    )

    nodes = [np.flatnonzero(draws)]
    for rows, tested, value in zip(nodes, tree.inputs, tree.values, strict=True):
        if tested == trees.LEAF:
            assert value == pytest.approx(np.average(y[rows], weights=draws[rows]))
            assert value in (0, 1) or len(np.unique(x[rows], axis=0)) == 1
            continue
        column = x[rows, tested]
        best = min(
            compute_split_impurity(y[rows], draws[rows], column <= cut)
            for cut in np.unique(column)[:-1]
        )
        assert compute_split_impurity(
            y[rows], draws[rows], column <= value
        ) == pytest.approx(best, abs=1e-5)
        nodes += [rows[column <= value], rows[column > value]]


@pytest.mark.parametrize("n_bits", [3, 15, 16, 30])
def test_one_running_sum_tallies_the_draws_and_rises_of_each_node(n_bits):
    draws = np.array([[3, 4, 1, 2, 4], [4, 3, 4, 2, 1]])
    targets = np.array([1, 1, 0, 1, 0])
    code = (2 * draws + targets).astype(np.int32)
    tallies = np.array([[2, 3], [7, 7], [7, 2]])
    left_draws, left_rises = trees._cumulative_counts(
        code, tallies, np.array([0, 2]), n_bits
    )
    assert left_draws.tolist() == [[3, 7, 1, 3, 7], [4, 7, 4, 6, 7]]
    assert left_rises.tolist() == [[3, 7, 0, 2, 2], [4, 7, 0, 2, 2]]


def test_the_samples_of_each_child_stay_together():
    ranks = np.array([[0, 5, 1, 4, 2, 3], [5, 4, 3, 2, 1, 0]], np.int32)
    rows = np.arange(6)
    sizes, tested, below = np.array([[4, 2], [0, 1], [1, 0]])
    is_kept = np.array([True, True, True, False])
    moved = trees._partition_samples(
        ranks, trees._NodeSamples(rows, 10 + rows), sizes, tested, below, is_kept
    )
    assert (moved.row.tolist(), moved.code.tolist()) == (
        [0, 2, 5, 1, 3],
        [10, 12, 15, 11, 13],
    )


def count_new_pages() -> int:
    x, y = make_noisy_dataset(500, 23)
    fit_and_predict(x, y, x)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    fit_and_predict(x, y, x)
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before


def test_a_workers_second_forest_reuses_the_memory_of_its_first():
    with multiprocessing.get_context("spawn").Pool(1) as worker:
        assert worker.apply(count_new_pages) < 500


def test_a_forest_learns_an_interaction():
    x, _ = make_noisy_dataset(1_200, 5)
    y = (x[:, 1] * x[:, 3] > 0).astype(np.int32)
    assert np.mean((fit_and_predict(x[:800], y[:800], x[800:]) > 0.5) == y[800:]) > 0.95


def test_sharing_out_changes_no_prediction():
    x, y = make_noisy_dataset(2_500, 2)
    assert np.array_equal(
        fit_and_predict(x, y, x), fit_and_predict(x, y, x, n_shares=3)
    )


@pytest.mark.parametrize("n_inputs", [1, 2, 9, 23])
def test_forests_grown_side_by_side_equal_those_grown_alone(n_inputs, monkeypatch):
    lengths = [150, 0, 1, 2_100, 40, 700, 150, 2]
    series = [
        trees.TrainingSeries(*make_noisy_dataset(n, n_inputs, seed))
        for seed, n in enumerate(lengths)
    ]
    together = list(trees.grow_forests(series, 100, 42))

    monkeypatch.setattr(trees, "_cuts_by_size", trees._best_cuts)
    for no, one in enumerate(series):
        alone = list(trees.grow_forest(one.x, one.y, 100, 42))
        assert sum(grove.n_trees for grove in alone) == (100 if lengths[no] else 0)
        np.testing.assert_equal(
            [grove for owner, grove in together if owner == no], alone
        )


def test_many_short_series_share_their_levels_and_are_cut_in_blocks(monkeypatch):
    listed, best_cuts = [], trees._best_cuts

    def count_listed(ranks, code_bits, samples, *others):
        listed.append(len(samples.row))
        return best_cuts(ranks, code_bits, samples, *others)

    monkeypatch.setattr(trees, "_best_cuts", count_listed)
    series = [
        trees.TrainingSeries(*make_noisy_dataset(100, 23, seed)) for seed in range(60)
    ]
    assert len(list(trees.grow_forests(series, 100, 42))) == 60
    assert len(listed) < 60 and sum(listed) < 60_000


def test_the_one_useful_input_is_found_among_flat_ones():
    x = np.zeros((40, 23), np.float32)
    y = np.arange(40, dtype=np.int32) // 20
    x[:, 17] = np.where(y, np.nextafter(np.float32(1), 2), 1.0)
    assert np.array_equal(fit_and_predict(x, y, x), y)


def test_equal_rows_with_differing_targets_get_their_share_of_rises():
    x = np.ones((40, 23), np.float32)
    y = (np.arange(40) < 10).astype(np.int32)
    assert fit_and_predict(x, y, x[:1]) == pytest.approx(0.25, abs=0.03)


@pytest.mark.parametrize("target", [0, 1])
def test_a_single_row_gives_its_class(target):
    x, _ = make_noisy_dataset(5, 23)
    assert fit_and_predict(x[:1], np.array([target]), x).tolist() == [target] * 5


def test_a_series_too_long_for_narrow_sort_keys():
    x, y = make_noisy_dataset(200_000, 4)
    (tree,) = trees.grow_forest(x, y, n_trees=1, seed=0)
    assert np.mean(trees.count_votes(tree, x) == y) > 0.85


@pytest.mark.parametrize("n_rows", [1, 63, 64, 65, 1_024])
def test_a_short_series_gets_the_votes_of_a_walk_without_walking(n_rows, monkeypatch):
    x, y = make_noisy_dataset(200, 5)
    (grove,) = trees.grow_forest(x, y, n_trees=100, seed=42)
    edges = np.float32([np.nan, np.inf, -np.inf, 0.0, -0.0, *grove.values[:40]])
    wanted = np.random.default_rng(n_rows).choice(edges, (n_rows, 5))
    walked = trees._votes_by_walking(grove, wanted)
    monkeypatch.delattr(trees, "_votes_by_walking")
    assert np.array_equal(trees.count_votes(grove, wanted), walked)


@pytest.mark.parametrize("n_rows", [40, 1_100])
def test_an_infinite_threshold_still_gives_probabilities(n_rows):
    y = np.arange(n_rows, dtype=np.int32) % 2
    x = np.where(y, 1, -np.inf).astype(np.float32)[:, None]
    with np.errstate(invalid="ignore"):
        assert np.array_equal(fit_and_predict(x, y, x), y)


@pytest.mark.parametrize("width", [5, 5_000])
@pytest.mark.parametrize("height", [2, 3, 4, 6, 12, 20, 32, 48, 96])
def test_narrow_and_wide_blocks_are_sorted_and_summed_by_column(height, width):
    keys = np.random.default_rng(height).integers(
        600, size=(height, width), dtype=np.uint16
    )
    assert np.array_equal(trees._sort_columns(keys.copy()), np.sort(keys, axis=0))
    sums = keys.cumsum(axis=0)
    trees._cumsum_in_place(keys)
    assert np.array_equal(keys, sums)
