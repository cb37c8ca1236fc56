"""Test the inverted multi-index against brute-force nearest neighbour search."""

import math
from itertools import product

import numpy as np
import pytest

from barloom.llm import multi_index, queries
from barloom.llm.vectors import nearest_cells
from tests.llm import corpus
from tests.llm.corpus import EMBEDDINGS_SCHEMA
from tests.support import NAN, create_df, collect_sorted_rows


def rank_by_cosine_similarity(vectors: dict[int, list]) -> dict[int, list[tuple]]:
    """Return each query's candidates as (id, cosine similarity) pairs, most similar first."""
    normalized = {
        vec_id: np.float32(x).astype(float) / math.hypot(*np.float32(x))
        for vec_id, x in vectors.items()
    }
    return {
        query_id: sorted(
            (
                (vec_id, math.fsum(normalized[query_id] * x))
                for vec_id, x in normalized.items()
                if vec_id != query_id
            ),
            key=lambda match: (-match[1], match[0]),
        )
        for query_id in normalized
        if query_id % 50 == 0
    }


def test_nearest_cells_yields_each_cell_once_in_ascending_distance():
    rng = np.random.default_rng(0)
    first_distances = rng.integers(0, 9, 12).astype(float)
    second_distances = rng.random(7)
    cells = list(nearest_cells(first_distances, second_distances))
    assert sorted(cells) == list(range(84))
    assert np.all(
        np.diff(np.add.outer(first_distances, second_distances).ravel()[cells]) >= 0
    )


def test_recall_is_high_and_scores_are_exact(spark, market_dir):
    rows = corpus.read_rows(market_dir, "embeddings")
    ground_truth = rank_by_cosine_similarity(
        {row["vec_id"]: row["embedding"] for row in rows}
    )
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, market_dir))
    assert [row[:2] for row in actual] == list(
        product(sorted(ground_truth), range(1, 6))
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(dict(ground_truth[query_id])[vec_id], abs=1e-14)
    assert (
        np.mean(
            [
                vec_id in dict(ground_truth[query_id][:5])
                for query_id, _, vec_id, _ in actual
            ]
        )
        >= 0.9
    )


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 15))[rng.integers(0, 60, 6000)] + rng.normal(
        0, 0.2, (6000, 15)
    )
    vectors_df = create_df(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    index = multi_index.build_index(vectors_df, 32, max_sample=2000)
    query_df = vectors_df.filter("vec_id < 900")
    assert index.cell_sizes.sum() == 6000

    n_candidates = multi_index.calibrate_n_candidates(index, query_df, 5)
    neighbours_df = multi_index.search(
        index, query_df, 5, n_candidates, max_rows_per_task=200
    )
    assert n_candidates < 300
    assert multi_index.measure_recall(index, query_df, neighbours_df, 5) >= 0.93
    assert (
        multi_index.measure_recall(index, query_df, neighbours_df.filter("rank = 1"), 5)
        <= 0.2
    )


def test_scored_pair_count_scales_subquadratically(spark):
    def count_scored_pairs(n_rows: int) -> int:
        rng = np.random.default_rng(3)
        points = rng.normal(size=(30, 8))[rng.integers(0, 30, n_rows)]
        points += rng.normal(0, 0.05, points.shape)
        vectors_df = create_df(
            spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA
        )
        index = multi_index.build_index(vectors_df)
        query_df = vectors_df.filter("vec_id % 50 = 0")
        n_candidates = multi_index.calibrate_n_candidates(index, query_df, 5)
        neighbours_df = multi_index.search(index, query_df, 5, n_candidates)
        assert (
            multi_index.measure_recall(
                index, query_df, neighbours_df, 5, max_queries=n_rows
            )
            >= 0.9
        )

        total = 0
        for first_distances, second_distances in zip(
            *index.quantizer.distances(query_df.toArrow()["embedding"])
        ):
            cumulative_sizes = np.cumsum(
                index.cell_sizes[
                    np.argsort(
                        np.add.outer(first_distances, second_distances), axis=None
                    )
                ]
            )
            total += cumulative_sizes[np.searchsorted(cumulative_sizes, n_candidates)]
        return total

    assert count_scored_pairs(60_000) < 30 * count_scored_pairs(6_000)


def test_vectors_only_match_vectors_of_same_dimension(spark, tmp_path, caplog):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (50, [4.0]), (3, [-1.0])]
    data_dir = corpus.write_corpus(tmp_path, embeddings=[*rows, (4, [1.0, 1.0, 1.0])])
    expected = [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (50, 1, 3, -1.0)]
    assert collect_sorted_rows(queries.nearest_neighbours(spark, data_dir)) == expected
    assert (
        multi_index.build_index(
            create_df(spark, rows, EMBEDDINGS_SCHEMA)
        ).cell_sizes.sum()
        == 3
    )
    assert "Indexing only length 2" in caplog.text


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(2)
    valid_vectors = {
        n: [0.1, 0.7, 0.3] if n % 2 == 0 else rng.normal(size=3).tolist()
        for n in range(301)
    }
    valid_vectors |= {-50: [1e30, 1e30, -1e30], 1: [1e-40, 0.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [NAN, 1, 1],
        [-math.inf, 1, 1],
        [1, 2],
    ]
    rows = [
        *valid_vectors.items(),
        *((1000 + 50 * n, x) for n, x in enumerate(invalid_vectors)),
        (None, [1, 1, 1]),
    ]
    vectors_df = corpus.add_conflicting_columns(
        create_df(spark, rows + rows[:60], EMBEDDINGS_SCHEMA)
    )

    index = multi_index.build_index(vectors_df, n_centroids=4)
    query_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours_df = multi_index.search(
        index, query_df, 5, n_candidates=10**6, max_rows_per_task=70
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id, matches in sorted(
            rank_by_cosine_similarity(valid_vectors).items()
        )
        for rank, (vec_id, _) in enumerate(matches[:5], 1)
    ]
    assert collect_sorted_rows(neighbours_df, "query_id", "rank", "vec_id") == expected
    assert multi_index.measure_recall(index, query_df, neighbours_df, 5) == 1


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, [2.0])], []),
        ([(0, [2.0]), (1, [-1.0]), (2, [5.0])], [(0, 1, 2, 1.0), (0, 2, 1, -1.0)]),
    ],
)
def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path, rows, expected):
    data_dir = corpus.write_corpus(tmp_path, embeddings=rows)
    assert collect_sorted_rows(queries.nearest_neighbours(spark, data_dir)) == expected
