"""Vector arithmetic for use inside tasks: quantising by halves, and exact ranking by cosine."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import run_start_mask

_KMEANS_ITERATIONS = 15
_MAX_SCORES_PER_BATCH = 2**21
# Matrix products may round equal cosines differently, but by far less than this.
_ROUNDING_TOLERANCE = 1e-9


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Rows of doubles. Scaling by a power of two keeps squares finite and changes no cosine."""
    vectors = (
        pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, n_dimensions)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class Quantizer:
    """The centroids of the first and of the second half of unit vectors."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Quantizer":
        return cls(
            tuple(_fit_kmeans(half, n_centroids) for half in _split_subvectors(sample))
        )

    @classmethod
    def grow(
        cls, sample: np.ndarray, sizes: Sequence[int], cell_share: float
    ) -> "Quantizer":
        """The first of these codebook sizes at which a vector shares its cell, on average, with
        at most ``cell_share`` of the others. Copies cannot be parted, and so don't count.
        """
        halves = _split_subvectors(np.unique(sample, axis=0))
        n_pairs = len(halves[0]) * (len(halves[0]) - 1)
        for n_centroids in sizes:
            quantizer = cls.fit(sample, n_centroids)
            first, second = map(_assign_centroids, halves, quantizer.codebooks)
            _, counts = np.unique(first * n_centroids + second, return_counts=True)
            if counts @ (counts - 1) <= cell_share * n_pairs:
                break
        return quantizer

    @property
    def n_dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def n_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def distances(self, embeddings: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """For each half, the squared distance of every vector to every centroid."""
        halves = _split_subvectors(as_matrix(embeddings, self.n_dimensions))
        return [
            _squared_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks)
        ]

    def cells(self, embeddings: pa.Array) -> np.ndarray:
        halves = _split_subvectors(as_matrix(embeddings, self.n_dimensions))
        first, second = map(_assign_centroids, halves, self.codebooks)
        return first * len(self.codebooks[1]) + second


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All cells by ascending sum of two distances: the multi-sequence algorithm.

    With both lists sorted, a pair enters the heap when the pair before it has left.
    """
    rows, columns = (np.argsort(own, kind="stable").tolist() for own in (first, second))
    row_costs = first[rows].tolist()
    column_costs = second[columns].tolist()
    heap = [(row_costs[0] + column_costs[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (row_costs[i] + column_costs[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (row_costs[i + 1] + column_costs[0], i + 1, 0))


class TopKMatches:
    """The ``k`` best entries so far of each of some queries. A query never matches its own id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.norms = np.sqrt(_row_dot_products(queries, queries))
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(self, askers: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Show some entries to the queries with the ascending numbers ``askers``.

        A matrix product makes a shortlist. That is scored again pair by pair, which gives equal
        vectors the very same score in any task.
        """
        if len(ids) > 8 * self.k:
            ids, vectors = _drop_excess_duplicates(ids, vectors, self.k + 1)
        norms = np.sqrt(_row_dot_products(vectors, vectors))
        step = max(_MAX_SCORES_PER_BATCH // len(ids), 1)
        for start in range(0, len(askers), step):
            some = askers[start : start + step]
            rough = self.queries[some] @ vectors.T / np.outer(self.norms[some], norms)
            rough[self.query_ids[some, None] == ids] = -np.inf
            bar = np.partition(np.hstack([self.scores[some], rough]), -self.k)[
                :, -self.k
            ]
            rows, columns = np.nonzero(rough > bar[:, None] - _ROUNDING_TOLERANCE)
            pairs_at_once = max(_MAX_SCORES_PER_BATCH // vectors.shape[1], 1)
            for first in range(0, len(rows), pairs_at_once):
                who = some[rows[first:][:pairs_at_once]]
                what = columns[first:][:pairs_at_once]
                dots = _row_dot_products(self.queries[who], vectors[what])
                self._merge(who, ids[what], dots / (self.norms[who] * norms[what]))

    def columns(self) -> list[np.ndarray]:
        """Query ids, entry ids and cosines."""
        rows, places = np.nonzero(self.scores > -np.inf)
        return [self.query_ids[rows], self.ids[rows, places], self.scores[rows, places]]

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = rows[run_start_mask(rows)]
        rows = np.concatenate([rows, np.repeat(touched, self.k)])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        order = np.lexsort((ids, -scores, rows))
        best = order[np.searchsorted(rows[order], touched)[:, None] + np.arange(self.k)]
        self.ids[touched], self.scores[touched] = ids[best], scores[best]


def _drop_excess_duplicates(ids: np.ndarray, vectors: np.ndarray, n_kept: int) -> tuple:
    """Of equal vectors, only those with the smallest ids can be anyone's nearest."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    kinds = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, kinds))
    kept = order[
        np.arange(len(ids)) - np.searchsorted(kinds[order], kinds[order]) < n_kept
    ]
    return ids[kept], vectors[kept]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.sqrt(_row_dot_products(vectors, vectors))[:, None], 2, axis=1
    )


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        _row_dot_products(points, points)[:, None]
        - 2 * points @ centroids.T
        + _row_dot_products(centroids, centroids)
    )


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = np.array_split(
        points, len(points) * len(centroids) // _MAX_SCORES_PER_BATCH + 1
    )
    half_squares = _row_dot_products(centroids, centroids) / 2
    return np.concatenate(
        [(part @ centroids.T - half_squares).argmax(axis=1) for part in parts]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Lloyd's steps from the first distinct points, which come in random order."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    firsts = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[firsts[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _assign_centroids(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(nearest, x, len(centroids)) for x in points.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
