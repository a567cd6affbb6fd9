"""An inverted multi-index for exact inner-product search over integer vectors.

Each vector is split into two subvectors, each assigned to the nearest centroid in its own codebook. The
centroid pair identifies the vector's cell. A subvector's score is at most its centroid's score plus the
query subvector's norm times the cluster radius, so the sum of the two bounds is an upper bound for the
whole cell. The multi-sequence algorithm of Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR 2012),
yields cells in descending order of that bound. A search terminates once the bound shows that no unvisited
row can enter any of its score windows.

How well the vectors cluster affects how many rows are pruned, but never the result.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.arrays import lengths_to_bounds, concat_ranges

_KMEANS_ITERATIONS = 10
# Relative padding on the bounds, chosen to be much larger than any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


class Codebooks(NamedTuple):
    """Two equally sized codebooks, holding the centroids for the first and second half of the dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Self:
        """Fit k-means on each subspace. The sample must already be shuffled."""
        return cls(
            *(
                _fit_kmeans(subvectors.astype(np.float64), centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _assign_nearest_centroid, _split_subvectors(vectors), self
        )
        return first_codes * len(self.second) + second_codes


class ScoreWindow:
    """Tracks the top `count` rows with scores in [`low`, `high`]. Ties are broken by the smaller id."""

    def __init__(self, low: int, high: int, count: int):
        self.low, self.high, self.count = low, high, count
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        """The minimum score a row needs to enter the window."""
        return int(self.scores[-1]) if len(self.scores) == self.count else self.low

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = np.flatnonzero((scores >= self.floor) & (scores <= self.high))
        if len(in_range):
            ids = np.concatenate([self.ids, ids[in_range]])
            scores = np.concatenate([self.scores, scores[in_range]])
            top_k = np.lexsort([ids, -scores])[: self.count]
            self.ids, self.scores = ids[top_k], scores[top_k]


class MultiIndex:
    """An index over rows sorted by cell. `vectors` must use a float dtype that represents their inner products exactly."""

    def __init__(
        self,
        codebooks: Codebooks,
        ids: np.ndarray,
        vectors: np.ndarray,
        cells: np.ndarray,
    ):
        self.codebooks = codebooks
        self.ids = ids
        self.vectors = vectors
        self.side = len(codebooks.second)
        self.cell_bounds = lengths_to_bounds(
            np.bincount(cells, minlength=self.side**2)
        ).tolist()
        self.radii = list(
            map(
                _compute_cluster_radii,
                _split_subvectors(vectors),
                codebooks,
                np.divmod(cells, self.side),
            )
        )

    def search(
        self,
        query: np.ndarray,
        windows: Sequence[ScoreWindow],
        is_eligible: Callable[[np.ndarray], np.ndarray],
    ) -> int:
        """Fill the windows with rows whose indices pass `is_eligible`, and return the number of rows scored."""
        cells, batch_size, n_scored = self.cells_by_bound(query), 1, 0
        while True:
            min_score = min(window.floor for window in windows)
            row_ranges = [
                (start, end)
                for bound, start, end in islice(cells, batch_size)
                if bound >= min_score
            ]
            if not row_ranges:
                return n_scored
            starts, ends = np.transpose(row_ranges)
            scores = np.concatenate(
                [self.vectors[start:end] @ query for start, end in row_ranges]
            ).astype(np.int64)
            row_indices = concat_ranges(starts, ends - starts)
            candidates = np.flatnonzero(scores >= min_score)
            candidates = candidates[is_eligible(row_indices[candidates])]
            for window in windows if len(candidates) else ():
                window.offer(self.ids[row_indices[candidates]], scores[candidates])
            batch_size, n_scored = 2 * batch_size, n_scored + len(scores)

    def cells_by_bound(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Yield the score upper bound and row range of each non-empty cell, highest bound first."""
        (row_bounds, row_codes), (col_bounds, col_codes) = map(
            _subspace_score_bounds, _split_subvectors(query), self.codebooks, self.radii
        )
        heap = [(-row_bounds[0] - col_bounds[0], 0, 0)]
        while heap:
            neg_bound, row, col = heapq.heappop(heap)
            cell = row_codes[row] * self.side + col_codes[col]
            if self.cell_bounds[cell] < self.cell_bounds[cell + 1]:
                yield -neg_bound, self.cell_bounds[cell], self.cell_bounds[cell + 1]
            # Each cell is pushed exactly once, by a neighbour with an equal or higher bound.
            if col + 1 < self.side:
                heapq.heappush(
                    heap, (-row_bounds[row] - col_bounds[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < self.side:
                heapq.heappush(heap, (-row_bounds[row + 1] - col_bounds[0], row + 1, 0))


def _split_subvectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    midpoint = vectors.shape[-1] // 2
    return vectors[..., :midpoint], vectors[..., midpoint:]


def _subspace_score_bounds(
    query: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> tuple[list[float], list[int]]:
    query = query.astype(np.float64)
    bounds = centroids @ query + np.sqrt(query @ query) * radii
    order = np.argsort(-bounds)
    return bounds[order].tolist(), order.tolist()


def _compute_cluster_radii(
    points: np.ndarray, centroids: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    radii = [
        np.linalg.norm(points[codes == code] - centroid, axis=1).max(initial=0)
        for code, centroid in enumerate(centroids)
    ]
    return radii + _ROUNDING_TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))


def _assign_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[:count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        codes = _assign_nearest_centroid(points, centroids)
        for code in np.unique(codes):
            centroids[code] = points[codes == code].mean(axis=0)
    return centroids
