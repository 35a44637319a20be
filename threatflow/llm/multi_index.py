"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit-normalised vectors.

Each half of a vector has its own codebook, and each pair of codewords defines a cell. Two codebooks
of k codewords partition the space into k * k cells with 2 * k distance computations per vector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_LLOYD_STEPS = 8
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Two subspace codebooks and the distance threshold for probing neighbouring cells.

    Attributes:
        slack: a cell is probed if its squared distance exceeds the nearest cell's by at most this.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def blocks_of(self, cells: np.ndarray, block_cells: int) -> np.ndarray:
        """Map cells to blocks of about ``block_cells`` cells: whole grid rows, or part of one."""
        width = len(self.codebooks[1])
        grid_row, grid_col = np.divmod(cells, width)
        if block_cells >= width:
            return grid_row // (block_cells // width)
        blocks_per_row = width // max(block_cells, 1)
        return grid_row * blocks_per_row + grid_col * blocks_per_row // width

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their probed cells, ordered by row and then by distance."""
        rows, cells = [], []
        for start in range(0, len(vectors), _BATCH_ROWS):
            for batch_rows, probed_cells in self._traverse(
                vectors[start : start + _BATCH_ROWS]
            ):
                rows.append(start + batch_rows)
                cells.append(probed_cells)
        order = np.argsort(np.concatenate(rows), kind="stable")
        return np.concatenate(rows)[order], np.concatenate(cells)[order]

    def excess_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distance to each codeword minus the minimum, for each subspace."""
        distances = map(
            _relative_squared_distances,
            _split_subspaces(_to_unit_vectors(vectors, self.dimensions)),
            self.codebooks,
        )
        return [table - table.min(axis=1, keepdims=True) for table in distances]

    def slack_to_meet(
        self, vectors: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Return, per pair, the slack the row with the lower cell id needs to probe the other."""
        excess = self.excess_distances(vectors)
        nearest_codes = [table.argmin(axis=1) for table in excess]
        cells = nearest_codes[0] * len(self.codebooks[1]) + nearest_codes[1]
        is_lower = cells[left_rows] <= cells[right_rows]
        query_rows = np.where(is_lower, left_rows, right_rows)
        target_rows = np.where(is_lower, right_rows, left_rows)
        return sum(
            table[query_rows, codes[target_rows]]
            for table, codes in zip(excess, nearest_codes)
        )

    def _traverse(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm, vectorised over all rows.

        With both codebooks sorted by distance, the probed cells form a prefix of each grid row. The
        frontier holds the next cell for each first codeword, and each step probes the nearest one.
        """
        excess = self.excess_distances(vectors)
        first_codes, second_codes = (
            np.argsort(table, axis=1, kind="stable") for table in excess
        )
        frontier_size = (excess[0] <= self.slack).sum(axis=1).max()
        first_distances = np.take_along_axis(
            excess[0], first_codes[:, :frontier_size], axis=1
        )
        second_distances = np.pad(
            np.sort(excess[1], axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = np.zeros(first_distances.shape, np.int64)
        rows = np.arange(len(vectors))
        steps = []
        while len(rows):
            distances = (
                first_distances[rows] + second_distances[rows[:, None], frontier[rows]]
            )
            within_slack = distances.min(axis=1) <= self.slack
            rows = rows[within_slack]
            first_rank = distances[within_slack].argmin(axis=1)
            second_code = second_codes[rows, frontier[rows, first_rank]]
            steps.append(
                (
                    rows,
                    first_codes[rows, first_rank] * len(self.codebooks[1])
                    + second_code,
                )
            )
            frontier[rows, first_rank] += 1
        return steps


def fit_multi_index(
    sample: np.ndarray,
    codewords: int,
    cosine: float,
    target_recall: float,
    seed: int = 0,
) -> MultiIndex:
    """Fit the codebooks and calibrate the slack to ``target_recall`` at similarity ``cosine``.

    Calibration uses synthetic pairs at the similarity threshold, the hardest that must be found:
    a sampled vector and a copy rotated towards another until their similarity equals ``cosine``.
    """
    rng = np.random.default_rng(seed)
    points = _to_unit_vectors(sample, sample.shape[1])
    first_codebook, second_codebook = (
        _order_by_proximity(_k_means(subvectors, codewords, rng))
        for subvectors in _split_subspaces(points)
    )
    index = MultiIndex((first_codebook, second_codebook))
    required_slack = []
    for _ in range(8):
        queries, targets = (rng.choice(points, _BATCH_ROWS) for _ in range(2))
        orthogonal = targets + 1e-3 * rng.standard_normal(targets.shape)
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        neighbours = cosine * queries + np.sqrt(1 - cosine**2) * _to_unit_vectors(
            orthogonal, orthogonal.shape[1]
        )
        nearest_codes = (
            table.argmin(axis=1) for table in index.excess_distances(neighbours)
        )
        tables_and_codes = zip(index.excess_distances(queries), nearest_codes)
        required_slack.append(
            sum(
                table[np.arange(len(queries)), codes]
                for table, codes in tables_and_codes
            )
        )
    return replace(
        index, slack=float(np.quantile(required_slack, target_recall, method="higher"))
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and prevents overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _to_unit_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize vectors to ``dimensions`` by zero-padding and summing chunks, then L2-normalise."""
    padded = np.pad(
        rescale_vectors(vectors), ((0, 0), (0, -vectors.shape[1] % dimensions))
    )
    resized = padded.reshape(
        len(vectors), padded.shape[1] // dimensions, dimensions
    ).sum(axis=1)
    return resized / np.maximum(np.linalg.norm(resized, axis=1, keepdims=True), 1e-300)


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, 2, axis=1)


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to ``centres``, minus each point's squared norm."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _order_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Recursively bisect centres along their principal axis so nearby ones get nearby indices."""
    if len(centres) <= 2 or not centres.size:
        return centres
    projections = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False).U[
        :, 0
    ]
    halves = np.array_split(centres[np.argsort(projections, kind="stable")], 2)
    return np.vstack([_order_by_proximity(half) for half in halves])


def _k_means(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which puts few seeds among near-duplicates."""
    seeds = [rng.choice(points)]
    min_sq_distances = ((points - seeds[0]) ** 2).sum(axis=1)
    while len(seeds) < max_clusters and min_sq_distances.any():
        seeds.append(rng.choice(points, p=min_sq_distances / min_sq_distances.sum()))
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
        )
    centres = np.array(seeds)
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    for _ in range(_LLOYD_STEPS):
        assignments = np.concatenate(
            [
                _relative_squared_distances(batch, centres).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centres))
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres
