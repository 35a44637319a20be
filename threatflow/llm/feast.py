"""FEAST eigensolver: compute eigenpairs of a symmetric matrix by contour integration.

Integrating the resolvent around a circle projects onto the eigenvectors whose eigenvalues lie
inside it. Intervals are therefore independent, and each runs as one Spark task. The eigenvalues in
each interval are counted up front using Sylvester's law of inertia, to verify that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_EPSILON = np.finfo(np.float64).eps
# Quadrature nodes on the upper half of the contour. The lower half follows by conjugate symmetry.
_QUADRATURE_NODES = 8
# The subspace covers all eigenvalues within this many radii of the centre. Each iteration damps
# the rest by a factor of 2 ** -16.
_SUBSPACE_RADIUS_FACTOR = 2.0
_MAX_ITERATIONS = 30
# An interval with at most this radius-to-centre ratio is treated as a cluster and is not split.
_CLUSTER_WIDTH = 1e-3


class Interval(NamedTuple):
    """A spectral interval with its ``eigenvalues`` count and the search ``subspace`` dimension."""

    low: float
    high: float
    eigenvalues: int
    subspace: int


class EigenvalueCounter:
    """Count eigenvalues without computing them, using the pivot signs of a shifted matrix.

    The matrix is first tridiagonalized by Householder reflections, so each count takes linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = np.array(matrix, np.float64)
        self._diagonal, self._couplings = np.zeros((2, len(submatrix)))
        for step in range(len(matrix) - 1):
            self._diagonal[step], reflector, submatrix = (
                submatrix[0, 0],
                submatrix[1:, 0].copy(),
                submatrix[1:, 1:],
            )
            self._couplings[step + 1] = column_norm = np.linalg.norm(reflector)
            if column_norm:
                reflector[0] += np.copysign(column_norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                matvec = submatrix @ reflector
                update_vectors = np.stack(
                    [reflector, matvec - (reflector @ matvec) * reflector]
                )
                submatrix -= 2 * update_vectors.T @ update_vectors[::-1]
        self._diagonal[-1] = submatrix[0, 0]
        self._least_pivot = _EPSILON**2 * np.linalg.norm(matrix)

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        shifts = np.asarray(shifts, np.float64)
        pivots = np.ones_like(shifts)
        counts = np.zeros(len(shifts), np.int64)
        for diagonal, off_diagonal in zip(self._diagonal, self._couplings):
            pivots = diagonal - shifts - off_diagonal * (off_diagonal / pivots)
            pivots[np.abs(pivots) < self._least_pivot] = -self._least_pivot
            counts += pivots > 0
        return counts

    def clear_point(self, low: float, high: float) -> float:
        """Return a point between ``low`` and ``high`` that is separated from every eigenvalue."""
        num_eigenvalues = -np.diff(self.above([low, high]))[0]
        # With more bins than eigenvalues, at least one bin is empty.
        bin_edges = np.linspace(low, high, num_eigenvalues + 2)
        empty_bin = np.argmax(np.diff(self.above(bin_edges)) == 0)
        return float(bin_edges[empty_bin : empty_bin + 2].mean())


def compute_leading_eigenpairs(
    spark: SparkSession,
    matrix: np.ndarray,
    count: int,
    floor: float,
    max_subspace: int = 24,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute up to ``count`` leading eigenpairs of a covariance matrix.

    Return the eigenvalues in descending order and their unit eigenvectors as columns. Eigenvalues
    below approximately ``floor`` times the trace are treated as zero and omitted.
    """
    trace = float(np.trace(matrix))
    scaled_matrix = matrix / (trace or 1)
    intervals = (
        slice_spectrum(scaled_matrix, count, floor, max_subspace) if trace else []
    )
    if not intervals:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # The broadcast size depends on the number of dimensions, not on the number of input rows.
    broadcast_matrix = spark.sparkContext.broadcast(scaled_matrix)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for interval_id in batch["id"].to_pylist():
                _, vectors = compute_interval_eigenpairs(
                    broadcast_matrix.value, intervals[interval_id]
                )
                yield pa.record_batch({"vector": list(vectors.T)})

    tasks_df = spark.range(len(intervals), numPartitions=len(intervals))
    vector_rows = tasks_df.mapInArrow(solve_intervals, "vector array<double>").collect()
    broadcast_matrix.unpersist()
    values, vectors = _rayleigh_ritz(
        scaled_matrix, np.column_stack([row.vector for row in vector_rows])
    )
    return values[::-1][:count] * trace, vectors[:, ::-1][:, :count]


def slice_spectrum(
    matrix: np.ndarray, count: int, floor: float, max_subspace: int
) -> list[Interval]:
    """Return disjoint intervals covering the top ``count`` eigenvalues above a positive ``floor``."""
    counter = EigenvalueCounter(matrix)
    pending = [
        (counter.clear_point(floor, 2 * floor), 1.1 * float(np.linalg.norm(matrix)))
    ]
    intervals = []
    while pending:
        low, high = pending.pop()
        centre = (high + low) / 2
        radius = (high - low) / 2
        above_outer_low, above_low, above_high, above_outer_high = counter.above(
            [
                centre - _SUBSPACE_RADIUS_FACTOR * radius,
                low,
                high,
                centre + _SUBSPACE_RADIUS_FACTOR * radius,
            ]
        ).tolist()
        if above_low <= above_high or above_high >= count:
            continue
        if (
            above_outer_low - above_outer_high <= max_subspace
            or radius <= _CLUSTER_WIDTH * centre
        ):
            intervals.append(
                Interval(
                    low,
                    high,
                    above_low - above_high,
                    above_outer_low - above_outer_high,
                )
            )
        else:
            split_point = counter.clear_point(centre - radius / 3, centre + radius / 3)
            pending += [(low, split_point), (split_point, high)]
    return intervals


def compute_interval_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the eigenpairs in an interval.

    Raises:
        ArithmeticError: If the iteration does not converge to exactly ``interval.eigenvalues``
            eigenpairs.
    """
    tolerance = 8 * len(matrix) * _EPSILON * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), interval.subspace))
    was_complete = False
    for _ in range(_MAX_ITERATIONS):
        values, vectors = _rayleigh_ritz(
            matrix, _contour_integral(matrix, interval, vectors)
        )
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        converged = (
            (interval.low < values)
            & (values <= interval.high)
            & (residuals <= tolerance)
        )
        is_complete = converged.sum() == interval.eigenvalues
        # One extra iteration after reaching the tolerance refines the vectors to machine precision.
        if is_complete and was_complete:
            return values[converged], vectors[:, converged]
        was_complete = is_complete
    raise ArithmeticError(f"found {converged.sum()} eigenvalues in {interval}")


def _contour_integral(
    matrix: np.ndarray, interval: Interval, vectors: np.ndarray
) -> np.ndarray:
    """Project vectors onto the interval's eigenspace using the trapezoidal rule on its contour."""
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    identity = np.eye(len(matrix))
    terms = (
        z * np.linalg.solve((centre + z) * identity - matrix, vectors)
        for z in node_offsets
    )
    return sum(terms).real / _QUADRATURE_NODES


def _rayleigh_ritz(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values (ascending) and Ritz vectors for the span of ``vectors``."""
    basis, _ = np.linalg.qr(vectors)
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ rotation
