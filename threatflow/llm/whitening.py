"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark aggregates the covariance over all distinct vectors, and :mod:`threatflow.llm.feast` computes
its eigenpairs. Only the covariance is collected to the driver, and its size is independent of the
row count.

All functions in this module handle edge cases the same way:

- A vector that is null, or contains a null or non-finite entry, is invalid. It is excluded from
  fitting, and its whitened output is null.
- A vector that is empty or shorter than the longest one is right-padded with zeros.
- Vectors are deduplicated before fitting so that duplicates cannot bias the model. Every row is
  still whitened.
- Zero-variance directions are dropped. An empty table or a single distinct vector therefore yields
  no components, and the whitened vectors are empty.
- Components with equal eigenvalues form an arbitrary orthonormal basis of their eigenspace. Signs
  are normalized so that each component's largest-magnitude entry is positive.
- Other columns pass through unchanged, except that an existing output column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, forall, lit, size, when

from threatflow.llm.batches import with_arrow_columns, iter_batch_slices
from threatflow.llm.feast import compute_leading_eigenpairs
from threatflow.session import create_local_df, materialize_iteration

# Eigenvalues below this fraction of the total variance are indistinguishable from rounding error.
MIN_VARIANCE_SHARE = 1e-11

_MODEL_SCHEMA = (
    "count bigint, sums array<double>, variances array<double>, components array<array<double>>, "
    "total_variance double, identity_error double"
)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        count: the number of distinct training vectors.
        sums: the per-dimension sums of the training vectors.
        variances: the eigenvalues of the covariance (divisor ``count``), in descending order.
        components: the unit eigenvectors, as columns.
        total_variance: the trace of the covariance.
        identity_error: the maximum absolute difference between the whitened covariance and the
            identity matrix, measured on all training vectors.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = _centre_vectors(vectors, self.count, self.sums)
        return centred @ self.components / np.sqrt(self.variances)


def is_finite_vector(column: str) -> Column:
    """Return whether the vector is non-null and all of its entries are finite."""
    all_finite = forall(
        column, lambda entry: F.abs(entry.cast("double")) < float("inf")
    )
    return all_finite.eqNullSafe(True)


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a model with the top ``components`` (all by default) on the distinct valid vectors.

    Raises ``ValueError`` if entries are so large that their squares overflow a double.
    """
    valid_df = df.filter(is_finite_vector(column)).select(col(column).alias("vector"))
    dimensions = valid_df.agg(F.max(size("vector"))).first()[0] or 0
    padding = array_repeat(lit(0.0), dimensions - size("vector"))
    padded_df = valid_df.select(
        concat(col("vector").cast("array<double>"), padding).alias("vector")
    )
    distinct_df = materialize_iteration(padded_df.distinct())

    def compute_count_and_sums(vectors: np.ndarray) -> np.ndarray:
        return np.append(len(vectors), vectors.sum(axis=0))

    totals = _sum_over_blocks(distinct_df, dimensions, compute_count_and_sums)
    count, sums = int(totals[0]), totals[1:]
    covariance = _second_moments(
        distinct_df, dimensions, lambda v: _centre_vectors(v, count, sums), count
    )
    if not np.isfinite(covariance.trace()):
        raise ValueError(f"the variance of {column} overflows a double")
    num_components = dimensions if components is None else components
    variances, eigenvectors = compute_leading_eigenpairs(
        df.sparkSession, covariance, num_components, MIN_VARIANCE_SHARE
    )
    signs = np.where(
        eigenvectors.max(axis=0, initial=0) >= -eigenvectors.min(axis=0, initial=0),
        1,
        -1,
    )
    model = WhiteningModel(
        count, sums, variances, eigenvectors * signs, float(covariance.trace())
    )
    errors = _second_moments(distinct_df, dimensions, model.apply, count) - np.eye(
        len(variances)
    )
    return replace(model, identity_error=float(np.abs(errors).max(initial=0)))


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add a column of whitened vectors, without a shuffle.

    The output is null for invalid vectors and for vectors with more dimensions than the model.
    """
    dimensions = len(model.sums)
    # Broadcast a plain tuple: classes are pickled by reference, and executors may lack this library.
    broadcast_fields = df.sparkSession.sparkContext.broadcast(astuple(model))

    def whiten_batch(vectors: pa.Array) -> dict[str, pa.Array]:
        whitened = WhiteningModel(*broadcast_fields.value).apply(
            _to_matrix(vectors, dimensions)
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        return {
            output_column: pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )
        }

    is_valid = is_finite_vector(column) & (size(column) <= dimensions)
    vector = when(is_valid, col(column).cast("array<double>"))
    return with_arrow_columns(
        df, f"`{output_column}` array<double>", whiten_batch, vector
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model to a new directory, so later vectors can be projected into the same space."""
    fields = [np.asarray(value).tolist() for value in astuple(model)]
    create_local_df(spark, _MODEL_SCHEMA, [fields]).coalesce(1).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    count, sums, variances, components, *metrics = spark.read.parquet(path).first()
    eigenvectors = np.reshape(components, (len(sums), len(variances)))
    return WhiteningModel(
        count, np.array(sums), np.array(variances), eigenvectors, *metrics
    )


def _centre_vectors(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean. Dividing last keeps integer inputs exact, even far from the origin."""
    return (count * vectors - sums) / max(count, 1)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _second_moments(
    vectors_df: DataFrame,
    dimensions: int,
    transform: Callable[[np.ndarray], np.ndarray],
    count: int,
) -> np.ndarray:
    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        transformed = transform(block)
        return transformed.T @ transformed

    return _sum_over_blocks(vectors_df, dimensions, compute_gram_matrix) / max(count, 1)


def _sum_over_blocks(
    vectors_df: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the resulting arrays.

    Each task emits its partial sum as stripes (matrix rows), which are reduced in parallel. The
    driver collects a single array regardless of the number of tasks.
    """
    zero_value = block_fn(np.zeros((0, dimensions)))
    if not zero_value.size:
        return zero_value
    schema = "stripe bigint, entries array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch["vector"][row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["vector"])
        )
        total = np.atleast_2d(
            sum((block_fn(_to_matrix(b, dimensions)) for b in blocks), zero_value)
        )
        yield pa.record_batch({"stripe": np.arange(len(total)), "entries": list(total)})

    def sum_stripe(partials: pa.Table) -> pa.Table:
        entries = (
            pc.list_flatten(partials["entries"]).to_numpy().reshape(len(partials), -1)
        )
        # Sort so that floating-point rounding does not depend on the order of the partial sums.
        total = np.sort(entries, axis=0).sum(axis=0)
        return pa.table({"stripe": partials["stripe"][:1], "entries": [total]})

    partial_sums = vectors_df.mapInArrow(sum_partition, schema)
    stripe_sums = partial_sums.groupBy("stripe").applyInArrow(sum_stripe, schema)
    entries = pc.list_flatten(
        stripe_sums.toArrow().sort_by("stripe")["entries"]
    ).to_numpy()
    return entries.reshape(zero_value.shape) if len(entries) else zero_value
