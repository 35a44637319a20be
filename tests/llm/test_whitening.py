"""Tests for whitening and its eigensolver against NumPy's dense solver, on synthetic vectors."""

from __future__ import annotations

import pickle
from dataclasses import astuple

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import rows
from threatflow.llm.feast import (
    EigenvalueCounter,
    compute_interval_eigenpairs,
    compute_leading_eigenpairs,
    slice_spectrum,
)
from threatflow.llm.whitening import (
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)

SPECTRA = {
    "flat": np.linspace(1, 1.2, 60),
    "steep": 0.7 ** np.arange(60),
    "repeated": np.repeat([5.0, 2.0, 1.0], [3, 40, 17]),
    "nearly repeated": 1 + 1e-12 * np.arange(60),
    "low rank": np.append([3.0, 2.0, 1e-6], np.zeros(57)),
    "single": np.array([2.0]),
}


def make_matrix_with_spectrum(values):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(values), len(values)))
    )
    matrix = rotation * values @ rotation.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_are_accurate_and_complete(spark, name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors = compute_leading_eigenpairs(spark, matrix, 50, floor=1e-11)
    assert values == pytest.approx(spectrum[spectrum > 0][:50], abs=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_inertia_count_handles_zero_pivot():
    for matrix in (
        make_matrix_with_spectrum(SPECTRA["steep"]),
        np.diag([3.0, 1.0, 2.0]),
        np.ones((4, 4)),
    ):
        shifts = np.array([-1, 0.01, 0.5, matrix[0, 0], 9])
        expected = (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
        assert EigenvalueCounter(matrix).above(shifts).tolist() == expected.tolist()


def test_intervals_respect_max_subspace_and_eigenvalue_count_mismatch_raises():
    matrix = make_matrix_with_spectrum(np.linspace(1, 2, 200))
    intervals = slice_spectrum(matrix, 30, 1e-9, max_subspace=24)
    assert 30 <= sum(interval.eigenvalues for interval in intervals) < 60
    assert max(interval.subspace for interval in intervals) <= 24
    with pytest.raises(ArithmeticError):
        compute_interval_eigenpairs(
            matrix, intervals[0]._replace(subspace=intervals[0].eigenvalues - 1)
        )


def test_whitening_matches_dense_reference_with_large_mean_offset(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40))) + 1e9
    duplicates = [vectors[0]] * 150
    df = table(spark, "embeddings", enumerate([*vectors, *duplicates])).repartition(5)
    model = fit_whitening(df, components=12)

    centred = vectors - 1e9 - (vectors - 1e9).mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    axes = axes[:, :-13:-1]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(12)])
    expected = centred @ axes / np.sqrt(variances[:-13:-1])
    actual = np.array(
        [vector for _, vector in rows(whiten(df, model), "vec_id", "whitened")]
    )
    assert model.count == 300 and model.identity_error < 1e-12
    assert model.explained == pytest.approx(
        variances[:-13:-1] / variances.sum(), rel=1e-12
    )
    assert np.abs(actual - np.vstack([expected, [expected[0]] * 150])).max() < 1e-10


def test_handles_invalid_and_short_vectors_tied_variances_and_conflicting_columns(
    spark,
):
    invalid = [None, [1.0, None], [float("nan"), 0.0], [0.0, float("-inf"), 0.0]]
    valid = [[1.0, 0.0], [1.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0], []]
    df = add_conflicting_columns(
        table(spark, "embeddings", enumerate(invalid + valid)), "whitened"
    )
    model = fit_whitening(df)
    assert model.count == 5 and model.variances == pytest.approx([0.4, 0.4])
    result_df = whiten(df, model)
    assert_conflicting_columns_preserved(result_df)
    actual = [vector for _, vector in rows(result_df, "vec_id", "whitened")]
    assert actual[:4] == [None] * 4 and actual[4] == actual[5]
    assert np.linalg.norm(actual[4:], axis=1) == pytest.approx([0.4**-0.5] * 5 + [0])
    oversized_df = table(spark, "embeddings", [(None, [1.0, 2.0, 3.0])])
    assert rows(whiten(oversized_df, model), "whitened") == [(None,)]


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = table(spark, "embeddings", enumerate(vectors))
    model = fit_whitening(df)
    assert model.explained.size == 0 and model.identity_error == 0
    assert rows(whiten(df, model), "whitened") == [([],)] * len(vectors)


def test_variance_overflow_raises(spark):
    with pytest.raises(ValueError, match="overflows"):
        fit_whitening(table(spark, "embeddings", enumerate([[1e200], [-1e200]])))


def test_broadcast_values_do_not_require_threatflow_on_executors(spark, monkeypatch):
    pickled_values = []
    broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        pickled_values.append(pickle.dumps(value))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    df = table(spark, "embeddings", enumerate([[1.0], [3.0]]))
    assert rows(whiten(df, fit_whitening(df)), "whitened") == [([-1.0],), ([1.0],)]
    assert pickled_values and not any(
        b"threatflow" in value for value in pickled_values
    )


@pytest.mark.parametrize("fitted", [0, 1, 40])
def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path, fitted):
    vectors = np.random.default_rng(3).normal(size=(60, 6))
    df = table(spark, "embeddings", enumerate(vectors.tolist()))
    model = fit_whitening(df.filter(f"vec_id < {fitted}"), components=4)
    save_whitening(spark, model, str(tmp_path / "model"))
    loaded = load_whitening(spark, str(tmp_path / "model"))
    assert all(map(np.array_equal, astuple(loaded), astuple(model)))
    actual = [
        whitened for _, whitened in rows(whiten(df, loaded), "vec_id", "whitened")
    ]
    if fitted:
        assert np.array(actual) == pytest.approx(model.apply(vectors), abs=1e-12)
    else:
        assert actual == [None] * len(vectors)
