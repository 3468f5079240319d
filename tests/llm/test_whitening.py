"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from hydrotel.llm import whitening


def scatter(x):
    apart = x - x.mean(0)
    return apart.T @ apart


def check(spectrum, x):
    scale = max(np.abs(scatter(x)).max(), 1)
    assert spectrum.n == len(x) and (spectrum.total == x.sum(0)).all()
    assert np.abs(spectrum.vectors * spectrum.values @ spectrum.vectors.T - scatter(x)).max() < 1e-10 * scale
    assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(x.shape[1])).max() < 1e-11


@pytest.mark.parametrize("size", [1, 2, 7, 24])
def test_spectra_of_parts(size):
    rng = np.random.default_rng(size)
    kinds = [rng.integers(-60, 60, (90, size)), np.zeros((5, size), int), np.eye(size, dtype=int) * 3,
             rng.integers(-9, 9, (40, 1)) * np.arange(size), np.repeat(rng.integers(-9, 9, (3, size)), 4, 0)]
    whole, seen = whitening.Spectrum.empty(size), np.zeros((0, size), int)
    for x in kinds:
        x = x + whitening.OFFSET
        part = whitening.Spectrum.empty(size)
        for row in x:
            part.add_vector(row)
        check(part, x)
        whole.add_spectrum(part)
        seen = np.concatenate([seen, x])
        check(whole, seen)


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string, deviation int").repartition(4)


def test_whitened_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS_TOGETHER", 5)
    monkeypatch.setattr(whitening, "SPECTRA_TOGETHER", 3)
    rng = np.random.default_rng(3)
    good = [*(rng.normal(size=(60, 6)) * [3, 2, 1, 1, .5, 0]), [1.0, -2.0]]
    odd = [None, [1.0, None, 2, 3, 4, 5], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    stepped = whitening.whole_steps(frame(spark, [*good, *good[:30], *[good[0]] * 50, *odd]))
    model = whitening.fit_whitening(stepped, 4)
    found = {r.vec_id: r for r in whitening.whiten(stepped, model).collect()}
    padded = np.array([np.pad(np.float32(v), (0, 6 - len(v))) for v in good], float)
    x = np.floor(padded * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n = len(fit)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.n == n and np.allclose(model.variances, values[::-1][:4], rtol=1e-9)
    assert np.isclose(model.trace, values.sum()) and model.identity_error < 1e-9
    assert sorted(found) == list(range(len(good) + 80))
    want = (x - fit.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(len(good))])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert [found[i].deviation for i in range(len(good))] == [int(v) for v in ((x * n - fit.sum(0)) ** 2).sum(1)]
    assert found[len(good)].whitened == found[0].whitened


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[]], 1), ([[1.0, 2.0]] * 3, 3)])
def test_vectors_without_components(spark, vectors, rows):
    stepped = whitening.whole_steps(frame(spark, vectors))
    model = whitening.fit_whitening(stepped)
    assert [r.whitened for r in whitening.whiten(stepped, model).collect()] == [[]] * rows
