"""Whitening against a library eigensolver and plain numpy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm.whitening import spectral_components, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("values", [
    np.arange(1, 41), np.geomspace(1e-8, 1e4, 30), [3, 3, 3, 1, 1], [5], [2, 2], [0, 0, 7], [1, 1 + 1e-9, 2]])
def test_components_of_known_matrices(values):
    values = np.sort(np.array(values, float))[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    a = turn * values @ turn.T
    got, axes = spectral_components((a + a.T) / 2)
    assert np.allclose(got, values, atol=1e-13 * values[0])
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.allclose(axes * got @ axes.T, a, atol=1e-12 * values[0])


def expected(vectors):
    """(n, deviations, whitened, explained) by numpy's eigensolver; 32 components at most."""
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:32]
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in x]
    return n, deviation, centred @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def check(df, rows):
    n, deviation, white, explained = expected([v for _, v in rows])
    got = sorted(map(tuple, df.collect()), key=lambda r: (r[0], r[1]))
    assert len(got) == white.size
    by_row = np.array([r[4] for r in got]).reshape(white.shape)
    sign = np.sign((by_row * white).sum(0))
    assert np.allclose(by_row * sign, white, atol=1e-8)
    assert [r[3] for r in got[::white.shape[1]]] == deviation
    assert {r[2] for r in got} == {n} and {r[6] for r in got if r[6] < 1e-9} == {got[0][6]}
    assert np.allclose([r[5] for r in got[:white.shape[1]]], explained, rtol=1e-9)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(2)
    mixed = draw.standard_normal((300, 40)) * np.geomspace(3, 0.2, 40) @ draw.standard_normal((40, 40)) + 5
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(mixed)]
    odd = [(900, None), (901, [1.0] * 39 + [None]), (902, [float("nan")] * 40), (903, [float("inf")] * 40),
           (904, [1.0, 2.0]), (905, [])]
    df = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS component", "2 AS n").repartition(7)
    check(whiten(df), rows)


def test_flat_clouds_have_fewer_components(spark):
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(9)]
    got = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert len(got) == 9 and {r.component for r in got} == {1} and np.isclose(got[0].explained, 1)
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert whiten(same).count() == whiten(same.limit(1)).count() == whiten(same.limit(0)).count() == 0


def test_given_embeddings(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").filter("embedding IS NOT NULL").collect()
    rows = [(r.vec_id, r.embedding) for r in rows if all(c is not None and np.isfinite(c) for c in r.embedding)]
    got = whitened_embeddings(spark, odd_dir)
    assert got.count() == 32 * len(rows)
    assert got.selectExpr("max(identity_error)").first()[0] < 1e-9
