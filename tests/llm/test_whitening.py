"""Whitening against NumPy's own eigenvectors, on vectors made for the test."""

import numpy as np
import pytest

from triplake.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, id string"


def write_vectors(spark, rows, folder):
    spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")


def expected(vectors):
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    return x, fit, values[::-1], directions[:, ::-1]


def test_whitened_vectors_match_plain_eigenvectors(spark, scratch):
    rng = np.random.default_rng(1)
    # More numbers than directions that are iterated, so that the filter has something to damp.
    vectors = (rng.normal(size=(400, 60)) * np.linspace(1, 3, 60)).astype(np.float32)
    vectors[300:] = vectors[0]  # copies count once
    odd = [(900, None), (901, []), (902, [1.0]), (903, [float("nan")] * 60), (904, [None] * 60), (905, [float("inf")] * 60)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    write_vectors(spark, [*rows, rows[7], (None, rows[8][1]), *odd], scratch)
    got = queries.whitened_vectors(spark, scratch).toPandas()
    x, fit, values, directions = expected(vectors)
    assert len(got) == 4 * 402 and set(got.vec_id.dropna()) == set(range(400)) and (got.vec_id == 7).sum() == 8
    assert (got.n == 300).all() and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    deviation = ((300 * x - fit.sum(0)) ** 2).sum(1)
    for c, part in got.dropna().drop_duplicates(["vec_id", "component"]).groupby("component"):
        part = part.sort_values("vec_id")
        want = (x - fit.mean(0)) @ directions[:, c - 1] / np.sqrt(values[c - 1])
        sign = np.sign(part.whitened.to_numpy() @ want)
        assert np.allclose(part.whitened * sign, want, atol=1e-8)
        assert np.allclose(part.explained, values[c - 1] / values.sum(), rtol=1e-10)
        assert part.deviation.tolist() == deviation.astype(int).tolist()


@pytest.mark.parametrize("kind", ["none", "one", "line"])
def test_whitening_without_enough_variance(spark, scratch, kind):
    rows = {"none": [(1, None)], "one": [(1, [1.0, 2.0]), (2, [1.0, 2.0])], "line": [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)]}[kind]
    write_vectors(spark, rows, scratch)
    got = sorted((r.vec_id, r.component, r.n, None if r.whitened is None else round(abs(r.whitened), 6)) for r in queries.whitened_vectors(spark, scratch).collect())
    if kind == "none":
        assert not got
    elif kind == "one":
        assert got == [(i, c, 1, None) for i in (1, 2) for c in (1, 2)]
    else:
        first = [g for g in got if g[1] == 1]
        assert first == [(i, 1, 5, round(abs(i - 2) / np.sqrt(2), 6)) for i in range(5)] and len(got) == 15


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[1 << 27, 3], [2, 1]])
    assert whitening.square_deviations(x, 1 << 20, np.array([5, 7])) == [None, ((2 << 20) - 5) ** 2 + ((1 << 20) - 7) ** 2]
