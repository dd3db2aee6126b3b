"""Hard negatives against a plain search over all rows, on vectors made for the test."""

import numpy as np
import pytest

from triplake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, x string, wanted string"


def plain(rows, positives=5, negatives=5, percent=80):
    ids = np.array([r[0] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int).astype(object)
    labels = np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % 100 == 0):
        score = x @ x[a]
        order = sorted(range(len(ids)), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(int(ids[a]), int(ids[p]), rank, int(ids[i]), score[p], score[i]) for rank, i in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize(("length", "scale"), [(24, 1), (1, 1), (16, 200_000)])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, length, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, length))
    labels = rng.integers(0, 4, 900)
    x = (centres[rng.integers(0, 6, 900)] + 0.4 * rng.normal(size=(900, length))) * scale
    x[100:160] = x[0]  # copies: ties under several labels
    x[300] = 0
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, labels, strict=True))]
    odd = [(1000, None, 1), (1100, x[0].tolist(), None), (None, x[0].tolist(), 1), (1200, [float("nan")] * length, 1), (1300, [1.0] * (length + 1), 2), rows[5], rows[100]]
    table = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd]], SCHEMA)
    got = list(map(tuple, hard_negatives.mine_hard_negatives(table).collect()))
    want = plain(rows)
    assert len(got) == len(want) > 50 and set(got) == want


def test_bounds_hold_and_save_scores():
    rng = np.random.default_rng(3)
    import pyarrow as pa

    # Vectors with a trend differ in their segments' means, which the bounds can tell.
    x = (100 * (np.sign(rng.normal(size=(500, 1))) + 0.2 * rng.normal(size=(500, 32)))).astype(np.int64)
    summary = hard_negatives.summarise(x)
    pack = lambda rows: pa.array([r.tobytes() for r in rows], pa.binary())
    block = hard_negatives.Block(pa.table([pa.array(range(500)), pa.array([0] * 500), pack(x), pack(summary)], ["id", "label", "x", "summary"]))
    anchors, rows = np.arange(1), np.arange(500)
    score = (x @ x[0]).astype(float)
    for low, high in ((score.min(), score.max()), (np.quantile(score, 0.9), np.inf), (-np.inf, np.quantile(score, 0.1))):
        reached = hard_negatives.within_reach(block, block, anchors, rows, np.array([low]), np.array([high]))
        assert set(np.flatnonzero((score >= low) & (score <= high))) <= set(reached)
    assert len(reached) < 300


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(1, None, 1, "x", "y")], SCHEMA)).count() == 0
