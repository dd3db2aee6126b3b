"""Classifiers by held-out accuracy and vector search by brute force, on rows made for the test."""

import numpy as np
import pyarrow as pa

from triplake.llm import quality, toxicity, vector_search


def test_classifiers_learn_from_labels(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = list(rng.choice(vocabulary, 40))
        toxic, junk = i % 3 == 0, i % 5 == 0
        if toxic:
            words[7] = "meanword" + str(rng.choice(["s", "en", "ly"]))
        rows.append((i, ("!! ".join(words).upper() if junk else " ".join(words)), int(not junk), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    odd = docs.union(spark.createDataFrame([(None, None), (900, "")], docs.schema))
    good = {r.doc_id: r.score for r in quality.score_quality(odd, quality.fit_quality(docs, labels)).collect()}
    bad = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(good) == len(bad) == 602 and all(0 <= s <= 1 for s in [*good.values(), *bad.values()])
    assert np.mean([(good[i] >= 0.5) == q for i, _, q, _ in rows]) > 0.97
    assert np.mean([(bad[i] >= 0.7) == t for i, _, _, t in rows]) > 0.97
    assert quality.fit_quality(docs, labels.limit(0)) is None and toxicity.fit_toxicity(docs, labels.limit(0)) is None


def test_repeated_terms_tell_toxic_texts():
    # Made up for the test: every text holds the marker, toxic ones hold it often.
    rng = np.random.default_rng(4)
    labels = np.arange(300) % 2
    texts = [" ".join(rng.permutation([*rng.choice(["stone", "river", "cloud", "grass"], 60), *["marker"] * (4 if y else 1)])) for y in labels]
    own = list(toxicity.terms(pa.array(texts)))
    scores = toxicity.ToxicityModel(own[:200], labels[:200]).score(own[200:])
    assert np.mean((scores >= 0.7) == labels[200:]) > 0.97


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 8)).astype(np.float32)
    x[50:90] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (None, x[1].tolist()), (1300, [])]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=5, probe_share=1.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    x = x.astype(float)
    for q in range(0, 700, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(700), d)) if i != q][:5]
        assert got.pop(q) == [(i, round(d[i], 9)) for i in order]
    assert not got
