import numpy as np

from triplake.operators.retrieval import build_index, top_k_cosine


def brute(qs, ds, k):
    out = {}
    for qid, qv in qs:
        qv = np.asarray(qv, dtype=float)
        if not qv.any():
            continue
        scored = []
        for did, dv in ds:
            dv = np.asarray(dv, dtype=float)
            scored.append((-(qv @ dv) / (np.linalg.norm(qv) * np.linalg.norm(dv)), did))
        out[qid] = [d for _, d in sorted(scored)[:k]]
    return out


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    docs = [(i, rng.normal(size=4).round(2).tolist()) for i in range(40)]
    docs.append((100, docs[3][1]))  # a tie with doc 3: the smaller doc_id ranks first
    qs = [(i, rng.normal(size=4).round(2).tolist()) for i in range(9)] + [(50, [0.0, 0.0, 0.0, 0.0])]
    qdf = spark.createDataFrame(qs, "question_id bigint, embedding array<float>")
    ddf = spark.createDataFrame(docs, "doc_id bigint, embedding array<float>")
    got = top_k_cosine(qdf, ddf, k=3, block_rows=7).collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r.question_id, r.rank)):
        by_q.setdefault(r.question_id, []).append(r.doc_id)
    f32 = lambda rows: [(i, np.asarray(v, dtype=np.float32).tolist()) for i, v in rows]
    assert by_q == brute(f32(qs), f32(docs), 3)


def test_equal_chunks_rank_by_id(spark):
    rng = np.random.default_rng(8)
    vector = rng.normal(size=32).tolist()
    docs = [(i, vector if i % 2 else rng.normal(size=32).tolist()) for i in range(203)]
    qs = [(i, (np.array(vector) + 0.1 * rng.normal(size=32)).tolist()) for i in range(37)]
    got = top_k_cosine(spark.createDataFrame(qs, "question_id bigint, embedding array<float>"), spark.createDataFrame(docs, "doc_id bigint, embedding array<float>"), k=3)
    assert {(r.rank, r.doc_id) for r in got.collect()} == {(1, 1), (2, 3), (3, 5)}


def test_index_keeps_latest_usable_chunk(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "u1", "old", t, [1.0, 0.0]),
        (2, "u1", "new", t + dt.timedelta(days=1), [0.0, 1.0]),
        (3, "u2", "zero", t, [0.0, 0.0]),
        (4, "u3", "none", t, None),
        (5, "u4", "a", t, [1.0, 1.0]),
        (6, "u4", "b", t, [1.0, 2.0]),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, source_url string, body string, fetched_at timestamp_ntz, embedding array<float>")
    got = sorted((r.doc_id, r.source_url) for r in build_index(df).collect())
    assert got == [(2, "u1"), (6, "u4")]


def test_prompt_parts_and_optional_context(spark):
    from triplake.operators.retrieval import build_prompts

    # Made-up questions and chunks for the test.
    qs = spark.createDataFrame(
        [(1, "Be brief.", "  WHAT CHANGED?  ", True), (2, None, "Any fixes?", True), (3, None, "Hi", False)],
        "question_id bigint, system_message string, prompt string, use_context boolean",
    )
    ctx = spark.createDataFrame([(1, 2, 20), (1, 1, 10), (3, 1, 10)], "question_id bigint, rank int, doc_id bigint")
    idx = spark.createDataFrame([(10, "first body"), (20, "second body")], "doc_id bigint, body string")
    got = {r.question_id: r for r in build_prompts(qs, ctx, idx).collect()}
    assert got[1].prompt_text == "Be brief.\n\nContext:\n\nfirst body\n\nsecond body\n\nQuestion:   WHAT CHANGED?  "
    assert got[1].context_docs == [10, 20]
    assert got[2].prompt_text == "Question: Any fixes?" and got[2].context_docs == []
    assert got[3].prompt_text == "Question: Hi" and got[3].context_docs == []
