"""The corpus jobs against plain Python over small tables of made-up texts, nulls, copies and odd white space."""

import hashlib
import random
import re

import numpy as np
import pytest

from triplake.llm import queries, secrets, url_filter, vector_search


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts(rng, words, n=60):
    """Texts that share passages, with copies, nulls and blank texts among them."""
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 30))) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 20))) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", "\t ", "  "]).join(parts))
    return [*texts, *texts[:5], None, "", " \n", "one", " ".join(["same"] * 40), " ".join(["same"] * 20)]


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_repeated_passages(spark, scratch):
    texts = made_up_texts(random.Random(1), ["a", "B", "ça", "d,", "😀", "f"])
    write(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")
    first, expected = {}, {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, w in enumerate(split):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        expected[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    got = queries.cut_repeated_passages(spark, scratch).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    assert len(got) == len(texts)


def test_contamination(spark, scratch):
    rng = random.Random(2)
    texts = made_up_texts(rng, ["ab", "Cd", "é", "x1", "w-v", "q"])
    items = [t[i : i + 90] if t else t for i, t in enumerate(texts[:15])] + [None, "", "ab cd", "zz"]
    write(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")
    write(spark, scratch, "benchmark", [(f"i{n}", t) for n, t in enumerate(items)], "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for n, t in enumerate(items):
        w = words(t)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[j : j + 13]), set()).add(f"i{n}")
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[j : j + size])):
                    hit.update(range(j, j + size))
                    found |= ids
        expected[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    got = queries.contaminated_documents(spark, scratch).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == expected
    assert len(got) == len(texts)


def test_secrets(spark, scratch):
    # Made-up strings that only look like credentials; some miss a pattern by one character.
    rng = random.Random(3)
    bits = ["password: ", "API_KEY=", 'token" : "', "secret", "=", "abcdefghijk", "l1", "AKIA", "ABCDEFGH12345", "Z", "deadbeef", "00112233", "é😀", "\n", " ", "user=bob ", "http://host/x "]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(150)] + [None, "", "token=abcdefghijkl " * 700]
    write(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        found = []
        for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", r"AKIA[A-Z0-9]+", 0, 18),
            ("hex", r"[0-9a-f]+", 0, 16),
        ]):
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts = tuple(sum(f[1] == rank for f in found) for rank in range(3))
        expected[i] = (*counts, sha(",".join(f[2] for f in sorted(found))))
    got = queries.document_secrets(spark, scratch).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == expected
    assert expected[152][0] == 700 > secrets.BLOCK


def test_urls_with_many_listed_path_lengths(spark):
    rng = random.Random(4)
    hosts = ["com", "a.com", "b.a.com", "org", "x.org", ""]
    path = lambda n: "/" + "".join(rng.choices("ab/", k=n))
    rules = [(rng.choice(hosts), path(n % 300)[: n % 300 + 1], rng.choice(["allow", "block"])) for n in range(600)]
    urls = [None, "", "no scheme", "http://", "http://A.com"] + [f"http://{rng.choice(['', 'w.', 'B.'])}{h}{p}{'c' * rng.randint(0, 3)}?q" for h, p, _ in rules[::3]]
    urls.append("http://a.com/" + "a/" * 5000)
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, own = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and own.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert got[i] == (host, own, best[3], best[2])


@pytest.mark.parametrize("copies", [0, 900])
def test_search_recall_over_many_groups(spark, monkeypatch, copies):
    monkeypatch.setattr(vector_search, "GROUP", 100)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    x[:copies] = x[0]
    rows = [(i, v.tolist(), "ignored") for i, v in enumerate(x)]
    found = vector_search.nearest_neighbours(spark.createDataFrame([*rows, rows[7]], "vec_id long, embedding array<double>, score string")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), d)) if i != q][:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(d[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(order))
    assert hits >= 0.9 * 300
