"""Vector and URL operators against brute force."""

import random

import numpy as np

from tidemark.llm import cap_filters, jobs, pivot_index, url_rules

ODD = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]


def families(rng, n, width, spread):
    """Unit vectors, some of them scattered about common centres."""
    centres = rng.normal(size=(n // 6, width))
    out = np.concatenate([rng.normal(size=(n, width)), centres[rng.integers(len(centres), size=n)] + spread * rng.normal(size=(n, width))])
    return (out / np.linalg.norm(out, axis=1, keepdims=True)).astype(np.float32)


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = families(rng, 300, 32, 0.2)
    x = np.concatenate([x, x[:3], x[:3]])
    label = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k), 9) for i, (v, k) in enumerate(zip(x, label))]
    rows += [(5000 + i, v, 1, 9) for i, v in enumerate(ODD)] + [(6000, x[0].tolist(), None, 9), rows[0], (None, x[0].tolist(), 0, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, first long")
    got = cap_filters.near_vectors(vectors).collect()
    assert len(got) == len(rows)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(near, root, len(x)).min(axis=1))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    wrong = [i for i in range(len(x)) if found[i] != (near[i].sum(), root[i])]
    assert near.sum() > 500 and len(wrong) <= 2, wrong
    assert all(found[i] == (0, i) for i in (*range(5000, 5000 + len(ODD)), 6000))
    assert cap_filters.near_vectors(vectors.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([families(rng, 700, 16, 0.1), 3 * rng.normal(size=(50, 16)).astype(np.float32)])
    x = np.concatenate([x, x[:40]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(9000 + i, v, 1) for i, v in enumerate(ODD) if v != [0.0] * 8] + [(3, x[3].tolist(), 1)]
    table = pivot_index.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int"))
    whole = np.floor(x.astype(float) * 1024).astype(np.int64)
    got = {}
    for r in pivot_index.top_k(table.where("vec_id % 20 = 0"), table, 10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    scores = whole @ whole.T
    for q in range(0, len(x), 20):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:10]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got
    few = pivot_index.top_k(table.where("vec_id = 0"), table.where("vec_id < 4"), 10).collect()
    assert len(few) == 3
    assert pivot_index.top_k(table.limit(0), table, 10).count() == 0
    assert pivot_index.top_k(table.where("vec_id = 0"), table.limit(0), 10).count() == 0


def verdict_by_hand(url, rules):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, url_rules.ALLOW))
    return host, path, best[2], best[3]


def test_url_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(3)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.net", "net", "xcom", "WWW.Example.COM", "example.com:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/x", "/english/", "//en/", "/es/a/b/c", "/en/?q=/es/", "?a/en/", "#/en/", "/es/\n/x"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no scheme/en/", "a://b://com/en/", "x://com" + "/d" * 3000]
    extra = [("com", "/en", "block"), ("example.com", "", "block"), ("b.example.net", "/es/a/", "allow"), ("net", "/es/", "allow")]
    for rules in (jobs.URL_RULES, (*jobs.URL_RULES[:3], *extra), ()):
        table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
        pages = spark.createDataFrame([(u, "x") for u in urls + urls[:5]], "url string, host string")
        got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, table).collect()}
        assert got == {u: verdict_by_hand(u, rules) for u in urls}
    assert url_rules.judge(pages.limit(0), table).count() == 0
