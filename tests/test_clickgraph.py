"""Click-graph components and scores against brute-force computations."""

from __future__ import annotations

import numpy as np

from quarry import jobs
from quarry.operators.graph import bipartite_components, bipartite_pagerank
from quarry.plans.volume import query_url_clicks
from quarry.sources.tables import load_search_log


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, u in edges:
        a, b = find(("query", q)), find(("url", u))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(
            (m[1] for m in members if m[0] == "url"), key=lambda s: s.encode("utf-8")
        )
        for m in members:
            label[m] = smallest
    return label


def _exact_scores(edges, damping=0.85):
    nodes = sorted({("query", q) for q, _, _ in edges} | {("url", u) for _, u, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for q, u, c in edges:
        i, j = index[("query", q)], index[("url", u)]
        w[i, j] += c
        w[j, i] += c
    p = w / w.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    return {node: scores[i] for node, i in index.items()}


def test_components_match_union_find(spark, sf0001):
    got = {(r.kind, r.label): r.component for r in jobs.click_graph_components(spark, sf0001).collect()}
    edges = [(r.query, r.click_url) for r in query_url_clicks(load_search_log(spark, sf0001)).collect()]
    assert got == _union_find_components(edges)


def test_components_of_a_long_chain(spark):
    # Made-up chain q0-u0-q1-u1-...: a long path needs many label hops.
    rows = []
    for i in range(40):
        rows.append((f"q{i:02d}", f"u{i:02d}"))
        rows.append((f"q{i + 1:02d}", f"u{i:02d}"))
    rows.append(("lone", "zz"))
    queries, urls = bipartite_components(spark.createDataFrame(rows, "q string, u string"), "q", "u")
    comps = {r.comp for r in queries.collect()} | {r.comp for r in urls.collect()}
    assert comps == {"u00", "zz"}


def test_scores_match_exact_fixed_point(spark, sf0001):
    got = {(r.kind, r.label): r.score for r in jobs.click_graph_rank(spark, sf0001).collect()}
    edges = [(r.query, r.click_url, r.n_clicks) for r in query_url_clicks(load_search_log(spark, sf0001)).collect()]
    exact = _exact_scores(edges)
    assert got.keys() == exact.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node, s in exact.items():
        assert abs(got[node] - s) <= 1e-3 * s


def test_scores_on_a_star(spark):
    # Made-up star: one URL clicked from three queries with weights 1, 1, 2.
    rows = [("a", "hub", 1), ("b", "hub", 1), ("c", "hub", 2)]
    queries, urls = bipartite_pagerank(spark.createDataFrame(rows, "q string, u string, w long"), "q", "u", "w")
    got = {r.q: r.score for r in queries.collect()} | {r.u: r.score for r in urls.collect()}
    exact = _exact_scores(rows)
    for (kind, label), s in exact.items():
        assert abs(got[label] - s) <= 1e-6


def test_scores_of_a_chain_need_few_rounds_on_numbers(spark, monkeypatch):
    from quarry.operators import graph

    written, plain = {}, graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, folder: written.update({folder.rsplit("/")[-1]: df.dtypes}) or plain(df, folder))
    # Made-up chain q0-u0-q1-u1-... with changing weights.
    rows = [(f"q{i + k}", f"u{i}", 1 + (i + k) % 3) for i in range(30) for k in (0, 1)]
    queries, urls = graph.bipartite_pagerank(spark.createDataFrame(rows, "q string, u string, w long"), "q", "u", "w", tolerance=1e-5)
    got = {("query", r.q): r.score for r in queries.collect()} | {("url", r.u): r.score for r in urls.collect()}
    exact = _exact_scores(rows)
    assert got.keys() == exact.keys() and all(abs(got[node] - s) <= 5e-5 * s for node, s in exact.items())
    rounds = [dict(types) for name, types in written.items() if name.startswith("round-")]
    assert 1 < len(rounds) <= 15 and all("string" not in types.values() for types in rounds)


def test_component_rounds_run_on_numbers(spark, monkeypatch):
    from quarry.operators import graph

    seen, plain = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda e, a, b: seen.extend(e.dtypes) or plain(e, a, b))
    edges = spark.createDataFrame([("b", "z"), ("b", "é"), ("a", "z"), ("c", "y")], "q string, u string")
    queries, urls = graph.bipartite_components(edges, "q", "u")
    assert {tuple(r) for r in queries.collect()} == {("a", "z"), ("b", "z"), ("c", "y")}
    assert {tuple(r) for r in urls.collect()} == {("z", "z"), ("é", "z"), ("y", "y")}
    assert {kind for _, kind in seen} == {"bigint"}
