"""Network analyses without SQL, checked against plain-Python computations on collected rules."""

import pytest

from basketnet.operators.communities import greedy_merge
from basketnet.plans import jobs, standard
from compare import data_dir


def _python_summary(edges):
    """Per cohort: rules, nodes, undirected edges, communities and Q, computed in plain Python."""
    out = {}
    for cohort in {e["cohort"] for e in edges}:
        rules = [(e["source"], e["target"]) for e in edges if e["cohort"] == cohort]
        und = sorted({(min(a, b), max(a, b)) for a, b in rules})
        nodes = {x for pair in rules for x in pair}
        m = len(und)
        assign = greedy_merge([u for u, _ in und], [v for _, v in und], m)
        inside, degree = {}, {}
        for u, v in und:
            for x in (u, v):
                degree[assign[x]] = degree.get(assign[x], 0) + 1
            if assign[u] == assign[v]:
                inside[assign[u]] = inside.get(assign[u], 0) + 1
        q = sum(inside.get(c, 0) / m - (d / (2 * m)) ** 2 for c, d in degree.items())
        out[cohort] = (len(rules), len(nodes), m, len(set(assign.values())), q)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_network_summary_equals_python(spark, folder):
    path = data_dir(folder)
    edges = standard.network_edges(spark, path).collect()
    want = _python_summary(edges)
    got = {r["cohort"]: r for r in standard.network_summary(spark, path).collect()}
    assert set(want) <= set(got)
    for cohort, (n_rules, n_nodes, n_edges, n_comm, q) in want.items():
        r = got[cohort]
        assert (r["n_rules"], r["n_nodes"], r["n_edges"], r["n_communities"]) == (n_rules, n_nodes, n_edges, n_comm)
        assert r["modularity"] == pytest.approx(q, abs=1e-12)
    for cohort, r in got.items():
        if cohort not in want:
            assert (r["n_rules"], r["n_edges"], r["modularity"]) == (0, 0, None)


def test_cohort_network_job_nodes_and_groups(spark, scratch_dir):
    path = data_dir("sf0.001")
    nodes = jobs.cohort_network_job(spark, path, scratch_dir).collect()
    by_cohort = {}
    for r in nodes:
        by_cohort.setdefault(r["cohort"], []).append(r)
    for rows in by_cohort.values():
        first = {}
        for r in rows:
            first[r["community"]] = min(first.get(r["community"], r["id"]), r["id"])
        ordered = [c for c, _ in sorted(first.items(), key=lambda kv: kv[1])]
        assert ordered == [f"G{i}" for i in range(len(ordered))]
        assert len({r["label"] for r in rows}) == len(rows)


def test_basket_matrix_rows_match_baskets(spark):
    path = data_dir("sf0.001")
    matrix = standard.basket_matrix(spark, path)
    items = [c for c in matrix.columns if c != "rx_id"]
    baskets = {r["rx_id"]: set(r["items"]) for r in standard.whole_baskets(spark, path).collect()}
    rows = matrix.collect()
    assert len(rows) == len(baskets)
    for r in rows:
        assert {c for c in items if r[c] == 1} == baskets[r["rx_id"]] & set(items)


def test_antecedent_network_summary_equals_python(spark):
    path = data_dir("sf0.001")
    edges = standard.cohort_network(spark, path, support_basis="antecedent").edges.collect()
    want = _python_summary(edges)
    got = {r["cohort"]: r for r in standard.local_network_summary(spark, path).collect()}
    for cohort, (n_rules, n_nodes, n_edges, n_comm, q) in want.items():
        r = got[cohort]
        assert (r["n_rules"], r["n_nodes"], r["n_edges"], r["n_communities"]) == (n_rules, n_nodes, n_edges, n_comm)
        assert r["modularity"] == pytest.approx(q, abs=1e-12)


def test_edge_widths_span_one_to_twelve(spark):
    rows = standard.edge_widths(spark, data_dir("sf0.001")).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r["cohort"], []).append(r)
    for rs in by_cohort.values():
        widths = [r["width"] for r in rs]
        assert min(widths) == pytest.approx(1.0)
        if len({r["lift"] for r in rs}) > 1:
            assert max(widths) == pytest.approx(12.0)
        top = max(rs, key=lambda r: r["lift"])
        assert top["width"] == pytest.approx(max(widths))
        assert all(r["colour"].startswith("#") for r in rs)
