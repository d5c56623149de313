"""Community detection, modularity and components on graphs with known answers."""

import pytest

from basketnet.operators import communities as C

# Saved result graphs: undirected edges and their communities, with modularity.
GOLDEN = {
    "urticaria_cluster": (
        "10-35 11-35 11-57 12-35 12-42 14-61 20-105 25-35 27-106 33-82 34-57 35-37 35-57 35-66 35-76 35-78 "
        "35-81 35-82 35-93 35-111 35-112 42-48 42-87 53-61 69-95 90-93",
        "{10,25,35,37,66,76,78,81,111,112} {11,34,57} {12,42,48,87} {14,53,61} {20,105} {27,106} {33,82} {69,95} {90,93}",
        0.563609,
    ),
    "atopic_cluster": (
        "14-36 14-61 16-66 36-39 36-61 36-74 36-83 45-53 45-94 47-98 59-66 62-98 76-102 98-100",
        "{14,36,39,61,74,83} {16,59,66} {45,53,94} {47,62,98,100} {76,102}",
        0.724490,
    ),
    "urticaria_local": (
        "0-1 1-2 2-3 2-4 2-5 2-6 2-7 2-8 2-19 2-22 2-23 2-24 2-27 2-28 2-31 2-32 2-34 2-35 2-37 2-38 2-42 2-43 "
        "2-44 8-9 8-44 10-11 10-12 10-14 11-12 11-13 11-14 15-16 17-18 17-43 18-19 19-33 20-21 25-26 25-31 25-36 "
        "25-41 29-30 39-40",
        "{0,1} {2,3,4,5,6,7,22,23,24,27,28,32,34,35,37,38,42} {8,9,44} {10,11,12,13,14} {15,16} {17,18,19,33,43} "
        "{20,21} {25,26,31,36,41} {29,30} {39,40}",
        0.613034,
    ),
    "acne_local": (
        "0-1 2-3 4-5 6-7 6-9 6-10 7-8 7-9 7-10 11-12 13-14 15-16 15-19 15-22 17-18 20-21",
        "{0,1} {2,3} {4,5} {6,7,8,9,10} {11,12} {13,14} {15,16,19,22} {17,18} {20,21}",
        0.796875,
    ),
    "eczema_local": (
        "0-1 0-2 0-3 2-3 2-4 3-4 5-6 5-7 5-15 7-8 7-15 9-10 11-12 13-14 13-16",
        "{0,1,2,3,4} {5,6,7,8,15} {9,10} {11,12} {13,14,16}",
        0.702222,
    ),
}


def parse(edges, groups):
    pairs = [tuple(sorted(map(int, e.split("-")))) for e in edges.split()]
    parts = sorted(sorted(map(int, g.strip("{}").split(","))) for g in groups.split())
    return pairs, parts


def partition(assignment):
    groups = {}
    for node, c in assignment.items():
        groups.setdefault(c, []).append(node)
    return sorted(sorted(g) for g in groups.values())


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_greedy_merge_reproduces_saved_partitions(name):
    edges, groups = parse(*GOLDEN[name][:2])
    us, vs = zip(*edges)
    assert partition(C.greedy_merge(us, vs, len(edges))) == groups


def _edge_frame(spark):
    rows = []
    for name, (edges, _, _) in GOLDEN.items():
        rows += [(name, u, v) for u, v in parse(edges, "{0}")[0]]
    return spark.createDataFrame(rows, "run string, u long, v long")


def test_spark_communities_and_modularity_match_saved_runs(spark):
    edges = _edge_frame(spark)
    found = C.detect_communities(edges, ["run"]).persist()
    for name, (e, g, q) in GOLDEN.items():
        rows = found.filter(found.run == name).collect()
        got = partition({r["id"]: r["community_id"] for r in rows})
        assert got == parse(e, g)[1], name
        first = {r["community_id"]: r["community"] for r in rows}
        assert sorted(first.values(), key=lambda s: int(s[1:])) == [f"G{i}" for i in range(len(got))]
    qs = {r["run"]: r["modularity"] for r in C.modularity(edges, found, ["run"]).collect()}
    for name, (_, _, q) in GOLDEN.items():
        assert qs[name] == pytest.approx(q, abs=1e-6)
    found.unpersist()


def test_components_name_the_smallest_member(spark):
    edges = _edge_frame(spark).filter("run = 'eczema_local'")
    comps = {r["id"]: r["component"] for r in C.connected_components(edges, ["run"]).collect()}
    assert comps[4] == 0 and comps[15] == 5 and comps[16] == 13 and comps[10] == 9


def test_rounds_recover_planted_cliques(spark):
    # three 5-cliques joined in a ring by single edges
    rows = []
    for k in range(3):
        nodes = [k * 5 + i for i in range(5)]
        rows += [("p", a, b) for i, a in enumerate(nodes) for b in nodes[i + 1:]]
    rows += [("p", 4, 5), ("p", 9, 10), ("p", 0, 14)]
    edges = spark.createDataFrame(rows, "run string, u long, v long")
    found = C.community_rounds(edges, ["run"])
    got = partition({r["id"]: r["community_id"] for r in found.collect()})
    assert got == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11, 12, 13, 14]]


def test_no_positive_merge_remains(spark):
    edges, _ = parse(*GOLDEN["urticaria_local"][:2])
    us, vs = zip(*edges)
    m = len(edges)
    assign = C.greedy_merge(us, vs, m)
    degree, between = {}, {}
    for u, v in edges:
        for x in (u, v):
            degree[assign[x]] = degree.get(assign[x], 0) + 1
        a, b = sorted((assign[u], assign[v]))
        if a != b:
            between[(a, b)] = between.get((a, b), 0) + 1
    assert all(2 * m * e - degree[a] * degree[b] <= 0 for (a, b), e in between.items())
