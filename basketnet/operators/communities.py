"""Communities of an undirected, unweighted item network.

Greedy modularity merging (Clauset, Newman and Moore, 2004): start from single
nodes and repeatedly merge the two adjacent communities with the largest gain
while it is positive.  With m edges in the graph, e edges between the two and
d1, d2 their degree totals, the gain is proportional to the integer
``2*m*e - d1*d2``.  Ties go to the smallest (smaller id, larger id) pair and a
merged community keeps the smaller id.

Merges never cross connected components, and a merge in one component leaves
every gain in another unchanged (m is the run's total), so running the merges
component by component gives exactly the global result.

``detect_communities`` follows this order exactly, at every size.
``community_rounds`` is an approximation for graphs of any size: DataFrame
rounds of mutual best-neighbour merges, each of which raises modularity.
"""

from __future__ import annotations

import heapq
import os
import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketnet.operators._keys import attach_per_run
from basketnet.session import checkpoint_dir, ship_with_tasks

ship_with_tasks(__name__)


def _both_directions(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.select(*by, F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        edges.select(*by, F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def _cut(df: DataFrame) -> DataFrame:
    """Write an iteration's table under the checkpoint folder and read it back.

    Like a checkpoint this cuts lineage and survives lost executors, and the
    re-read table carries statistics from its files, so size estimates do not
    compound from one iteration to the next.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "iterations", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_run_total(rows: DataFrame, m: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach m, one row per run, to rows carrying the run keys."""
    return attach_per_run(rows, m, by)


def connected_components(edges: DataFrame, by: Sequence[str] = (), max_iterations: int = 200) -> DataFrame:
    """(run keys, id, component): component is the smallest node id in the node's connected part.

    Min-label propagation over DataFrames with a short-cut step: each round a
    node takes the smallest label among itself and its neighbours, then the
    label of its label.  Each round is checkpointed to the session's
    checkpoint folder, so lineage stays short and a lost executor recomputes
    one round only.
    """
    checkpoint_dir(edges.sparkSession)
    adj = _cut(_both_directions(edges, by))
    labels = adj.select(*by, F.col("src").alias("id")).distinct().withColumn("component", F.col("id"))
    labels = _cut(labels)
    for _ in range(max_iterations):
        offers = adj.join(labels.withColumnRenamed("id", "src"), on=[*by, "src"]).select(
            *by, F.col("dst").alias("id"), "component"
        )
        stepped = labels.unionByName(offers).groupBy(*by, "id").agg(F.min("component").alias("component"))
        via = stepped.select(
            *[F.col(k).alias(f"_via_{k}") for k in by], F.col("id").alias("_label"), F.col("component").alias("_via")
        )
        cond = F.col("component") == F.col("_label")
        for k in by:
            cond = cond & (F.col(k) == F.col(f"_via_{k}"))
        jumped = _cut(
            stepped.join(via, cond, how="left")
            .select(*by, "id", F.least(F.col("component"), F.coalesce("_via", "component")).alias("component"))
        )
        changed = (
            jumped.join(labels.withColumnRenamed("component", "_old"), on=[*by, "id"])
            .filter(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")


def component_edges(edges: DataFrame, components: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each edge tagged with its component and the component's edge count."""
    tagged = edges.join(components.withColumnRenamed("id", "u"), on=[*by, "u"])
    sizes = tagged.groupBy(*by, "component").agg(F.count(F.lit(1)).alias("n_edges"))
    return tagged.join(sizes, on=[*by, "component"])


def greedy_merge(us: Sequence[int], vs: Sequence[int], m: int) -> dict[int, int]:
    """The exact greedy modularity merge order on one component: node -> community id.

    Gains are exact integers.  A lazy max-heap keeps one entry per changed
    pair; an entry is used only while both communities live and its gain is
    current, so each merge costs a few heap operations per neighbour.
    """
    adj: dict[int, dict[int, int]] = {}
    for u, v in zip(us, vs):
        if u == v:
            continue
        adj.setdefault(u, {})
        adj.setdefault(v, {})
        if v not in adj[u]:
            adj[u][v] = 1
            adj[v][u] = 1
    degree = {n: len(nb) for n, nb in adj.items()}
    members = {n: [n] for n in adj}

    def gain(a: int, b: int) -> int:
        return 2 * m * adj[a][b] - degree[a] * degree[b]

    heap = [(-gain(a, b), a, b) for a in adj for b in adj[a] if a < b]
    heapq.heapify(heap)
    while heap:
        neg, a, b = heapq.heappop(heap)
        if a not in adj or b not in adj.get(a, {}) or -neg != gain(a, b):
            continue
        if -neg <= 0:
            break
        for x, e in adj.pop(b).items():
            adj[x].pop(b, None)
            if x == a:
                continue
            adj[a][x] = adj[a].get(x, 0) + e
            adj[x][a] = adj[a][x]
        degree[a] += degree.pop(b)
        members[a].extend(members.pop(b))
        for x in adj[a]:
            lo, hi = (a, x) if a < x else (x, a)
            heapq.heappush(heap, (-gain(lo, hi), lo, hi))
    return {n: c for c, ns in members.items() for n in ns}


def _exact_communities(tagged: DataFrame, by: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Run the greedy merge per group in applyInPandas; ``tagged`` carries m, the run's edge count."""
    key_fields = [f for f in tagged.schema.fields if f.name in by]
    schema = T.StructType([*key_fields, T.StructField("id", T.LongType()), T.StructField("community_id", T.LongType())])
    keys = list(by)

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        m = int(pdf["m"].iloc[0])
        assignment = greedy_merge(pdf["u"].astype("int64").tolist(), pdf["v"].astype("int64").tolist(), m)
        out = pd.DataFrame({"id": list(assignment.keys()), "community_id": list(assignment.values())}, dtype="int64")
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "id", "community_id"]]

    return tagged.select(*group, "u", "v", "m").groupBy(*group).applyInPandas(merge_group, schema)


def community_rounds(
    edges: DataFrame,
    by: Sequence[str] = (),
    max_rounds: int = 500,
) -> DataFrame:
    """(run keys, id, community_id) by rounds of best-neighbour merges, all in DataFrames.

    Each round aggregates the edges between communities, scores every adjacent
    pair with 2*m*e - d1*d2 and lets each community point at its best positive
    neighbour (ties to the smaller id).  Pairs that point at each other merge
    into the smaller id.  Communities pointing at such a pair join it too when
    the whole group still gains, which is

        2*m*(edges between its parts) - ((sum d)^2 - sum d^2) / 2 > 0,

    so a hub absorbs many neighbours in one round.  Every merge raises
    modularity.  Rounds stop when nothing merges; hitting ``max_rounds`` first
    raises.
    """
    checkpoint_dir(edges.sparkSession)
    edges = _cut(edges.select(*by, "u", "v"))
    m = edges.groupBy(*by).agg(F.count(F.lit(1)).alias("m"))
    adj = _both_directions(edges, by)
    node_degree = adj.groupBy(*by, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    member = _cut(node_degree.select(*by, "id", F.col("id").alias("community_id"), "deg"))
    for _ in range(max_rounds):
        cu = member.select(*by, F.col("id").alias("u"), F.col("community_id").alias("cu"))
        cv = member.select(*by, F.col("id").alias("v"), F.col("community_id").alias("cv"))
        between = (
            edges.join(cu, on=[*by, "u"]).join(cv, on=[*by, "v"])
            .filter(F.col("cu") != F.col("cv"))
            .select(*by, F.least("cu", "cv").alias("a"), F.greatest("cu", "cv").alias("b"))
            .groupBy(*by, "a", "b")
            .agg(F.count(F.lit(1)).alias("e"))
        )
        degree = _cut(member.groupBy(*by, "community_id").agg(F.sum("deg").alias("d")))
        da = degree.select(*by, F.col("community_id").alias("a"), F.col("d").alias("da"))
        db = degree.select(*by, F.col("community_id").alias("b"), F.col("d").alias("db"))
        scored = _with_run_total(between.join(da, on=[*by, "a"]).join(db, on=[*by, "b"]), m, by)
        scored = _cut(scored.withColumn("gain", F.lit(2) * F.col("m") * F.col("e") - F.col("da") * F.col("db")))
        positive = scored.filter(F.col("gain") > 0)
        offers = positive.select(*by, F.col("a").alias("c"), F.col("b").alias("nb"), "gain").unionByName(
            positive.select(*by, F.col("b").alias("c"), F.col("a").alias("nb"), "gain")
        )
        best = offers.groupBy(*by, "c").agg(F.max_by("nb", F.struct(F.col("gain"), -F.col("nb"))).alias("nb"))
        best = _cut(best)
        back = best.select(*by, F.col("c").alias("nb"), F.col("nb").alias("c"))
        pairs = best.join(back, on=[*by, "c", "nb"]).select(*by, "c", F.least("c", "nb").alias("root"))
        pairs = _cut(pairs)
        if pairs.limit(1).count() == 0:
            return member.select(*by, "id", "community_id")
        in_pair = pairs.select(*by, F.col("c").alias("nb"), F.col("root"))
        leaves = (
            best.join(pairs.select(*by, "c"), on=[*by, "c"], how="left_anti")
            .join(in_pair, on=[*by, "nb"])
            .select(*by, "c", "root")
        )
        group = pairs.unionByName(leaves)
        ga = group.select(*by, F.col("c").alias("a"), F.col("root").alias("ra"))
        gb = group.select(*by, F.col("c").alias("b"), F.col("root").alias("rb"))
        inner = (
            scored.join(ga, on=[*by, "a"]).join(gb, on=[*by, "b"]).filter(F.col("ra") == F.col("rb"))
            .groupBy(*by, F.col("ra").alias("root")).agg(F.sum("e").alias("e_in"))
        )
        sums = (
            group.join(degree.withColumnRenamed("community_id", "c"), on=[*by, "c"])
            .groupBy(*by, "root")
            .agg(F.sum("d").alias("sd"), F.sum(F.col("d") * F.col("d")).alias("sd2"), F.count(F.lit(1)).alias("k"))
        )
        whole = _with_run_total(sums.join(inner, on=[*by, "root"], how="left").fillna(0, subset=["e_in"]), m, by)
        ok = whole.filter(
            (F.col("k") > 2)
            & (F.lit(4) * F.col("m") * F.col("e_in") - (F.col("sd") * F.col("sd") - F.col("sd2")) > 0)
        ).select(*by, "root")
        moves = pairs.unionByName(leaves.join(ok, on=[*by, "root"], how="left_semi")).filter(
            F.col("c") != F.col("root")
        )
        moves = moves.select(*by, F.col("c").alias("community_id"), F.col("root").alias("_into"))
        member = _cut(
            member.join(moves, on=[*by, "community_id"], how="left")
            .select(*by, "id", F.coalesce("_into", "community_id").alias("community_id"), "deg")
        )
    raise RuntimeError(f"community rounds did not converge in {max_rounds} rounds")


def label_communities(membership: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Name communities G0, G1, ... per run in order of their smallest member id."""
    first = membership.groupBy(*by, "community_id").agg(F.min("id").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_first")
    names = first.withColumn("community", F.concat(F.lit("G"), (F.dense_rank().over(w) - 1).cast("string")))
    return membership.join(names.select(*by, "community_id", "community"), on=[*by, "community_id"])


def detect_communities(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(run keys, id, community_id, community) for every node of an undirected edge list (u, v).

    Runs the exact merge loop, one task per run.  The thresholds of a run bound
    its network, whatever the size of the input; ``community_rounds`` is the
    approximation for graphs that do not fit into one task.
    """
    edges = edges.select(*by, "u", "v")
    m = edges.groupBy(*by).agg(F.count(F.lit(1)).alias("m"))
    return label_communities(_exact_communities(_with_run_total(edges, m, by), by, by), by)


def modularity(edges: DataFrame, membership: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Q = sum over communities of (l/m - (d/2m)^2) per run with at least one edge."""
    edges = edges.select(*by, "u", "v")
    m = edges.groupBy(*by).agg(F.count(F.lit(1)).cast("double").alias("m"))
    cu = membership.select(*by, F.col("id").alias("u"), F.col("community_id").alias("cu"))
    cv = membership.select(*by, F.col("id").alias("v"), F.col("community_id").alias("cv"))
    tagged = edges.join(cu, on=[*by, "u"]).join(cv, on=[*by, "v"])
    inside = tagged.filter(F.col("cu") == F.col("cv")).groupBy(*by, F.col("cu").alias("community_id")).agg(
        F.count(F.lit(1)).alias("l")
    )
    ends = tagged.select(*by, F.inline(F.array(F.struct(F.col("cu").alias("community_id")), F.struct(F.col("cv").alias("community_id")))))
    degree = ends.groupBy(*by, "community_id").agg(F.count(F.lit(1)).alias("d"))
    per = degree.join(inside, on=[*by, "community_id"], how="left").fillna(0, subset=["l"])
    per = _with_run_total(per, m, by)
    term = F.col("l") / F.col("m") - F.pow(F.col("d") / (F.lit(2.0) * F.col("m")), 2)
    return per.groupBy(*by).agg(F.sum(term).alias("modularity"))
