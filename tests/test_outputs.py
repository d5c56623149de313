"""The files that jobs write, and analyses whose result SQL does not state."""

import collections
import glob
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from basketnet.operators import baskets as B
from basketnet.operators import rules as R
from basketnet.operators.runs import SchemaMismatch
from basketnet.plans import jobs, standard
from basketnet.sinks import files as W
from basketnet.sources import results as RS
from compare import data_dir


def run_folder(path):
    (run,) = glob.glob(os.path.join(path, "run-*"))
    return run


def documents(spark, path):
    return [(r, json.loads(r["value"])) for r in spark.read.text(path).collect()]


def test_labels_survive_the_files(spark, scratch_dir):
    # Made-up labels with the characters that delimited files treat specially.
    labels = ["\ttab", "tab\t", " blank ", 'quo"te', "line\nbreak", "back\\slash", "plain"]
    rows = [(a, b, 1, 1, 10, 2, 3, 1, 0.1, 0.5, 1.5, None) for a in labels for b in labels]
    rules = spark.createDataFrame(rows, W.RULE_SCHEMA)
    W.write_rules(rules, os.path.join(scratch_dir, "rules"))
    assert sorted(map(str, W.read_rules(spark, os.path.join(scratch_dir, "rules")).collect())) == sorted(map(str, rules.collect()))
    edges = spark.createDataFrame([(i, i + 1, a, b, 3, 0.5, 1.2) for i, (a, b) in enumerate(itertools.product(labels, labels))], W.EDGE_SCHEMA)
    W.write_edges(edges, os.path.join(scratch_dir, "edges"))
    assert sorted(W.read_edges(spark, os.path.join(scratch_dir, "edges")).collect()) == sorted(edges.collect())


def test_every_run_has_a_document_with_all_fields(spark, scratch_dir):
    src = data_dir("sf0.001")
    jobs.threshold_sweep_job(spark, src, scratch_dir)
    docs = documents(spark, os.path.join(run_folder(scratch_dir), "json"))
    cohorts = standard.cohort_baskets(spark, src).select("cohort").distinct().count()
    assert len(docs) == 9 * cohorts == len({(r["cohort"], r["grid_id"]) for r, _ in docs})
    rules = collections.Counter((r["cohort"], r["grid_id"]) for r in jobs.threshold_sweep_job(spark, src, scratch_dir).collect())
    net = standard.cohort_network(spark, src)
    runs = spark.createDataFrame([("none", "S0100p_C40p", "none")], "cohort string, name string, collection string")
    (bare,) = W.network_documents(net.nodes.limit(0), net.edges.limit(0), runs, ["cohort"]).collect()
    assert json.loads(bare["json"]) == {
        "data": {"name": "S0100p_C40p", "collection": "none"}, "elements": {"nodes": [], "edges": []},
    }
    for r, doc in docs:
        assert len(doc["elements"]["edges"]) == rules[r["cohort"], r["grid_id"]]
        assert all({"id", "name", "label", "count", "support_percent", "community"} <= set(n["data"]) for n in doc["elements"]["nodes"])


def test_cohort_network_files_agree(spark, scratch_dir):
    src = data_dir("sf0.001")
    nodes = jobs.network_export_job(spark, src, scratch_dir).collect()
    out = run_folder(scratch_dir)
    net = standard.cohort_network(spark, src)
    want = {(r["cohort"], r["lhs"], r["rhs"]) for r in net.rules.collect()}
    stored = spark.read.options(sep="\t", **W.READ_CSV).schema(W.RULE_SCHEMA).csv(os.path.join(out, "rules"))
    assert {(r["cohort"], r["lhs"], r["rhs"]) for r in stored.collect()} == want
    counts = collections.Counter(c for c, _, _ in want)
    assert {r["cohort"]: r["n_rules"] for r in nodes} == counts
    flags = {r["item"]: r for r in standard.item_attributes(spark, src).collect()}
    names = {r["item"]: r for r in standard.item_names(spark, src).collect()}
    table = W.read_nodes(spark, os.path.join(out, "nodes")).collect()
    assert len(table) == net.nodes.count() and len(W.NODE_COLUMNS) == 32
    for r in table:
        own = flags.get(r["label"])
        assert (r["qi_hot"] and float(r["qi_hot"])) == (-1 if own is None else own["qi_hot"])
        assert (r["latin"] or "") == (names[r["label"]]["latin"] or "" if r["label"] in names else "")
    docs = {r["cohort"]: d for r, d in documents(spark, os.path.join(out, "json"))}
    assert {c: len(d["elements"]["edges"]) for c, d in docs.items() if d["elements"]["edges"]} == counts


def test_display_elements_list_each_pair_once(spark):
    src = data_dir("sf0.001")
    rows = standard.display_elements(spark, src).collect()
    net = standard.cohort_network(spark, src)
    pairs = {(r["cohort"], str(r["u"]), str(r["v"])) for r in net.undirected.collect()}
    edges = [r for r in rows if r["kind"] == "edge"]
    assert {(r["cohort"], r["source"], r["target"]) for r in edges} == pairs and len(edges) == len(pairs) > 0
    assert all(r["name"] == f"{r['source']}-{r['target']}" and r["directed"] is False for r in edges)
    nodes = {(r["cohort"], r["id"]): r["label"] for r in rows if r["kind"] == "node"}
    assert nodes == {(r["cohort"], str(r["id"])): r["label"] for r in net.nodes.collect()}


def test_matrix_columns_are_renamed_back(spark):
    src = data_dir("sf0.001")
    assert sorted(standard.rename_columns(spark, src).collect()) == sorted(standard.basket_matrix(spark, src).collect())
    herbs = standard.prescription_items(spark, src).select("item").distinct().count()
    assert len(standard.rename_columns(spark, src).columns) == herbs + 1


def test_ingest_keeps_cohort_codes_as_text(spark, scratch_dir):
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "rx_lines.parquet"))
    codes = F.when(F.col("line_no") == 1, "010").when(F.col("line_no") == 2, "").otherwise(F.col("cohort"))
    lines.withColumn("cohort", codes).write.parquet(os.path.join(scratch_dir, "in", "rx_lines.parquet"))
    clean = jobs.prescription_ingest_job(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out"))
    assert {r["cohort"] for r in clean.where("line_no = 1").distinct().collect()} == {"010"}
    assert {r["cohort"] for r in clean.where("line_no = 2").distinct().collect()} == {""}


def test_export_report_counts_all_lines(spark, scratch_dir):
    jobs.text_export_network_job(spark, data_dir("odd"), scratch_dir)
    report = spark.read.parquet(os.path.join(run_folder(scratch_dir), "report"))
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "rx_text.parquet")).groupBy("file_name").count()
    assert {(r["file_name"], r["n_lines"]) for r in report.collect()} == {tuple(r) for r in lines.collect()}


def test_itemsets_per_run_equal_brute_force(spark):
    rows = [("a", f"t{i}", item) for i in range(40) for item in "PQRST" if (i * 7 + ord(item)) % 3]
    rows += [("b", f"t{i}", item) for i in range(9) for item in "PQX" if (i + ord(item)) % 2]
    baskets = B.build_baskets(spark.createDataFrame(rows, "run string, rx_id string, item string"), by=["run"])
    want = {}
    for run in "ab":
        own = [set(r["items"]) for r in baskets.where(F.col("run") == run).collect()]
        for k in range(1, 6):
            for items in itertools.combinations("PQRSTX", k):
                n = sum(set(items) <= basket for basket in own)
                if n >= 0.3 * len(own):
                    want[run, items] = n
    got = {(r["run"], tuple(r["items"])): r["freq"] for r in R.frequent_itemsets_by_run(baskets, ["run"], 0.3).collect()}
    assert got == want
    assert standard.cohort_itemset_rules(spark, data_dir("sf0.001")).where("confidence <= 0.4 or lift <= 1").count() == 0


def test_edge_files_are_numbered_and_checked(spark):
    header = "source target source_label target_label pair_count support_percent lift"
    rows = [
        ("/r/b.edges.txt", False, f"{header}\n1 2 A B 3 0.5 1.5\n\n1 2 A B 3 0.5 1.5\n"),
        ("/r/a.edges.txt", False, f"{header}\n"),
        ("/r/c.edges.txt", False, None),
        ("/r/d.edges.txt", False, f"{header}\n4 5 C D 1 0.1 2.5"),
    ]
    schema = "path string, is_dir boolean, body string"
    got = RS.union_edge_files(spark.createDataFrame(rows, schema)).collect()
    assert [(r["iteration"], r["source"], r["lift"]) for r in sorted(got)] == [(1, 1, 1.5), (1, 1, 1.5), (3, 4, 2.5)]
    rows.append(("/r/e.edges.txt", False, "target source\n1 2"))
    with pytest.raises(SchemaMismatch):
        RS.union_edge_files(spark.createDataFrame(rows, schema))


def test_published_results_carry_mechanisms(spark, scratch_dir):
    src = data_dir("sf0.001")
    nodes = jobs.result_publish_job(spark, src, scratch_dir).collect()
    found = collections.defaultdict(set)
    for r in standard.evidence(spark, src).collect():
        found[r["item"]].add(r["keyword"])
    assert nodes and all(r["mechanisms"] == ",".join(sorted(found[r["label"]])) for r in nodes)
    shown = [json.loads(r["value"]) for r in spark.read.text(os.path.join(run_folder(scratch_dir), "display")).collect()]
    assert sum(len(d["nodes"] or []) for d in shown) == len(nodes)


def test_community_profile_counts_members(spark):
    src = data_dir("sf0.001")
    flags = {r["item"]: r for r in standard.item_attributes(spark, src).collect()}
    groups = collections.defaultdict(list)
    for r in standard.cohort_network(spark, src).nodes_with_communities().collect():
        groups[r["cohort"], r["community"]].append(r["label"])
    rows = standard.community_profile(spark, src).collect()
    for r in rows:
        members = groups[r["cohort"], r["community"]]
        having = [m for m in members if m in flags and (flags[m][r["property"]] or 0) > 0]
        assert (r["n_members"], r["n_with"]) == (len(members), len(having)) and having
