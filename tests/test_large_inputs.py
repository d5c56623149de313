"""Mechanisms for inputs that outgrow one task, compared with plain Python on small made-up rows."""

import itertools
import json
import os
import random
from collections import Counter

import pytest

from basketnet.operators import baskets as B
from basketnet.operators import evidence as V
from basketnet.operators import rules as R
from basketnet.operators._keys import number_in_order
from basketnet.plans import standard
from basketnet.plans import upsert as U
from basketnet.sinks import files as W
from basketnet.storage import stored_once

ITEMS = "abcdefghijkl"


def made_up_baskets(n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        items = set(rng.sample(ITEMS, rng.randrange(1, 6))) | (set("abcd") if i % 3 == 0 else set())
        rows.append((f"r{i % 3}", i % 2, f"t{i:04}", sorted(items)))
    return rows


def baskets_of(spark, rows):
    return spark.createDataFrame(rows, "run string, half int, rx_id string, items array<string>")


@pytest.mark.parametrize("last_step", [R.LAST_STEP_ROWS, 0, 1500])
def test_itemsets_of_all_runs_at_once_equal_separate_runs(spark, monkeypatch, last_step):
    monkeypatch.setattr(R, "LAST_STEP_ROWS", last_step)
    rows = made_up_baskets() + [("single", 0, "x", ["a"]), ("one", 0, "y", ["a", "b", "c"])]
    got = {(r["run"], r["half"], tuple(r["items"])): r["freq"]
           for r in R.frequent_itemsets_by_run(baskets_of(spark, rows), ["run", "half"], 0.08).collect()}
    want = {}
    for run in {r[:2] for r in rows}:
        own = [r[3] for r in rows if r[:2] == run]
        counts = Counter(s for items in own for n in range(1, len(items) + 1) for s in itertools.combinations(items, n))
        want |= {(*run, s): n for s, n in counts.items() if n >= 0.08 * len(own)}
    assert got == want and max(len(key[2]) for key in want) >= 4


@pytest.mark.parametrize("by", [[], ["run", "half"]])
def test_itemsets_of_several_parts_equal_those_of_one(spark, monkeypatch, by):
    table = baskets_of(spark, made_up_baskets())
    want = sorted(map(str, R.frequent_itemsets_by_run(table, by, 0.08).collect()))
    monkeypatch.setattr(R, "PART_SIZE", 25)
    monkeypatch.setattr(R, "LEAST_IN_PART", 1)
    got = R.frequent_itemsets_by_run(table, by, 0.08)
    assert sorted(map(str, got.collect())) == want and len(want) > 15
    if not by:
        assert sorted(map(str, R.frequent_itemsets(table, 0.08).collect())) == want


def test_itemset_jobs_do_not_grow_with_the_runs(spark):
    tracker = spark.sparkContext.statusTracker()

    def jobs(rows, name):
        spark.sparkContext.setJobGroup(name, name)
        R.frequent_itemsets_by_run(baskets_of(spark, rows), ["run"], 0.5).count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(tracker.getJobIdsForGroup(name))

    few = [(f"r{k}", 0, f"{i}", ["a", "b", "c"]) for k in range(2) for i in range(4)]
    many = [(f"r{k}", 0, f"{i}", ["a", "b", "c"]) for k in range(40) for i in range(4)]
    assert jobs(many, "many runs") == jobs(few, "few runs")


def test_pairs_of_long_baskets_are_spread_over_tasks(spark):
    rows = [("r", 0, "long", [f"i{k:04}" for k in range(130)]), ("r", 0, "short", ["i0001", "i0002", "z"]), ("r", 0, "s", ["a"])]
    table = baskets_of(spark, rows)
    pairs = R.pair_counts(table, ["run"], block=10)
    want = Counter(p for r in rows for p in itertools.combinations(r[3], 2))
    assert {(r["item_a"], r["item_b"]): r["pair_count"] for r in pairs.collect()} == want
    assert sorted(map(tuple, R.pair_counts(table, ["run"]).collect())) == sorted(map(tuple, pairs.collect()))


def test_numbers_follow_the_order_of_each_run(spark):
    rng = random.Random(4)
    rows = [(f"r{k}", f"{rng.random():.6f}") for k in range(3) for _ in range(50 * k * k + 1)]
    table = spark.createDataFrame(rows, "run string, name string").repartition(5)
    got = {(r["run"], r["name"]): r["n"] for r in number_in_order(table, ["name"], "n", ["run"]).collect()}
    for run in {r[0] for r in rows}:
        assert [got[(run, name)] for name in sorted(n for r, n in rows if r == run)] == list(range(sum(r[0] == run for r in rows)))


def test_support_from_item_bitmaps_equals_a_count(spark):
    rows = made_up_baskets()
    sets = [["a"], ["a", "b"], ["a", "b", "c", "d"], ["e", "k", "l"], ["a", "a"], ["a", "unknown"], []]
    table = baskets_of(spark, rows)
    got = B.itemset_support(spark.createDataFrame([(s,) for s in sets], "items array<string>"), B.item_bitmaps(table))
    want = {tuple(s): sum(set(s) <= set(r[3]) for r in rows) for s in sets if s}
    assert {tuple(r["items"]): r["count"] for r in got.collect()} == want


def test_bitmaps_are_not_repeated_for_each_set(spark):
    rows = made_up_baskets()
    bitmaps = B.item_bitmaps(baskets_of(spark, rows), size=40)
    assert bitmaps.select("part").distinct().count() > 4
    wanted = [list(s) for n in (2, 3) for s in itertools.combinations(ITEMS, n)]
    got = B.itemset_support(spark.createDataFrame([(s,) for s in wanted], "items array<string>"), bitmaps, at_once=100)
    assert {tuple(r["items"]): r["count"] for r in got.collect()} == {tuple(s): sum(set(s) <= set(r[3]) for r in rows) for s in wanted}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "bitmap_and_agg" not in plan


def test_matrix_looks_items_up_once_per_basket(spark):
    items = [f"h{i}" for i in range(130)]
    rows = [("a", ["h0", "h63", "h64", "h129"]), ("a", ["h5", "not listed"]), ("b", []), (None, ["h127"]), ("c", None)]
    matrix = B.basket_matrix(spark.createDataFrame(rows, "rx_id string, items array<string>"), [*items, "h5"], suffix="+n")
    assert matrix.columns == ["rx_id", *[f"{item}+n" for item in items], "h5+n"]
    assert {kind for _, kind in matrix.dtypes[1:]} == {"int"}
    want = [(txn, *[None if held is None else int(item in held) for item in [*items, "h5"]]) for txn, held in rows]
    assert sorted(map(tuple, matrix.collect()), key=str) == sorted(want, key=str)
    assert "array_contains" not in matrix._jdf.queryExecution().optimizedPlan().toString()


def test_matrix_takes_more_tasks_for_more_cells(spark, monkeypatch):
    monkeypatch.setattr(B, "CELLS_PER_TASK", 100, raising=False)
    rows = [(f"t{i}", [f"h{i % 7}"]) for i in range(150)]
    table = spark.createDataFrame(rows, "rx_id string, items array<string>").coalesce(1)
    matrix = B.basket_matrix(table, [f"h{i}" for i in range(7)])
    assert matrix.rdd.getNumPartitions() == 11
    assert {tuple(r) for r in matrix.collect()} == {(t, *[int(f"h{i}" in held) for i in range(7)]) for t, held in rows}


def test_sparse_matrix_lists_the_items_of_each_basket(spark):
    rows = made_up_baskets(60)
    table = baskets_of(spark, rows)
    items = sorted({item for r in rows for item in r[3]} - {"b"})
    dictionary = spark.createDataFrame([(item, k) for k, item in enumerate(items)], "item string, item_id long")
    got = {r["rx_id"]: r["columns"] for r in B.sparse_basket_matrix(table, dictionary).collect()}
    assert got == {r[2]: [items.index(item) for item in r[3] if item != "b"] for r in rows}


def test_terms_are_found_by_their_first_word(spark):
    texts = {1: "Ginseng root, ginseng ROOT extract", 2: "root of ginseng", 3: None, 4: "anti-inflammatory", 5: "ginseng roots"}
    terms = [("alias", "g", "ginseng"), ("alias", "gr", "ginseng root"), ("keyword", "x", "ginseng root extract"),
             ("keyword", "a", "anti inflammatory"), ("context", "r", "root")]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    hits = V.term_hits(docs, spark.createDataFrame(terms, "kind string, owner string, key string"))
    assert sorted((r["doc_id"], r["owner"]) for r in hits.collect()) == [
        (1, "g"), (1, "gr"), (1, "r"), (1, "x"), (2, "g"), (2, "r"), (4, "a"), (5, "g")
    ]


def test_network_lines_equal_the_nested_document(spark, scratch_dir):
    rng = random.Random(2)
    nodes = spark.createDataFrame([(r, i, f"n{i}氣") for r in ("a", "b") for i in range(40)], "run string, id long, label string")
    ends = {(r, rng.randrange(40), rng.randrange(40)) for r in ("a", "b") for _ in range(60)}
    edges = spark.createDataFrame([(*e, None) for e in ends], "run string, source long, target long, lift double").repartition(4)
    runs = spark.createDataFrame([(r, f"S_{r}", "c") for r in ("a", "b", "empty")], "run string, name string, collection string")
    path = os.path.join(scratch_dir, "lines")
    W.write_network_lines(nodes, edges, runs, path, ["run"])
    for row in W.network_documents(nodes, edges, runs, ["run"]).collect():
        document, folder = json.loads(row["json"]), os.path.join(path, f"run={row['run']}")
        lines = [json.loads(line) for name in sorted(os.listdir(folder)) if name.startswith("part")
                 for line in open(os.path.join(folder, name), encoding="utf-8")]
        assert lines == [{"data": document["data"]}, *document["elements"]["nodes"], *document["elements"]["edges"]]


def files_under(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_a_batch_rewrites_only_buckets_where_increments_gathered(spark, scratch_dir):
    def lines(batch, ids):
        rows = [("c", "CL1", f"RX{i}", batch, f"h{batch}", batch) for i in ids]
        return spark.createDataFrame(rows, "cohort string, clinic_code string, rx_id string, line_no int, item string, batch_id int")

    def apply(rows):
        before = files_under(scratch_dir)
        U.apply_batches(spark, scratch_dir, rows)
        U.compact(spark, scratch_dir)
        return {path.split(os.sep)[-1 - path.count("bucket=") - 2] for path in files_under(scratch_dir) - before}, before

    first = lines(1, range(600))
    apply(first)
    _, before = apply(first)
    assert files_under(scratch_dir) == before
    apply(lines(2, [3]))
    assert not [p for p in files_under(scratch_dir) - before if "compacted" in p]
    apply(lines(3, range(500)))
    got = {r["rx_id"]: (r["items"], r["n_lines"], r["last_batch"]) for r in U.basket_table(spark, scratch_dir).collect()}
    assert len(got) == 600 and got["RX3"] == (["h1", "h2", "h3"], 3, 3) and got["RX599"] == (["h1"], 1, 1)


def test_stored_tables_are_shared_until_files_change(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(3).write.parquet(path)
    first = stored_once(spark.read.parquet(path).where("id > 0"))
    assert stored_once(spark.read.parquet(path).where("id > 0")) is first
    spark.range(5).write.mode("append").parquet(path)
    assert stored_once(spark.read.parquet(path).where("id > 0")).count() == 6


def test_years_are_those_of_utc(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    want = sorted(map(str, standard.yearly_rules(spark, data).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        assert sorted(map(str, standard.yearly_rules(spark, data).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["network_summary", "cohort_itemset_rules", "literature_evidence"])
def test_nothing_stays_cached(spark, data_root, name):
    getattr(standard, name)(spark, os.path.join(data_root, "sf0.001")).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_basket_sizes_take_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(B, "LINES_PER_TASK", 100)
    rows = [(f"t{i % 150}", f"h{i % 7}") for i in range(1000)]
    sizes = B.basket_sizes(spark.createDataFrame(rows, "rx_id string, item string"))
    assert sizes.rdd.getNumPartitions() == 10
    lines, items = Counter(r[0] for r in rows), Counter(r[0] for r in set(rows))
    assert {tuple(r) for r in sizes.collect()} == {(t, lines[t], items[t]) for t in lines}
