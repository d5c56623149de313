"""Approximate answers stay within their stated bounds of the exact ones."""

from pyspark.sql import functions as F

from basketnet.operators import approx as A
from basketnet.operators import baskets as B
from basketnet.operators import rules as R
from basketnet.plans import standard
from compare import data_dir


def test_heavy_hitters_within_bounds(spark):
    baskets = standard.cohort_baskets(spark, data_dir("sf0.01")).persist()
    exact = {(r["cohort"], r["item"]): (r["count"], r["n_transactions"]) for r in B.item_frequencies(baskets, ["cohort"]).collect()}
    got = {(r["cohort"], r["item"]): r for r in A.approx_item_frequencies(baskets, ["cohort"]).collect()}
    for key, (f, n) in exact.items():
        if f >= 0.011 * n:
            assert key in got
        if f < 0.009 * n:
            assert key not in got
        if key in got:
            assert abs(got[key]["count"] - f) <= 0.001 * n and got[key]["n_transactions"] == n
    baskets.unpersist()


def test_small_sketches_keep_their_bounds(spark):
    # Far more different values than the sketches hold: 20 frequent items among 30,000 rare ones.
    ids = spark.range(60_000)
    item = F.when(F.col("id") % 3 == 0, F.col("id") % 60).otherwise(F.col("id") + 1000).cast("string")
    values = ids.select(item.alias("item"), F.lit("g").alias("key"), "id")
    got = {r["item"]: r["count"] for r in A.heavy_hitters(values, "item", [], 20, 1024).collect()}
    assert set(got) == {str(i) for i in range(0, 60, 3)}
    assert all(abs(n - 1000) <= 3.5 / 1024 * 60_000 for n in got.values())
    (row,) = A.approx_distinct(values, "key", "id", log_size=12).collect()
    assert row["n"] != 60_000 and abs(row["n"] - 60_000) <= 5 * 60_000 / 2**6


def test_distinct_patients_within_five_percent(spark):
    lines = standard.prescription_items(spark, data_dir("sf0.01"), extra=("patient_id",))
    exact = {r["item"]: r["n"] for r in lines.groupBy("item").agg(F.count_distinct("patient_id").alias("n")).collect()}
    approx = {r["item"]: r["n_patients"] for r in standard.approx_distinct_patients(spark, data_dir("sf0.01")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_rules_meet_membership_bounds(spark):
    baskets = standard.whole_baskets(spark, data_dir("sf0.01")).persist()
    exact = {(r["lhs"], r["rhs"]): r for r in R.all_pair_rules(baskets).collect()}
    got = {(r["lhs"], r["rhs"]): r for r in A.approx_pair_rules(baskets).collect()}
    for key, r in exact.items():
        if r["support"] >= 0.0055 and r["confidence"] >= 0.22 and r["lift"] >= 1.1:
            assert key in got
        if r["support"] < 0.0045 or r["confidence"] < 0.18 or r["lift"] < 0.9:
            assert key not in got
    for key, r in got.items():
        for m in ("support", "confidence", "lift"):
            assert abs(r[m] - exact[key][m]) <= 0.05 * exact[key][m]
    baskets.unpersist()
