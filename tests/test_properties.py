"""Properties: rules equal a brute-force count, ignore duplicates and partitioning, and sweeps equal single runs."""

import math
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketnet.operators import baskets as B
from basketnet.operators import rules as R
from basketnet.plans import standard
from compare import data_dir, spark_rows

ITEMS = list("ABCDEFG") + ["白", "x y"]


def brute_rules(baskets, s, c, lift_min, basis):
    n = len(baskets)
    f = {}
    pairs = {}
    for items in baskets.values():
        for i in items:
            f[i] = f.get(i, 0) + 1
        for a, b in combinations(sorted(items), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    need = math.ceil(float(s) * float(n))
    out = {}
    for (a, b), k in pairs.items():
        for lhs, rhs in ((a, b), (b, a)):
            conf = k / f[lhs]
            lift = (n * k) / (f[lhs] * f[rhs])
            support_ok = k >= need if basis == "pair" else f[lhs] >= need
            if support_ok and conf > c and lift > lift_min:
                out[(lhs, rhs)] = (k, f[lhs], f[rhs], round(conf, 9), round(lift, 9))
    return out


basket_lists = st.dictionaries(
    st.text(alphabet="0123456789", min_size=1, max_size=3),
    st.sets(st.sampled_from(ITEMS), min_size=1, max_size=6),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(basket_lists, st.sampled_from([0.05, 0.1, 0.2]), st.sampled_from([0.0, 0.3, 0.5]), st.sampled_from(["pair", "antecedent"]))
def test_rules_equal_brute_force_with_duplicates_and_partitions(spark, baskets, s, c, basis):
    rows = [(t, i) for t, items in baskets.items() for i in items]
    rows = rows + rows[: len(rows) // 2]  # repeated lines change nothing
    lines = spark.createDataFrame(rows, "rx_id string, item string").repartition(3)
    got = {
        (r["lhs"], r["rhs"]): (r["pair_count"], r["lhs_count"], r["rhs_count"], round(r["confidence"], 9), round(r["lift"], 9))
        for r in R.pair_rules(B.build_baskets(lines), (), s, c, 1.0, support_basis=basis).collect()
    }
    assert got == brute_rules(baskets, s, c, 1.0, basis)


def test_sweep_equals_separate_runs(spark):
    baskets = standard.cohort_baskets(spark, data_dir("sf0.001"))
    grid = R.parameter_grid(
        spark.createDataFrame([(1, 0.5, 20.0), (2, 1.0, 40.0)], "grid_id int, support_pct double, confidence_pct double")
    )
    swept = R.sweep_rules(baskets, grid, ["cohort"]).persist()
    cols = ["cohort", *R.RULE_COLUMNS]
    for gid, s, c in ((1, 0.005, 0.2), (2, 0.01, 0.4)):
        single = R.pair_rules(baskets, ["cohort"], s, c, 1.0)
        assert spark_rows(swept.filter(F.col("grid_id") == gid), cols) == spark_rows(single, cols)


def test_joint_rules_are_a_subset_of_antecedent_rules(spark):
    baskets = standard.whole_baskets(spark, data_dir("sf0.001"))
    joint = {(r["lhs"], r["rhs"]) for r in R.pair_rules(baskets).collect()}
    ante = {(r["lhs"], r["rhs"]) for r in R.pair_rules(baskets, support_basis="antecedent").collect()}
    assert joint and joint <= ante


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_plans_stay_in_the_jvm_and_never_cross_large_inputs(spark):
    for fn in (standard.pair_rules, standard.pair_rules_antecedent, standard.sweep_rules, standard.item_frequencies):
        plan = _plan(fn(spark, data_dir("sf0.001")))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan
