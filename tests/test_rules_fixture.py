"""Hand-sized baskets with known itemsets, rules and metrics."""

import math

import pytest

from basketnet.operators import baskets as B
from basketnet.operators import rules as R

TEN = ["ABC", "AB", "AB", "ABC", "AC", "DE", "DE", "D", "CF", "G"]


def ten_lines(spark, repeat_first=True):
    rows = [(f"t{i}", item) for i, basket in enumerate(TEN, 1) for item in basket]
    if repeat_first:
        rows += [("t1", "A"), ("t1", "B")]  # a repeated line changes nothing
    return spark.createDataFrame(rows, "rx_id string, item string")


def rule_map(df):
    return {(r["lhs"], r["rhs"]): r for r in df.collect()}


def test_joint_support_rules_match_hand_counts(spark):
    baskets = B.build_baskets(ten_lines(spark))
    rules = rule_map(R.pair_rules(baskets, (), 0.2, 0.5, 1.0))
    assert set(rules) == {("A", "B"), ("B", "A"), ("A", "C"), ("C", "A"), ("D", "E"), ("E", "D")}
    ab = rules[("A", "B")]
    assert (ab["lhs_count"], ab["rhs_count"], ab["pair_count"], ab["n_transactions"]) == (5, 4, 4, 10)
    assert ab["confidence"] == pytest.approx(0.8) and ab["lift"] == pytest.approx(2.0)
    assert ab["conviction"] == pytest.approx(3.0)
    assert rules[("B", "A")]["conviction"] is None
    assert rules[("D", "E")]["lift"] == pytest.approx(10 / 3)
    assert rules[("E", "D")]["confidence"] == pytest.approx(1.0)


def test_threshold_exactly_at_minimum_is_dropped(spark):
    baskets = B.build_baskets(ten_lines(spark))
    scored = rule_map(R.candidate_rules(baskets, (), 0.2))
    assert scored[("B", "C")]["confidence"] == pytest.approx(0.5)
    kept = rule_map(R.filter_rules(R.candidate_rules(baskets, (), 0.2), 0.5, 1.0))
    assert ("B", "C") not in kept and ("C", "B") not in kept


def test_antecedent_support_keeps_rare_consequent(spark):
    baskets = B.build_baskets(ten_lines(spark))
    rules = rule_map(R.pair_rules(baskets, (), 0.2, 0.2, 1.0, support_basis="antecedent"))
    assert ("C", "F") in rules and ("F", "C") not in rules
    assert rules[("C", "F")]["lift"] == pytest.approx(2.5)
    joint = rule_map(R.pair_rules(baskets, (), 0.2, 0.2, 1.0))
    assert set(joint) <= set(rules)


def test_itemset_rules_beyond_pairs(spark):
    baskets = B.build_baskets(ten_lines(spark)).persist()
    itemsets = R.frequent_itemsets(baskets, 0.2)
    freq = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    assert freq[("A", "B", "C")] == 2 and freq[("A", "B")] == 4 and freq[("D", "E")] == 2
    rules = R.itemset_rules(itemsets, totals=B.basket_totals(baskets))
    got = {(r["lhs"], tuple(r["rhs"])): r for r in rules.collect()}
    assert got[("A", ("B", "C"))]["confidence"] == pytest.approx(0.4)
    assert got[("A", ("B", "C"))]["lift"] == pytest.approx(2.0)
    assert got[("B", ("A", "C"))]["lift"] == pytest.approx(5 / 3)
    assert got[("C", ("A", "B"))]["lift"] == pytest.approx(1.25)


def test_independent_items_give_no_rule(spark):
    lines = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "A"), ("3", "B"), ("4", "C")], "rx_id string, item string")
    rules = R.pair_rules(B.build_baskets(lines), (), 0.0001, 0.0, 1.0)
    assert rules.count() == 0
    scored = R.all_pair_rules(B.build_baskets(lines)).collect()
    assert [r["lift"] for r in scored] == [pytest.approx(1.0), pytest.approx(1.0)]


def test_minimum_count_uses_double_product(spark):
    rows = [(f"t{i}", "A") for i in range(7)] + [(f"t{i}", "B") for i in range(7)]
    rows += [(f"u{i}", "Z") for i in range(93)]
    lines = spark.createDataFrame(rows, "rx_id string, item string")
    baskets = B.build_baskets(lines)
    assert baskets.count() == 100
    assert math.ceil(0.07 * 100) == 8
    assert R.pair_rules(baskets, (), 0.07, 0.0, 0.0).count() == 0
    assert R.pair_rules(baskets, (), 0.06, 0.0, 0.0).count() == 2


def test_empty_and_single_item_inputs(spark):
    empty = spark.createDataFrame([], "rx_id string, item string")
    assert R.pair_rules(B.build_baskets(empty), (), 0.01, 0.2, 1.0).count() == 0
    singles = spark.createDataFrame([("1", "A"), ("2", "B"), ("2", "B")], "rx_id string, item string")
    assert R.all_pair_rules(B.build_baskets(singles)).count() == 0


def test_runs_with_shared_transaction_ids_keep_their_own_n(spark):
    rows = [("X", "1", "A"), ("X", "1", "B"), ("X", "2", "A"), ("Y", "1", "A"), ("Y", "1", "B")]
    lines = spark.createDataFrame(rows, "cohort string, rx_id string, item string")
    rules = R.all_pair_rules(B.build_baskets(lines, by=["cohort"]), ["cohort"])
    n = {r["cohort"]: r["n_transactions"] for r in rules.collect()}
    assert n == {"X": 2, "Y": 1}


def test_pair_rules_equal_fp_growth_pairs(spark):
    baskets = B.build_baskets(ten_lines(spark))
    fp = R.itemsets_of_size(R.frequent_itemsets(baskets, 0.2), 2)
    direct = R.frequent_pairs(baskets, 0.2)
    assert sorted(map(tuple, fp.select("items", "freq").collect())) == sorted(map(tuple, direct.collect()))


def test_normalize_items_removes_only_ascii_spaces(spark):
    # made-up names: stray ASCII spaces, a tab, an ideographic space, null and empty
    rows = [(" red widget ",), ("a\tb",), ("x　y",), (None,), ("",), ("   ",)]
    df = B.normalize_items(spark.createDataFrame(rows, "drug_name string"))
    assert [r["item"] for r in df.collect()] == ["redwidget", "a\tb", "x　y", None, "", ""]
    assert B.usable_lines(spark.createDataFrame(rows, "drug_name string")).count() == 3


def test_bitmaps_decode_to_item_ids(spark):
    baskets = B.build_baskets(ten_lines(spark))
    freqs = B.item_frequencies(baskets)
    dictionary = B.item_dictionary(B.frequent_items(freqs, 0.2))
    coded = B.basket_bitmaps(baskets, dictionary)
    decoded = coded.select("item_ids", B.decode_bitmap("bitmap").alias("back")).collect()
    assert all(list(r["item_ids"]) == list(r["back"]) for r in decoded)
    ids = {tuple(r["item_ids"]) for r in coded.collect()}
    assert (0, 1, 2) in ids and () in ids
