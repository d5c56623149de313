"""Links put to use: suggestions, triples, literature, saved results and complete networks."""

import glob
import json
import os

import pytest

from basketnet.operators import links as K
from basketnet.operators import rules as R
from basketnet.plans import links, standard_sql
from compare import assert_same, data_dir, duck

ANALYSES = {
    "herb_suggestion_job": links.herb_suggestion_job,
    "linked_triples": links.linked_triples,
    "pair_literature_job": links.pair_literature_job,
    "published_link_check_job": links.published_link_check_job,
    "full_network_export_job": links.full_network_export_job,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    n = assert_same(ANALYSES[name](spark, path), duck(path), standard_sql.by_query()[name])
    assert n > 0 or folder == "sf0.001"


def baskets(spark, rows):
    return spark.createDataFrame([(str(i), sorted(row)) for i, row in enumerate(rows)], "rx_id string, items array<string>")


def test_suggestions_leave_out_what_the_basket_holds(spark):
    table = baskets(spark, ["ab", "ab", "cb", "cb", "a", "ac", "d", ""])
    rules = spark.createDataFrame([("a", "b", 0.5), ("c", "b", 0.5), ("b", "a", 0.6)], "lhs string, rhs string, confidence double")
    found = {tuple(row) for row in K.missing_items(table, rules).collect()}
    assert found == {("2", "a", 1, 0.6, "b"), ("3", "a", 1, 0.6, "b"), ("4", "b", 1, 0.5, "a"), ("5", "b", 2, 0.5, "a")}


def test_linked_triples_that_no_basket_holds_count_zero(spark):
    table = baskets(spark, ["ab", "bc", "ac", "abd"])
    linked = K.undirected_links(R.all_pair_rules(table))
    found = {tuple(row) for row in K.linked_triples(table, linked).collect()}
    assert found == {("a", "b", "c", 0, 1), ("a", "b", "d", 1, 1)}


def test_saved_links_of_unknown_items_do_not_hold(spark):
    table = baskets(spark, ["ab", "ab", "c"]).selectExpr("'X' AS cohort", "*")
    saved = [("X", "a", "b"), ("X", "b", "a"), ("X", "a", "z"), ("X", "a", "a"), ("Y", "a", "b"), ("X", "a", "c")]
    saved = spark.createDataFrame([(*row, 0.5, 0.5) for row in saved], "cohort string, lhs string, rhs string, min_support double, min_confidence double")
    found = {(r.lhs, r.rhs): (r.pair_count, r.lift, r.holds) for r in K.links_today(saved, table, ["cohort"]).collect()}
    assert found == {
        ("a", "b"): (2, 1.5, True), ("b", "a"): (2, 1.5, True), ("a", "z"): (0, None, False),
        ("a", "a"): (2, 1.5, True), ("a", "c"): (0, 0.0, False),
    }


def test_complete_networks_are_written_in_line_order(spark, scratch_dir):
    rows = links.full_network_export_job(spark, data_dir("sf0.001"), scratch_dir).collect()
    for cohort in {row["cohort"] for row in rows}:
        files = sorted(glob.glob(os.path.join(scratch_dir, "run-*", f"cohort={cohort}", "part-*")))
        written = [json.loads(line) for file in files for line in open(file, encoding="utf-8")]
        own = sorted((row for row in rows if row["cohort"] == cohort), key=lambda row: row["line_no"])
        assert [row["line_no"] for row in own] == list(range(1, len(own) + 1))
        expected = [{k: v for k, v in row.asDict().items() if v is not None and k not in ("cohort", "line_no")} for row in own]
        assert written == expected
