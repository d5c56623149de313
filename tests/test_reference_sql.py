"""Every analysis with reference SQL equals DuckDB's answer on the small and the odd data sets."""

import pytest

from basketnet.plans import jobs, standard, standard_sql
from compare import assert_same, data_dir, duck

ANALYSES = {
    "build_baskets": standard.build_baskets,
    "transaction_stats": standard.transaction_stats,
    "basket_sizes": standard.basket_sizes,
    "item_frequencies": standard.item_frequencies,
    "normalize_items": standard.normalize_items,
    "pair_rules": standard.pair_rules,
    "pair_rules_antecedent": standard.pair_rules_antecedent,
    "rule_metrics": standard.rule_metrics,
    "attach_item_counts": standard.attach_item_counts,
    "filter_rules": standard.filter_rules,
    "itemsets_of_size": standard.itemsets_of_size,
    "item_dictionary": standard.item_dictionary,
    "network_edges": standard.network_edges,
    "network_nodes": standard.network_nodes,
    "undirected_edges": standard.undirected_edges,
    "cross_cohort_rules": standard.cross_cohort_rules,
    "threshold_sweep_job": jobs.threshold_sweep_job,
    "rule_stability": standard.rule_stability,
    "cohort_sweep_summary": standard.cohort_sweep_summary,
    "parameter_grid": standard.parameter_grid,
    "latest_per_key": standard.latest_per_key,
    "read_item_attributes": standard.read_item_attributes,
    "read_item_names": standard.read_item_names,
    "read_keywords": standard.read_keywords,
    "enrich_attributes": standard.enrich_attributes,
    "enrich_names": standard.enrich_names,
    "item_catalog": standard.item_catalog,
    "read_transactions_csv": standard.read_transactions_csv,
    "read_transactions_text": standard.read_transactions_text,
    "text_export_quality": jobs.text_export_quality,
    "text_export_network_job": jobs.text_export_network_job,
    "prescription_ingest_job": jobs.prescription_ingest_job,
    "materialize_baskets": jobs.materialize_baskets,
    "write_rules": jobs.write_rules_job,
    "write_edges": jobs.write_edges_job,
    "visual_encoding": jobs.visual_encoding,
    "parse_run_path": standard.parse_run_path,
    "read_edge_list": standard.read_edge_list,
    "cohort_signature_herbs": standard.cohort_signature_herbs,
    "yearly_rules": standard.yearly_rules,
    "antecedent_sweep_job": jobs.antecedent_sweep_job,
}

SQL = standard_sql.by_query()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    con = duck(path)
    n = assert_same(ANALYSES[name](spark, path), con, SQL[name])
    if name not in ("cross_cohort_rules",):
        assert n > 0 or folder == "sf0.001"


EVIDENCE = {
    "item_mechanisms": standard.item_mechanisms,
    "literature_evidence": standard.literature_evidence,
    "literature_evidence_job": jobs.literature_evidence_job,
    "enrich_evidence": standard.enrich_evidence,
    "herb_evidence_profile": standard.herb_evidence_profile,
}


@pytest.mark.parametrize("name", sorted(EVIDENCE))
def test_evidence_matches_reference_sql(spark, name):
    path = data_dir("sf0.001")
    assert assert_same(EVIDENCE[name](spark, path), duck(path), SQL[name]) > 0
