"""Ready-made analyses over the standard table layout.

Each function takes a Spark session and the folder that holds the tables
(``rx_lines``, ``herb_attributes``, ``herb_names``, ``keywords``,
``literature``, ``cohorts``, ``threshold_grid``, ``rx_text``,
``result_files``, one Parquet dataset each) and returns a DataFrame.  They fix
the thresholds a prescription-network study uses: 0.5 % support and 20 %
confidence over all prescriptions, 1 % and 40 % per diagnosis cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.operators import approx as A
from basketnet.operators import baskets as B
from basketnet.operators import enrich as E
from basketnet.operators import evidence as V
from basketnet.operators import present as P
from basketnet.functions import labels as L
from basketnet.operators import graph as G
from basketnet.operators import rules as R
from basketnet.operators.communities import connected_components as _components
from basketnet.operators.communities import community_rounds as _rounds
from basketnet.operators.communities import component_edges, label_communities
from basketnet.plans.network import ItemNetwork, item_network
from basketnet.functions import columns as C
from basketnet.functions.items import ATTRIBUTE_COLUMNS
from basketnet.sources import metadata as M
from basketnet.sources import results as RS
from basketnet.sources import transactions as TX
from basketnet.sources.tables import cohort_items, prescription_items, read_table
from basketnet.storage import stored, stored_once

COHORT = ["cohort"]
# Whole-table study settings: minimum support, confidence and lift.
WHOLE_SUPPORT, WHOLE_CONFIDENCE, MIN_LIFT = 0.005, 0.2, 1.0
# Per-cohort network settings: minimum support and confidence.
COHORT_SUPPORT, COHORT_CONFIDENCE = 0.01, 0.4


def whole_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per rx_id over the whole table, cohorts ignored.

    Stored, as every analysis reads its baskets two or three times (item counts,
    pruned pair counts, N).  Analyses of one session share the copy.
    """
    return stored_once(B.build_baskets(prescription_items(spark, data_dir)))


def cohort_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per (cohort, rx_id), undiagnosed prescriptions left out; stored like ``whole_baskets``."""
    return stored_once(B.build_baskets(cohort_items(spark, data_dir), by=COHORT))


def cohort_network(spark: SparkSession, data_dir: str, support_basis: str = "pair") -> ItemNetwork:
    """The per-cohort network at 1 % support, 40 % confidence and lift above 1."""
    return item_network(
        cohort_baskets(spark, data_dir), COHORT, COHORT_SUPPORT, COHORT_CONFIDENCE, MIN_LIFT, support_basis
    )


# ---- baskets and counts -------------------------------------------------------------------------


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prescription line with its herb name stripped of ASCII spaces."""
    lines = read_table(spark, data_dir, "rx_lines").select("rx_id", "clinic_code", "line_no", "drug_name")
    return B.normalize_items(lines).select("rx_id", "clinic_code", "line_no", "item")


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sorted herbs per (cohort, rx_id); the undiagnosed form their own group."""
    return B.build_baskets(prescription_items(spark, data_dir), by=COHORT)


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines and prescriptions per cohort, undiagnosed included."""
    return B.transaction_stats(prescription_items(spark, data_dir), by=COHORT)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and distinct herb count per rx_id."""
    return B.basket_sizes(prescription_items(spark, data_dir))


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and herb: prescriptions holding it and their percentage."""
    freqs = B.item_frequencies(cohort_baskets(spark, data_dir), COHORT)
    return freqs.select("cohort", "item", F.col("count").cast("long"), "percent")


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, the frequent herbs (1 % support) numbered by code point."""
    freqs = B.item_frequencies(cohort_baskets(spark, data_dir), COHORT)
    return B.item_dictionary(B.frequent_items(freqs, COHORT_SUPPORT, COHORT), COHORT)


def basket_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescription as a bit set over the herbs with 0.5 % support."""
    baskets = whole_baskets(spark, data_dir)
    freqs = B.item_frequencies(baskets)
    dictionary = B.item_dictionary(B.frequent_items(freqs, WHOLE_SUPPORT))
    return B.basket_bitmaps(baskets, dictionary).select("rx_id", "item_ids", "n_bits")


def _herbs(baskets: DataFrame) -> list[str]:
    """Every herb of the baskets, in order.  The matrix needs them as column names."""
    return [r["item"] for r in baskets.select(F.explode("items").alias("item")).distinct().orderBy("item").collect()]


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription-by-herb 0/1 matrix with one column per herb."""
    baskets = whole_baskets(spark, data_dir)
    return B.basket_matrix(baskets, _herbs(baskets))


def sparse_basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription-by-herb matrix for any number of herbs: each row lists the numbers of its herbs."""
    baskets = whole_baskets(spark, data_dir)
    return B.sparse_basket_matrix(baskets, B.item_dictionary(baskets.select(F.explode("items").alias("item"))))


# ---- rules --------------------------------------------------------------------------------------


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-support one-to-one rules over all prescriptions."""
    return R.pair_rules(whole_baskets(spark, data_dir), (), WHOLE_SUPPORT, WHOLE_CONFIDENCE, MIN_LIFT)


def pair_rules_antecedent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules where only the left herb must meet the support minimum."""
    return R.pair_rules(
        whole_baskets(spark, data_dir), (), WHOLE_SUPPORT, WHOLE_CONFIDENCE, MIN_LIFT, support_basis="antecedent"
    )


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every co-prescribed ordered pair with its four metrics, no thresholds."""
    return R.all_pair_rules(whole_baskets(spark, data_dir))


def attach_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every co-prescribed ordered pair with pair count, side counts and N."""
    baskets = whole_baskets(spark, data_dir)
    counted = R.attach_item_counts(R.pair_counts(baskets), B.item_frequencies(baskets))
    return counted.select("lhs", "rhs", "pair_count", "lhs_count", "rhs_count", "n_transactions")


def filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-support candidates at 0.5 % kept at confidence > 0.5 and lift > 2."""
    candidates = R.candidate_rules(whole_baskets(spark, data_dir), (), WHOLE_SUPPORT)
    return R.filter_rules(candidates, 0.5, 2.0)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herb combinations of every size in at least 0.5 % of prescriptions."""
    return R.frequent_itemsets(whole_baskets(spark, data_dir), WHOLE_SUPPORT)


def itemsets_of_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent herb pairs at 0.5 % support, counted directly from the baskets."""
    return R.frequent_pairs(whole_baskets(spark, data_dir), WHOLE_SUPPORT)


def itemset_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One herb -> the rest of each frequent combination, confidence > 0.2 and lift > 1."""
    baskets = whole_baskets(spark, data_dir)
    itemsets = R.frequent_itemsets(baskets, WHOLE_SUPPORT)
    rules = R.itemset_rules(itemsets, totals=B.basket_totals(baskets))
    return R.filter_rules(rules, WHOLE_CONFIDENCE, MIN_LIFT)


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The percent threshold grid as fractions."""
    return R.parameter_grid(read_table(spark, data_dir, "threshold_grid"))


# ---- the per-cohort network ----------------------------------------------------------------------


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed rule edges per cohort with ids, labels, pair count, support percent and lift."""
    return cohort_network(spark, data_dir).edges


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule endpoints per cohort with id, basket count and support percent."""
    return cohort_network(spark, data_dir).nodes


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted undirected edges per cohort, u < v."""
    return cohort_network(spark, data_dir).undirected


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and node: the smallest id of its connected part and the part's edge count."""
    und = cohort_network(spark, data_dir).undirected
    components = _components(und, COHORT)
    sizes = component_edges(und, components, COHORT).select("cohort", "component", "n_edges").distinct()
    return components.join(sizes, on=["cohort", "component"]).select("cohort", "id", "component", "n_edges")


def detect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy-modularity communities per cohort, named G0, G1, ... by smallest member id."""
    return cohort_network(spark, data_dir).membership.select("cohort", "id", "community")


def community_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities per cohort by rounds of mutual best-neighbour merges (any graph size)."""
    und = cohort_network(spark, data_dir).undirected
    return label_communities(_rounds(und, COHORT), COHORT).select("cohort", "id", "community_id", "community")


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the detected communities per cohort with edges."""
    return cohort_network(spark, data_dir).modularity


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules, nodes, edges, communities and modularity per cohort, zeros for empty cohorts."""
    return cohort_network(spark, data_dir).summary()


# ---- metadata and enrichment -------------------------------------------------------------------


def item_attributes(spark: SparkSession, data_dir: str, with_row_no: bool = False) -> DataFrame:
    """Clean attribute flags, one row per item, the last file line winning."""
    return M.clean_item_attributes(read_table(spark, data_dir, "herb_attributes"), with_row_no)


def item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names and aliases, one row per item, the last file line winning."""
    return M.clean_item_names(read_table(spark, data_dir, "herb_names"))


def keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-case mechanism keywords."""
    return M.clean_keywords(read_table(spark, data_dir, "keywords"))


def read_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute table as one clean row per herb with its 22 flags."""
    return item_attributes(spark, data_dir)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows resolved so that the last line of each herb wins, with its row number."""
    return item_attributes(spark, data_dir, with_row_no=True)


def read_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name table as one clean row per herb: type, Latin, pinyin, Kampo."""
    return item_names(spark, data_dir).select("item", "type", "latin", "pinyin", "kampo")


def read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword table as distinct lower-case search terms."""
    return keywords(spark, data_dir)


def prescribed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable herbs over all prescription lines."""
    return prescription_items(spark, data_dir).select("item").distinct()


def enrich_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prescribed herb with its 22 flags, -1 for herbs the attribute table lacks."""
    return E.enrich_attributes(prescribed_items(spark, data_dir), item_attributes(spark, data_dir))


def enrich_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prescribed herb with Latin, pinyin, Kampo and the two search terms, '' when unknown."""
    return E.enrich_names(prescribed_items(spark, data_dir), item_names(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named herb with its aliases and attribute flags (null when unlisted)."""
    return E.item_catalog(item_names(spark, data_dir), item_attributes(spark, data_dir))


# ---- literature evidence ----------------------------------------------------------------------------


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts as (doc_id, text)."""
    return V.document_text(read_table(spark, data_dir, "literature").select("doc_id", "title", "abstract"))


def cohort_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cohort, term): the disease words of each cohort."""
    return read_table(spark, data_dir, "cohorts").select("cohort", F.explode("context_terms").alias("term"))


def evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, keyword, n_docs) without disease context."""
    aliases = V.item_aliases(item_names(spark, data_dir))
    return V.literature_evidence(aliases, keywords(spark, data_dir), documents(spark, data_dir))


def literature_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cohort, item, keyword, n_docs): abstracts with an alias, the keyword and a disease term."""
    aliases = V.item_aliases(item_names(spark, data_dir))
    return V.literature_evidence(
        aliases, keywords(spark, data_dir), documents(spark, data_dir), cohort_context(spark, data_dir)
    )


def item_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per herb, its literature-linked mechanism keywords, sorted and comma-joined."""
    return V.item_mechanisms(evidence(spark, data_dir))


def enrich_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, its frequent herbs (1 %) with count and mechanisms ('' without evidence)."""
    freqs = B.item_frequencies(cohort_baskets(spark, data_dir), COHORT)
    nodes = B.frequent_items(freqs, COHORT_SUPPORT, COHORT).select("cohort", "item", F.col("count").cast("long"))
    mech = V.item_mechanisms(literature_evidence(spark, data_dir), by=COHORT)
    return V.enrich_evidence(nodes, mech, by=COHORT)


def herb_evidence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prescribed herb: basket count and percent, rules it takes part in, mechanisms."""
    baskets = whole_baskets(spark, data_dir)
    freqs = stored(B.item_frequencies(baskets))
    rules = R.pair_rules(baskets, (), WHOLE_SUPPORT, WHOLE_CONFIDENCE, MIN_LIFT, freqs=freqs)
    ends = rules.select(F.inline(F.array(F.struct(F.col("lhs").alias("item")), F.struct(F.col("rhs").alias("item")))))
    n_rules = ends.groupBy("item").agg(F.count(F.lit(1)).alias("n_rules"))
    mech = V.item_mechanisms(evidence(spark, data_dir))
    out = freqs.select("item", F.col("count").cast("long"), "percent").join(n_rules, on="item", how="left")
    out = V.enrich_evidence(out, mech)
    return out.select("item", "count", "percent", F.coalesce("n_rules", F.lit(0)).cast("long").alias("n_rules"), "mechanisms")


# ---- threshold sweeps -----------------------------------------------------------------------------


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parameter_grid(read_table(spark, data_dir, "threshold_grid"))


def sweep_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-support rules for every cohort and grid point: pairs counted once, points as filters."""
    return R.sweep_rules(cohort_baskets(spark, data_dir), grid(spark, data_dir), COHORT, MIN_LIFT)


def cohort_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules, nodes and undirected edges for every cohort and grid point, zeros included."""
    baskets = cohort_baskets(spark, data_dir)
    points = grid(spark, data_dir)
    rules = stored(R.sweep_rules(baskets, points, COHORT, MIN_LIFT))
    keys = ["cohort", "grid_id"]
    n_rules = rules.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rules"))
    n_nodes = G.rule_endpoints(rules, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_nodes"))
    n_edges = (
        rules.select(*keys, F.least("lhs", "rhs").alias("a"), F.greatest("lhs", "rhs").alias("b"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    cohorts = baskets.select("cohort").distinct()
    runs = cohorts.crossJoin(F.broadcast(points.select("grid_id")))
    out = runs.join(n_rules, keys, "left").join(n_nodes, keys, "left").join(n_edges, keys, "left")
    return out.fillna(0, subset=["n_rules", "n_nodes", "n_edges"]).select(
        "cohort", "grid_id", *[F.col(c).cast("long") for c in ("n_rules", "n_nodes", "n_edges")]
    )


def rule_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort rule: at how many grid points it survives, with its confidence and lift."""
    rules = sweep_rules(spark, data_dir)
    return rules.groupBy("cohort", "lhs", "rhs").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.first("confidence").alias("confidence"),
        F.first("lift").alias("lift"),
    )


def cross_cohort_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules kept (1 %, 40 %) in at least two cohorts, with the spread of their strength."""
    rules = R.pair_rules(cohort_baskets(spark, data_dir), COHORT, COHORT_SUPPORT, COHORT_CONFIDENCE, MIN_LIFT)
    out = rules.groupBy("lhs", "rhs").agg(
        F.count(F.lit(1)).cast("int").alias("n_cohorts"),
        F.array_sort(F.collect_list("cohort")).alias("cohorts"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
        F.min("lift").alias("min_lift"),
        F.max("lift").alias("max_lift"),
    )
    return out.filter(F.col("n_cohorts") >= 2)


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tag and title for every cohort and grid row."""
    cohorts = read_table(spark, data_dir, "cohorts").select("cohort")
    points = read_table(spark, data_dir, "threshold_grid")
    runs = cohorts.crossJoin(F.broadcast(points))
    return runs.select(
        "cohort",
        F.col("grid_id").cast("int"),
        L.run_tag(F.col("support_pct"), F.col("confidence_pct")).alias("tag"),
        L.run_title(F.col("cohort"), F.col("support_pct"), F.col("confidence_pct")).alias("title"),
    )


# ---- display -----------------------------------------------------------------------------------------


def edge_display(net: ItemNetwork) -> DataFrame:
    """Edge width 1-12 per cohort, scaled by lift, with the colour of the source's community."""
    group = net.membership.select("cohort", F.col("id").alias("source"), "community")
    return P.edge_encoding(net.edges, COHORT).join(group, ["cohort", "source"], "left").select(
        "cohort", "source", "target", "lift", "width", P.community_colour("community").alias("colour")
    )


def edge_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width and colour of every edge of the cohort networks."""
    return edge_display(cohort_network(spark, data_dir))


def community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and community: how many members have each qi, flavour and meridian."""
    nodes = cohort_network(spark, data_dir).nodes_with_communities().select("cohort", "community", "label")
    flags = item_attributes(spark, data_dir)
    names = [c for c in flags.columns if c in ATTRIBUTE_COLUMNS]
    properties = F.array(*[F.struct(F.lit(c).alias("property"), (F.col(c) > 0).alias("has")) for c in names])
    flags = flags.select(F.col("item").alias("label"), F.inline(properties)).where("has")
    sizes = nodes.groupBy("cohort", "community").agg(F.count(F.lit(1)).alias("n_members"))
    having = nodes.join(flags, "label").groupBy("cohort", "community", "property").agg(F.count(F.lit(1)).alias("n_with"))
    return having.join(sizes, ["cohort", "community"]).select("cohort", "community", "property", "n_members", "n_with")


def local_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules, nodes, edges, communities and modularity per cohort for the antecedent-support network."""
    return cohort_network(spark, data_dir, support_basis="antecedent").summary()


def enriched_nodes(net: ItemNetwork, spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-column node table: base fields, community, 22 flags, names and search terms, plus mechanisms."""
    return enriched(net.nodes_with_communities(), spark, data_dir, net.by == COHORT)


def enriched(nodes: DataFrame, spark: SparkSession, data_dir: str, by_cohort: bool = True) -> DataFrame:
    """Nodes with herb attributes, names and search terms, and the mechanisms that the literature gives them.

    With ``by_cohort`` only abstracts on the node's cohort count.
    """
    nodes = E.enrich_attributes(nodes, item_attributes(spark, data_dir), item="label")
    nodes = E.enrich_names(nodes, item_names(spark, data_dir), item="label")
    if by_cohort:
        mechanisms = V.item_mechanisms(literature_evidence(spark, data_dir), by=COHORT)
    else:
        mechanisms = V.item_mechanisms(evidence(spark, data_dir))
    return V.enrich_evidence(nodes, mechanisms, by=COHORT if by_cohort else None, item="label")


def node_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popup text for every node of the cohort networks."""
    nodes = enriched_nodes(cohort_network(spark, data_dir), spark, data_dir)
    return nodes.select("cohort", "id", "label", L.node_description(F.col("mechanisms")).alias("description"))


def display_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact display rows per cohort: node elements and undirected edge elements in one table."""
    net = cohort_network(spark, data_dir)
    nodes = P.display_nodes(enriched_nodes(net, spark, data_dir), COHORT)
    edges = P.display_edges(net.edges, COHORT)
    node_rows = nodes.select(
        "cohort", F.lit("node").alias("kind"), "id", "label", "group", "percent", "popup",
        *[F.lit(None).cast(t).alias(c) for c, t in (("source", "string"), ("target", "string"), ("lift", "double"), ("name", "string"), ("directed", "boolean"))],
    )
    edge_rows = edges.select(
        "cohort", F.lit("edge").alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("id", "string"), ("label", "string"), ("group", "string"), ("percent", "double"), ("popup", "string"))],
        "source", "target", "lift", "name", "directed",
    )
    return node_rows.unionByName(edge_rows)


# ---- raw exports and saved results -------------------------------------------------------------------


def read_transactions_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as (file_name, line_no, txn_id = field 0, item = field 4)."""
    return TX.read_transactions_text(read_table(spark, data_dir, "rx_text"), item_index=4)


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription lines as (txn_id, item), unusable items dropped."""
    return TX.read_transactions_csv(read_table(spark, data_dir, "rx_lines"), "rx_id", "drug_name")


def parse_run_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name, collection, extension and thresholds of every saved result file."""
    return RS.parse_run_path(read_table(spark, data_dir, "result_files"))


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, source, target) from every saved edge file."""
    return RS.read_edge_list(read_table(spark, data_dir, "result_files"))


def read_network_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and edge rows of every parsable saved network document."""
    return RS.network_elements(read_table(spark, data_dir, "result_files"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket matrix with an aggregate's suffix on its columns, renamed back to plain herb names."""
    baskets = whole_baskets(spark, data_dir)
    return C.rename_columns(B.basket_matrix(baskets, _herbs(baskets), suffix="+Count"), r"(.+?)\+.+", r"$1")


def union_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges of all saved edge files in one table, numbered by file in path order."""
    return RS.union_edge_files(read_table(spark, data_dir, "result_files"))


# ---- cohorts compared --------------------------------------------------------------------------------


def cohort_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, herb combinations of every size in at least 1 % of its prescriptions."""
    return R.frequent_itemsets_by_run(cohort_baskets(spark, data_dir), COHORT, COHORT_SUPPORT)


def cohort_itemset_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, one herb -> the rest of each frequent combination, confidence > 0.4 and lift > 1."""
    baskets = cohort_baskets(spark, data_dir)
    itemsets = R.frequent_itemsets_by_run(baskets, COHORT, COHORT_SUPPORT)
    rules = R.itemset_rules(itemsets, by=COHORT, totals=B.basket_totals(baskets, COHORT))
    return R.filter_rules(rules, COHORT_CONFIDENCE, MIN_LIFT)


def cohort_itemsets_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herb combinations of three or more that are frequent in a cohort: how many of all prescriptions hold each."""
    sets = cohort_itemsets(spark, data_dir).where(F.size("items") >= 3)
    return B.itemset_support(sets, B.item_bitmaps(whole_baskets(spark, data_dir)))


def cohort_signature_herbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and herb: how often the cohort prescribes it, and how often all others together do."""
    freqs = B.item_frequencies(cohort_baskets(spark, data_dir), COHORT)
    everywhere = freqs.groupBy("item").agg(F.sum("count").alias("all_count"))
    total = freqs.select("cohort", "n_transactions").distinct().agg(F.sum("n_transactions").alias("all_baskets"))
    rows = freqs.join(everywhere, "item").withColumn("all_baskets", total.scalar())
    other_count = (F.col("all_count") - F.col("count")).cast("long")
    others = F.nullif(F.col("all_baskets") - F.col("n_transactions"), F.lit(0))
    percent = F.col("count").cast("double") * 100 / F.col("n_transactions")
    other_percent = other_count.cast("double") * 100 / others
    return rows.select(
        "cohort",
        "item",
        F.col("count").cast("long"),
        percent.alias("percent"),
        other_count.alias("other_count"),
        other_percent.alias("other_percent"),
        (percent / F.nullif(other_percent, F.lit(0.0))).alias("ratio"),
    )


def yearly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's rules per calendar year (1 %, 40 %, lift above 1), and whether the year before lacked them."""
    run = ["cohort", "year"]
    lines = prescription_items(spark, data_dir, extra=("issued_at",)).where("cohort is not null")
    # Years are those of UTC, whatever the session's time zone.
    in_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("issued_at").cast("timestamp_ntz"))
    baskets = stored(B.build_baskets(lines.withColumn("year", F.year(in_utc)), by=run))
    rules = R.pair_rules(baskets, run, COHORT_SUPPORT, COHORT_CONFIDENCE, MIN_LIFT)
    rules = stored(rules.select(*run, "lhs", "rhs", "pair_count", "support", "confidence", "lift"))
    next_year = (F.col("year") + 1).alias("year")
    runs = baskets.select("cohort", next_year).distinct().withColumn("follows", F.lit(True))
    before = rules.select("cohort", next_year, "lhs", "rhs").withColumn("known", F.lit(True))
    return (
        rules.join(runs, run, "left")
        .join(before, [*run, "lhs", "rhs"], "left")
        .withColumn("is_new", F.when(F.col("follows"), F.col("known").isNull()))
        .drop("follows", "known")
    )


# ---- approximate answers -------------------------------------------------------------------------------


def approx_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, herbs in about 1 % or more of prescriptions, counts within 0.1 % of N."""
    return A.approx_item_frequencies(cohort_baskets(spark, data_dir), COHORT, min_share=0.01)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per herb, the approximate number of distinct patients (0.8 % relative standard error)."""
    lines = prescription_items(spark, data_dir, extra=("patient_id",))
    return A.approx_distinct(lines, "item", "patient_id").withColumnRenamed("n", "n_patients")


def approx_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-support rules (0.5 %, 20 %, lift 1) over all prescriptions, from heavy-hitter sketches."""
    return A.approx_pair_rules(whole_baskets(spark, data_dir), (), WHOLE_SUPPORT, WHOLE_CONFIDENCE, MIN_LIFT)
