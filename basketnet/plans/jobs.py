"""Batch jobs that read the standard tables and write published outputs.

Each job takes the Spark session, the folder of input tables and an output
folder, writes its files there and returns its main result as a DataFrame.
Output folders default to a stable place under the session's output folder
(see ``basketnet.session``), so a rerun finds what an earlier run stored.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.functions import labels as L
from basketnet.operators import baskets as B
from basketnet.operators import evidence as V
from basketnet.operators import graph as G
from basketnet.operators import present as P
from basketnet.operators import rules as R
from basketnet.operators.communities import detect_communities
from basketnet.plans import standard as S
from basketnet.plans import upsert as U
from basketnet.plans.network import item_network
from basketnet.session import checkpoint_dir, output_dir, stable_output
from basketnet.sinks import files as W
from basketnet.sinks.attempts import finished, read_finished, write_attempt
from basketnet.sinks.materialize import materialize
from basketnet.sources import results as RS
from basketnet.sources import transactions as TX
from basketnet.sources.tables import read_table
from basketnet.storage import stored


def run_output(spark: SparkSession, job: str, out: str | None) -> str:
    """A new folder for one run of ``job``: ``run-<id>`` under ``out`` (or under the session's output folder).

    Every run writes into its own new folder, so no earlier output is replaced.
    """
    return os.path.join(out or output_dir(spark, job), f"run-{uuid.uuid4().hex[:12]}")


def _runs(baskets: DataFrame, support: float, confidence: float) -> DataFrame:
    """Name and collection of every cohort's document, for cohorts without rules too."""
    return baskets.select("cohort").distinct().select(
        "cohort",
        L.run_tag(F.lit(support * 100), F.lit(confidence * 100)).alias("name"),
        F.col("cohort").alias("collection"),
    )


def _with_popup(nodes: DataFrame) -> DataFrame:
    """Nodes with their popup text, as network documents carry it for viewers."""
    return nodes.withColumn("description", L.node_description(F.col("mechanisms")))


def _publish(net_rules: DataFrame, edges: DataFrame, nodes: DataFrame, docs: DataFrame, out: str, by: list[str]) -> None:
    W.write_rules(net_rules, os.path.join(out, "rules"), by)
    W.write_edges(edges, os.path.join(out, "edges"), by)
    W.write_nodes(nodes, os.path.join(out, "nodes"), by)
    W.write_network_json(docs, os.path.join(out, "json"), by)


# ---- per-cohort network ------------------------------------------------------------------------


def cohort_network_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per cohort: antecedent-supported rules (1 %, 40 %), network, communities and enriched nodes.

    Writes rules, edges, the 32-column node table, one network JSON document
    per cohort and a summary (rules, nodes, edges, communities, modularity).
    Returns (cohort, id, label, count, support_percent, community).
    """
    out = run_output(spark, "cohort_network", out)
    net = item_network(
        S.cohort_baskets(spark, data_dir), S.COHORT, S.COHORT_SUPPORT, S.COHORT_CONFIDENCE, S.MIN_LIFT,
        support_basis="antecedent",
    )
    nodes = S.enriched_nodes(net, spark, data_dir).checkpoint()
    runs = _runs(net.baskets, S.COHORT_SUPPORT, S.COHORT_CONFIDENCE)
    docs = W.network_documents(_with_popup(nodes), net.edges, runs, S.COHORT)
    _publish(net.rules, net.edges, nodes, docs, out, S.COHORT)
    net.summary().coalesce(1).write.parquet(os.path.join(out, "summary"))
    return nodes.select("cohort", "id", "label", "count", "support_percent", "community")


def network_export_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish every cohort's joint-support network (1 %, 40 %) as rule, edge, node and JSON files.

    Returns a manifest: (cohort, n_rules, n_edges, n_nodes, folder), with zeros for cohorts without rules.
    """
    out = run_output(spark, "network_export", out)
    net = S.cohort_network(spark, data_dir)
    nodes = S.enriched_nodes(net, spark, data_dir).checkpoint()
    runs = _runs(net.baskets, S.COHORT_SUPPORT, S.COHORT_CONFIDENCE)
    docs = W.network_documents(_with_popup(nodes), net.edges, runs, S.COHORT)
    _publish(net.rules, net.edges, nodes, docs, out, S.COHORT)
    manifest = runs.select("cohort")
    for name, rows in (("n_rules", net.rules), ("n_edges", net.edges), ("n_nodes", nodes)):
        manifest = manifest.join(rows.groupBy("cohort").agg(F.count(F.lit(1)).alias(name)), "cohort", "left")
    return manifest.fillna(0).withColumn("folder", F.lit(out))


def visual_encoding(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Display sizes of each cohort network's nodes; edge widths and community colours go to the output folder."""
    out = run_output(spark, "visual_encoding", out)
    net = S.cohort_network(spark, data_dir)
    S.edge_display(net).write.parquet(os.path.join(out, "edges"))
    colours = net.membership.select("cohort", "id", P.community_colour("community").alias("colour"))
    colours.write.parquet(os.path.join(out, "node_colours"))
    return P.node_encoding(net.nodes, S.COHORT).select("cohort", "label", "size", "font_size")


# ---- raw text exports --------------------------------------------------------------------------


def text_export_quality(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per export file: line classes, transactions and repeated lines; bad lines quarantined."""
    out = run_output(spark, "text_export_quality", out)
    lines = read_table(spark, data_dir, "rx_text")
    TX.quarantined_lines(lines).write.partitionBy("line_class").parquet(os.path.join(out, "quarantine"))
    return TX.export_quality(lines)


def text_export_network_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per export file: joint-support rules (0.5 %, 20 %) and the network files of the run.

    Writes rules, edges, nodes, a JSON document for every file and a per-file
    report of the number of all lines, N and modularity.  Returns the rules with their file_name.
    """
    out = run_output(spark, "text_export_network", out)
    by = ["file_name"]
    exports = read_table(spark, data_dir, "rx_text")
    baskets = stored(B.build_baskets(TX.usable_transactions(exports), by=by, txn="txn_id"))
    net = item_network(baskets, by, S.WHOLE_SUPPORT, S.WHOLE_CONFIDENCE, S.MIN_LIFT)
    nodes = net.nodes_with_communities().checkpoint()
    report = (
        exports.groupBy(*by).agg(F.count(F.lit(1)).alias("n_lines"))
        .join(B.basket_totals(net.baskets, by), by, "left")
        .join(net.modularity, by, "left")
    )
    report.coalesce(1).write.parquet(os.path.join(out, "report"))
    runs = spark.read.parquet(os.path.join(out, "report")).select(
        "file_name",
        L.run_tag(F.lit(S.WHOLE_SUPPORT * 100), F.lit(S.WHOLE_CONFIDENCE * 100)).alias("name"),
        F.col("file_name").alias("collection"),
    )
    docs = W.network_documents(nodes, net.edges, runs, by)
    W.write_rules(net.rules, os.path.join(out, "rules"), by)
    W.write_edges(net.edges, os.path.join(out, "edges"), by)
    W.write_network_json(docs, os.path.join(out, "json"), by)
    nodes.write.partitionBy(*by).option("sep", "\t").option("header", True).csv(os.path.join(out, "nodes"))
    return net.rules.select("file_name", *R.RULE_COLUMNS)


# ---- threshold sweeps ---------------------------------------------------------------------------


SWEEP = ["cohort", "grid_id"]


def _sweep_points(freqs: DataFrame, points: DataFrame) -> DataFrame:
    """Name and collection of every cohort's document at every grid point.  Both sides are a few rows."""
    return freqs.select("cohort").distinct().crossJoin(F.broadcast(points)).select(
        *SWEEP,
        L.run_tag(F.col("min_support") * 100, F.col("min_confidence") * 100).alias("name"),
        F.col("cohort").alias("collection"),
    )


def _sweep_network(rules: DataFrame, freqs: DataFrame, points: DataFrame, support_basis: str = "pair"):
    """Nodes with communities and edges for every (cohort, grid point) of a sweep."""
    counted = freqs.crossJoin(F.broadcast(points))
    frequent = counted.filter(F.col("count") >= R.metrics.min_count(F.col("min_support"), "n_transactions"))
    labels = frequent.select(*SWEEP, "item")
    if support_basis == "antecedent":
        labels = labels.union(rules.select(*SWEEP, "lhs")).union(rules.select(*SWEEP, "rhs")).distinct()
    dictionary = B.item_dictionary(labels, SWEEP)
    edges = G.network_edges(rules, dictionary, SWEEP)
    nodes = G.network_nodes(rules, dictionary, counted.drop("min_support", "min_confidence"), SWEEP)
    membership = detect_communities(G.undirected_edges(edges, SWEEP), SWEEP)
    return G.attach_communities(nodes, membership, SWEEP), edges


def threshold_sweep_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rules for every cohort and grid point in one job, written per (cohort, grid_id) with a document for each."""
    out = run_output(spark, "threshold_sweep", out)
    checkpoint_dir(spark)
    baskets = S.cohort_baskets(spark, data_dir)
    freqs = stored(B.item_frequencies(baskets, S.COHORT))
    points = S.grid(spark, data_dir)
    rules = R.sweep_rules(baskets, points, S.COHORT, S.MIN_LIFT, freqs=freqs).checkpoint()
    W.write_rules(rules, os.path.join(out, "rules"), SWEEP)
    nodes, edges = _sweep_network(rules, freqs, points)
    W.write_network_json(
        W.network_documents(nodes, edges, _sweep_points(freqs, points), SWEEP), os.path.join(out, "json"), SWEEP
    )
    return rules


def antecedent_sweep_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Antecedent-supported rules for every cohort and grid point, with each run's enriched network.

    Writes one network document per cohort and grid point, runs without rules
    included.  Nodes carry their community, herb attributes, names and
    literature mechanisms.
    """
    out = run_output(spark, "antecedent_sweep", out)
    checkpoint_dir(spark)
    baskets = S.cohort_baskets(spark, data_dir)
    freqs = stored(B.item_frequencies(baskets, S.COHORT))
    points = S.grid(spark, data_dir)
    rules = R.sweep_rules(baskets, points, S.COHORT, S.MIN_LIFT, freqs, "antecedent").checkpoint()
    nodes, edges = _sweep_network(rules, freqs, points, "antecedent")
    nodes = S.enriched(nodes, spark, data_dir)
    W.write_network_json(
        W.network_documents(_with_popup(nodes), edges, _sweep_points(freqs, points), SWEEP),
        os.path.join(out, "json"),
        SWEEP,
    )
    return rules


def sweep_restart_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """A threshold sweep that resumes where a stopped attempt left off.

    Pairs are counted once.  Then each grid point is written and marked on its
    own, so a stop loses one point at most, and finished ones are skipped.
    """
    out = out or stable_output(spark, "sweep_restart", data_dir)
    checkpoint_dir(spark)
    baskets = S.cohort_baskets(spark, data_dir)
    points = S.grid(spark, data_dir)
    runs = baskets.select("cohort").distinct().crossJoin(F.broadcast(points.select("grid_id")))
    done = finished(spark, out, SWEEP)
    missing = runs if done is None else runs.join(done, SWEEP, "left_anti")
    missing = missing.checkpoint()
    left = [row["grid_id"] for row in missing.select("grid_id").distinct().orderBy("grid_id").collect()]
    if left:
        scored = R.loosest_rules(baskets, points.where(F.col("grid_id").isin(left)), S.COHORT).checkpoint()
        for grid_id in left:
            own = missing.where(F.col("grid_id") == grid_id)
            rules = R.rules_at_points(scored, points.where(F.col("grid_id") == grid_id), S.COHORT, S.MIN_LIFT)
            write_attempt(rules.join(F.broadcast(own), SWEEP, "left_semi"), out, own)
    return read_finished(spark, out, SWEEP).select(*SWEEP, *R.RULE_COLUMNS)


# ---- cached tables -------------------------------------------------------------------------------


def materialize_baskets(spark: SparkSession, data_dir: str, refresh: bool = False, out: str | None = None) -> DataFrame:
    """The whole-table basket table (rx_id, items), written once and re-read until ``refresh``."""
    out = out or stable_output(spark, "baskets", data_dir)
    return materialize(spark, out, lambda: S.whole_baskets(spark, data_dir), refresh)


def literature_evidence_job(spark: SparkSession, data_dir: str, refresh: bool = False, out: str | None = None) -> DataFrame:
    """The (item, keyword, n_docs) evidence table, computed once and re-read until ``refresh``."""
    out = out or stable_output(spark, "evidence", data_dir)
    return materialize(spark, out, lambda: S.evidence(spark, data_dir), refresh)


# ---- ingestion -------------------------------------------------------------------------------------

INGEST_COLUMNS = {
    "rx_id": "string", "line_no": "int", "cohort": "string", "clinic_code": "string", "patient_id": "bigint",
    "issued_at": "timestamp", "drug_name": "string", "dose_g": "double", "batch_id": "int", "loaded_at": "timestamp",
}


class SchemaMismatch(ValueError):
    """Raised when loaded lines lack a column or carry it with another type."""


def check_schema(df: DataFrame, expected: dict[str, str]) -> None:
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = [f"{c}: {actual.get(c, 'missing')} (want {t})" for c, t in expected.items() if actual.get(c) != t]
    if problems:
        raise SchemaMismatch("; ".join(problems))


def prescription_ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate loaded lines and write them once, clean and quarantined rows apart and in folders by cohort.

    A row is bad when its drug name is null or only ASCII spaces; ``reason``
    says which.  Exact repeats are kept once.  Returns the clean lines (rx_id,
    line_no, cohort, clinic_code, patient_id, issued_at, item, dose_g,
    batch_id, loaded_at).
    """
    out = run_output(spark, "ingest", out)
    raw = read_table(spark, data_dir, "rx_lines")
    check_schema(raw, INGEST_COLUMNS)
    item = F.replace(F.col("drug_name"), F.lit(" "), F.lit(""))
    reason = F.when(F.col("drug_name").isNull(), "null drug_name").when(item == "", "empty drug_name")
    tagged = raw.select(*INGEST_COLUMNS).distinct().withColumn("item", item).withColumn("reason", reason)
    # The folders repeat the cohort, as values read back from folder names may change their type.
    tagged.withColumn("state", F.when(reason.isNull(), "clean").otherwise("quarantine")).withColumn(
        "cohort_folder", F.col("cohort")
    ).write.partitionBy("state", "cohort_folder").parquet(out)
    return spark.read.schema(tagged.schema).parquet(os.path.join(out, "state=clean")).select(
        "rx_id", "line_no", "cohort", "clinic_code", "patient_id", "issued_at", "item", "dose_g", "batch_id", "loaded_at"
    )


# ---- saved results -----------------------------------------------------------------------------------


def result_collection_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flatten the nodes of every network JSON result; bad documents and edges go to side outputs."""
    out = run_output(spark, "result_collection", out)
    listing = _parsed_results(spark, data_dir, out)
    RS.unparsable_documents(listing).write.parquet(os.path.join(out, "quarantine"))
    RS.collected_edges(listing).write.parquet(os.path.join(out, "edges"))
    return RS.collected_nodes(listing)


def _parsed_results(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """All documents of the results listing, parsed once and stored beside the job's output."""
    path = os.path.join(out, "parsed")
    RS.parsed_documents(read_table(spark, data_dir, "result_files")).write.parquet(path)
    return spark.read.parquet(path)


def result_publish_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The nodes of every saved network with the mechanisms that the literature gives their herbs.

    Writes one display document per result with its nodes and edges, and the
    paths of documents that are not valid JSON.
    """
    out = run_output(spark, "result_publish", out)
    documents = _parsed_results(spark, data_dir, out)
    RS.unparsable_documents(documents).write.parquet(os.path.join(out, "quarantine"))
    nodes = V.enrich_evidence(RS.display_nodes(documents), V.item_mechanisms(S.evidence(spark, data_dir)), item="label")
    nodes.write.parquet(os.path.join(out, "nodes"))
    nodes = spark.read.parquet(os.path.join(out, "nodes"))

    def listed(rows: DataFrame, name: str) -> DataFrame:
        fields = F.struct(*[c for c in rows.columns if c != "path"])
        return rows.groupBy("path").agg(F.sort_array(F.collect_list(fields)).alias(name))

    shown = documents.where("valid").select("path")
    shown = shown.join(listed(nodes, "nodes"), "path", "left").join(listed(RS.collected_edges(documents), "edges"), "path", "left")
    display = F.to_json(F.struct("path", "nodes", "edges"), {"ignoreNullFields": "false"})
    shown.select(display.alias("value")).write.text(os.path.join(out, "display"))
    return nodes


# ---- incremental baskets -------------------------------------------------------------------------


def basket_upsert_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply all daily load batches that the stored basket table lacks, and return the table.

    Each batch is an increment of its own, so late lines join the
    prescriptions that earlier batches created, and a replay writes nothing.
    Buckets with many increments are compacted.
    """
    out = out or stable_output(spark, "basket_upsert", data_dir)
    lines = S.prescription_items(spark, data_dir, extra=("clinic_code", "line_no", "batch_id"))
    U.apply_batches(spark, out, lines)
    U.compact(spark, out)
    return U.basket_table(spark, out)


# ---- single-run writers -----------------------------------------------------------------------------


def _whole_network(spark: SparkSession, data_dir: str):
    return item_network(S.whole_baskets(spark, data_dir), [], S.WHOLE_SUPPORT, S.WHOLE_CONFIDENCE, S.MIN_LIFT)


def write_rules_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the whole-table rules (0.5 %, 20 %) as one tab-delimited file and read them back."""
    out = run_output(spark, "rules", out)
    rules = R.pair_rules(S.whole_baskets(spark, data_dir), (), S.WHOLE_SUPPORT, S.WHOLE_CONFIDENCE, S.MIN_LIFT)
    W.write_rules(rules, out)
    return W.read_rules(spark, out)


def write_edges_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the whole-table directed edges as one space-delimited file and read them back."""
    out = run_output(spark, "edges", out)
    W.write_edges(_whole_network(spark, data_dir).edges, out)
    return W.read_edges(spark, out)


def write_nodes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the whole-table 32-column enriched node table as one tab-delimited file and read it back."""
    out = run_output(spark, "nodes", out)
    net = _whole_network(spark, data_dir)
    nodes = S.enriched_nodes(net, spark, data_dir)
    W.write_nodes(nodes, out)
    return W.read_nodes(spark, out)


def network_json_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one network JSON document per cohort (1 %, 40 %) and read the documents back as text."""
    out = run_output(spark, "json", out)
    net = S.cohort_network(spark, data_dir)
    nodes = _with_popup(S.enriched_nodes(net, spark, data_dir))
    runs = _runs(net.baskets, S.COHORT_SUPPORT, S.COHORT_CONFIDENCE)
    W.write_network_json(W.network_documents(nodes, net.edges, runs, S.COHORT), out, S.COHORT)
    return spark.read.text(out).select("cohort", F.col("value").alias("json"))


def network_lines_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every cohort's network with one JSON element per line, for networks of any size, and read it back."""
    out = run_output(spark, "json_lines", out)
    net = S.cohort_network(spark, data_dir)
    nodes = _with_popup(S.enriched_nodes(net, spark, data_dir))
    W.write_network_lines(nodes, net.edges, _runs(net.baskets, S.COHORT_SUPPORT, S.COHORT_CONFIDENCE), out, S.COHORT)
    return spark.read.text(out).select("cohort", F.col("value").alias("element"))
