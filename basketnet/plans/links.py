"""Analyses and jobs that put the links of the cohort networks to use.

Like those of ``standard`` and ``jobs``, each takes a Spark session and the folder
of input tables; jobs also take an output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.operators import enrich as E
from basketnet.operators import evidence as V
from basketnet.operators import links as K
from basketnet.operators import rules as R
from basketnet.plans import standard as S
from basketnet.plans.jobs import run_output
from basketnet.sinks.files import write_elements
from basketnet.sources import results as RS
from basketnet.sources.tables import read_table
from basketnet.storage import stored


def cohort_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules of the cohort networks (1 %, 40 %, lift above 1)."""
    return R.pair_rules(S.cohort_baskets(spark, data_dir), S.COHORT, S.COHORT_SUPPORT, S.COHORT_CONFIDENCE, S.MIN_LIFT)


def herb_suggestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prescription, the herbs that usually accompany the prescribed ones but are missing."""
    return K.missing_items(S.cohort_baskets(spark, data_dir), cohort_rules(spark, data_dir), S.COHORT)


def linked_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, every three mutually linked herbs with the prescriptions that hold all three."""
    links = K.undirected_links(cohort_rules(spark, data_dir), S.COHORT)
    return K.linked_triples(S.cohort_baskets(spark, data_dir), links, S.COHORT)


def pair_literature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every herb link of a cohort with the number of abstracts that mention both herbs, 0 for unstudied pairs."""
    links = stored(K.undirected_links(cohort_rules(spark, data_dir), S.COHORT))
    herbs = links.select(F.explode(F.array("item_1", "item_2")).alias("item")).distinct()
    aliases = V.item_aliases(E.enrich_names(herbs, S.item_names(spark, data_dir)))
    mentions = K.pair_mentions(aliases, S.documents(spark, data_dir))
    found = links.join(mentions, ["item_1", "item_2"], "left")
    return found.select("cohort", "item_1", "item_2", "pair_count", "lift", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"))


def published_link_check_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every link of the saved networks against today's prescriptions of its cohort.

    Returns one row per saved edge.  Writes the path of every document that was
    skipped and why: not valid JSON, no thresholds in its name, or no cohort with
    prescriptions.
    """
    out = run_output(spark, "published_link_check", out)
    baskets = S.cohort_baskets(spark, data_dir)
    documents = stored(RS.parsed_documents(read_table(spark, data_dir, "result_files")))
    runs = RS.published_runs(documents).join(baskets.select("cohort", F.lit(True).alias("known")).distinct(), "cohort", "left")
    runs = stored(runs)
    usable = F.col("min_support").isNotNull() & F.col("min_confidence").isNotNull() & F.col("known").isNotNull()
    reason = F.when(F.col("known").isNull(), "no cohort with prescriptions").otherwise("no thresholds")
    skipped = runs.where(~usable).select("path", reason.alias("reason"))
    RS.unparsable_documents(documents).unionByName(skipped).write.parquet(os.path.join(out, "skipped"))
    links = stored(RS.labelled_edges(documents).join(runs.where(usable).drop("known"), "path"))
    checked = K.links_today(links, baskets, S.COHORT)
    return checked.select("path", "cohort", "lhs", "rhs", "saved_lift", "pair_count", "lift", "holds")


def full_network_export_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each cohort's complete network, without thresholds, with one JSON element per line, and return the elements."""
    out = run_output(spark, "full_network", out)
    elements = stored(K.full_network(S.cohort_baskets(spark, data_dir), S.COHORT))
    write_elements(elements, out, S.COHORT)
    return elements
