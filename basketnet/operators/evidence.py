"""Literature evidence: which mechanism keywords the corpus links to each item.

A document counts for (item, keyword) when it mentions any alias of the item
and the keyword, and, for a cohort, one of the cohort's disease terms.

The plan tokenizes each document once and looks up every word among the first
words of the terms (aliases, keywords and disease terms, all small dimension
tables).  Where one matches, the words after it are compared in place.  Only the
terms found are shuffled, by doc_id, to combine an item alias with
a keyword in the same document.  Exact repeats of a document collapse because
documents are counted as distinct doc_ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.functions.items import NAME_COLUMNS
from basketnet.functions.text import term_key, tokens
from basketnet.storage import stored


def item_aliases(names: DataFrame) -> DataFrame:
    """(item, alias): the item key and its non-empty Latin, pinyin and Kampo names."""
    aliases = names.select(
        "item", F.explode(F.array(F.col("item"), *[F.col(c) for c in NAME_COLUMNS])).alias("alias")
    )
    return aliases.filter(F.col("alias").isNotNull() & (F.col("alias") != "")).distinct()


def term_table(aliases: DataFrame, keywords: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """(kind, owner, key): every searchable term in matching form.

    kind is 'alias' (owner = item), 'keyword' (owner = keyword) or 'context'
    (owner = cohort, from ``context`` with columns cohort and term).
    """
    parts = [
        aliases.select(F.lit("alias").alias("kind"), F.col("item").alias("owner"), term_key("alias").alias("key")),
        keywords.select(F.lit("keyword").alias("kind"), F.col("keyword").alias("owner"), term_key("keyword").alias("key")),
    ]
    if context is not None:
        parts.append(
            context.select(F.lit("context").alias("kind"), F.col("cohort").alias("owner"), term_key("term").alias("key"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("key") != "").distinct()


def document_text(literature: DataFrame) -> DataFrame:
    """(doc_id, text): title and abstract as one text, a missing part read as empty."""
    return literature.select(
        "doc_id", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit(""))).alias("text")
    )


def spread(documents: DataFrame) -> DataFrame:
    """Spread a corpus that arrives in fewer partitions than the cluster has cores.

    Tokenizing is the heavy per-row step; a small file read as one split would
    otherwise run it in a single task.  Large inputs already arrive in many
    splits and pass through unchanged.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() < cores:
        return documents.repartition(cores)
    return documents


def term_hits(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (doc_id, kind, owner) for every term a document mentions.

    Terms are indexed by their first word.  A document has one row per word, with
    as many of the following words as the longest term needs.
    """
    words = F.split("key", " ")
    longest = terms.select(F.max(F.size(words)).alias("n")).first()["n"] or 1
    index = stored(terms.groupBy(words[0].alias("word")).agg(F.collect_list(F.struct("kind", "owner", "key")).alias("terms")))
    tokenized = spread(documents).select("doc_id", tokens("text").alias("_tokens"))
    here = tokenized.select("doc_id", "_tokens", F.posexplode("_tokens").alias("_pos", "word"))
    phrase = F.concat(F.array_join(F.slice("_tokens", F.col("_pos") + 1, F.lit(int(longest))), " "), F.lit(" "))
    found = here.select("doc_id", "word", phrase.alias("_phrase")).join(index, "word")
    matching = F.filter("terms", lambda term: F.startswith(F.col("_phrase"), F.concat(term["key"], F.lit(" "))))
    return found.select("doc_id", F.inline(matching)).select("doc_id", "kind", "owner").distinct()


def literature_evidence(
    aliases: DataFrame,
    keywords: DataFrame,
    documents: DataFrame,
    context: DataFrame | None = None,
) -> DataFrame:
    """(item, keyword, n_docs), or (cohort, item, keyword, n_docs) with ``context``.

    n_docs counts distinct doc_ids mentioning any alias of the item, the
    keyword and (with context) any of the cohort's terms; only n_docs >= 1 rows.
    """
    hits = stored(term_hits(documents, term_table(aliases, keywords, context)))
    items = hits.filter(F.col("kind") == "alias").select("doc_id", F.col("owner").alias("item"))
    kws = hits.filter(F.col("kind") == "keyword").select("doc_id", F.col("owner").alias("keyword"))
    joined = items.join(kws, on="doc_id")
    group = ["item", "keyword"]
    if context is not None:
        ctx = hits.filter(F.col("kind") == "context").select("doc_id", F.col("owner").alias("cohort"))
        joined = joined.join(ctx, on="doc_id")
        group = ["cohort", *group]
    return joined.groupBy(*group).agg(F.count_distinct("doc_id").alias("n_docs"))


def item_mechanisms(evidence: DataFrame, by: list[str] | None = None, min_docs: int = 1) -> DataFrame:
    """Per item: the keywords with at least ``min_docs`` documents, sorted and joined by ','."""
    by = by or []
    kept = evidence.filter(F.col("n_docs") >= min_docs)
    return kept.groupBy(*by, "item").agg(
        F.array_join(F.array_sort(F.collect_set(F.lower(F.trim("keyword")))), ",").alias("mechanisms")
    )


def enrich_evidence(nodes: DataFrame, mechanisms: DataFrame, by: list[str] | None = None, item: str = "item") -> DataFrame:
    """Add each node's mechanisms; nodes without evidence are kept with ''."""
    by = by or []
    mech = mechanisms.select(*by, F.col("item").alias("_key"), F.col("mechanisms").alias("_mech"))
    cond = nodes[item] == mech["_key"]
    for k in by:
        cond = cond & (nodes[k] == mech[k])
    joined = nodes.join(mech, cond, how="left")
    keep = [nodes[c] for c in nodes.columns if c != "mechanisms"]
    return joined.select(*keep, F.coalesce("_mech", F.lit("")).alias("mechanisms"))
