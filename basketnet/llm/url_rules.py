"""Allow and block decisions for web pages, shared by all addresses of a page.

A policy names hosts and paths.  Pages that no rule fits follow their aliases: a
redirect or a canonical link says that two addresses show the same page, and the
connected components of these links are the sets of aliases.  If a rule blocks
one of them, the others are blocked as well, unless a rule allows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketnet.llm.components import connected_components
from basketnet.llm.tables import join_hot, stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """The host of an address with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path of an address, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def place_of(url: Column) -> Column:
    """What identifies an address among aliases: host, path and query.  Null without a host."""
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), F.regexp_extract(url, ADDRESS, 3)))


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url`` and ``to_url`` of the canonical links and refresh redirects in the pages' html."""
    links = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REFRESH)])
    rows = pages.where("html is not null").select(F.col("url").alias("from_url"), F.explode(links).alias("link"))
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), host_of(F.col("from_url")))
    folder = F.regexp_replace(path_of(F.col("from_url")), "[^/]*$", "")
    whole = (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    return rows.where("link != ''").select("from_url", whole.alias("to_url"))


def fitting_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``decision`` of the longest rule that fits ``host`` and ``path``; both null if none does.

    Of rules of equal length, one that allows goes first.
    """
    length = -F.length(F.concat("host", "path"))
    known = F.struct(length.alias("order"), "verdict", F.concat("host", "path").alias("rule"), "path")
    labels = F.size(F.split("host", r"\."))
    by_host = rules.groupBy("host").agg(F.collect_list(known).alias("known"), F.first(labels).alias("labels"))
    by_host = stored(by_host)
    # One join for each number of labels that hosts of rules have, such as two for example.org.
    depths = [row["labels"] for row in by_host.select("labels").distinct().orderBy("labels").collect()]
    for depth in depths:
        own = by_host.where(F.col("labels") == depth).select(F.col("host").alias("suffix"), F.col("known").alias(f"known{depth}"))
        suffix = F.substring_index("host", ".", -depth)
        rows = rows.withColumn("suffix", suffix).join(own, "suffix", "left").drop("suffix")
    found = [F.coalesce(f"known{depth}", F.array()) for depth in depths]
    path = F.col("path")
    fitting = F.filter(F.concat(*found), lambda rule: path.startswith(rule["path"])) if found else F.array()
    best = F.array_min(fitting) if found else F.lit(None).cast("struct<verdict: string, rule: string>")
    rows = rows.withColumn("best", best).drop(*[f"known{depth}" for depth in depths])
    return rows.withColumn("rule", F.col("best.rule")).withColumn("decision", F.col("best.verdict")).drop("best")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  ``rules``
    have ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains, if the page's path starts with the rule's, and the longest one
    decides.  Without one, a page is blocked if a rule blocks one of its aliases,
    and allowed otherwise.  ``redirects`` (``from_url``, ``to_url``) add to the
    links within the pages.  Addresses are the same if host, path and query are.
    A null address, or one without ``://``, has an empty host and path and no
    aliases.
    """
    url = F.col("url")
    judged = fitting_rule(pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path")), rules)
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    ends = [place_of(F.col(end)).alias(name) for end, name in (("from_url", "u"), ("to_url", "v"))]
    aliases = stored(connected_components(links.select(*ends)))
    address = F.concat(F.lit("x://"), F.col("node"))
    places = aliases.select("component", host_of(address).alias("host"), path_of(address).alias("path"))
    blocked = fitting_rule(places, rules).where("decision = 'block'").select("component").distinct()
    blocked = join_hot(aliases, stored(blocked), "component").select(F.col("node").alias("place"), F.lit("block").alias("alias"))
    judged = join_hot(judged.withColumn("place", place_of(url)), stored(blocked), "place", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decision", "alias", F.lit("allow")).alias("verdict"))
