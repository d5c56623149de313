"""Delimited files and network JSON documents, one per run.

Writers create new folders and fail rather than replace an existing one.
Each run's rows are gathered into one task before writing so that every run
folder holds a single file; a run's table is bounded by its thresholds (at
most (mean basket size / min_support)^2 rules), not by the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketnet.functions.items import ATTRIBUTE_COLUMNS
from basketnet.operators.rules import RULE_COLUMNS

EDGE_COLUMNS = ["source", "target", "source_label", "target_label", "pair_count", "support_percent", "lift"]
NODE_COLUMNS = [
    "id", "label", "count", "support_percent", "community", *ATTRIBUTE_COLUMNS,
    "latin", "pinyin", "kampo", "search_term_1", "search_term_2",
]

# Older documents used these keys; compat mode writes them instead of the corrected ones.
LEGACY_KEYS = {"support_percent": "itemsetSupportPecent", "meridian_kidney": "meridianKINDEY"}

_CSV = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
}
# Null is written as nothing and the empty string as "".  Reading takes a mark that no field holds for null,
# as it could not tell the two apart otherwise.
READ_CSV = _CSV | {"nullValue": "\x01"}

RULE_SCHEMA = T.StructType(
    [
        T.StructField("lhs", T.StringType()), T.StructField("rhs", T.StringType()),
        T.StructField("n_lhs", T.IntegerType()), T.StructField("n_rhs", T.IntegerType()),
        T.StructField("n_transactions", T.LongType()), T.StructField("lhs_count", T.LongType()),
        T.StructField("rhs_count", T.LongType()), T.StructField("pair_count", T.LongType()),
        T.StructField("support", T.DoubleType()), T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()), T.StructField("conviction", T.DoubleType()),
    ]
)
EDGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.LongType()), T.StructField("target", T.LongType()),
        T.StructField("source_label", T.StringType()), T.StructField("target_label", T.StringType()),
        T.StructField("pair_count", T.LongType()), T.StructField("support_percent", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
    ]
)


def _write_delimited(df: DataFrame, path: str, columns: Sequence[str], sep: str, by: Sequence[str]) -> None:
    rows = df.select(*by, *columns)
    rows = rows.repartition(*by) if by else rows.coalesce(1)
    writer = rows.write.options(sep=sep, **_CSV)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def write_rules(rules: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Tab-delimited rule table with a header of the 12 columns, one folder per run."""
    _write_delimited(rules, path, RULE_COLUMNS, "\t", by)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rule files written by ``write_rules`` back with their types (run keys from folder names)."""
    return spark.read.options(sep="\t", **READ_CSV).schema(RULE_SCHEMA).csv(path)


def write_edges(edges: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Space-delimited directed edge list, 7 columns, with header."""
    _write_delimited(edges, path, EDGE_COLUMNS, " ", by)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(sep=" ", **READ_CSV).schema(EDGE_SCHEMA).csv(path)


def write_nodes(nodes: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Tab-delimited 32-column node table: base fields, community, 22 flags, names and search terms."""
    _write_delimited(nodes, path, NODE_COLUMNS, "\t", by)


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read node files written by ``write_nodes`` back as text columns."""
    return spark.read.options(sep="\t", **READ_CSV).csv(path)


def _renamed(column: str, compat: bool) -> str:
    return LEGACY_KEYS.get(column, column) if compat else column


def _node_data(nodes: DataFrame, by: Sequence[str], compat: bool = False) -> Column:
    """A node's fields, its id as text and again as its name."""
    others = [F.col(c).alias(_renamed(c, compat)) for c in nodes.columns if c not in by and c != "id"]
    name = F.col("id").cast("string")
    return F.struct(name.alias("id"), name.alias("name"), *others)


def _edge_data(edges: DataFrame, by: Sequence[str], compat: bool = False) -> Column:
    """An edge's fields, with an id made of its ends."""
    ends = [F.col(c).cast("string").alias(c) for c in ("source", "target")]
    others = [F.col(c).alias(_renamed(c, compat)) for c in edges.columns if c not in by and c not in ("source", "target")]
    return F.struct(F.concat_ws("-", *ends).alias("id"), *ends, *others)


def network_documents(
    nodes: DataFrame,
    edges: DataFrame,
    runs: DataFrame,
    by: Sequence[str] = (),
    compat: bool = False,
) -> DataFrame:
    """One nested network document per run: (run keys, json).

    ``runs`` carries the run keys plus ``name`` (the run tag) and
    ``collection``.  Each node and edge is wrapped in ``data``; a node's
    ``name`` equals its id.  Elements are sorted by id so documents are
    reproducible.  Non-ASCII text is written as is.
    """
    node_data, edge_data = _node_data(nodes, by, compat), _edge_data(edges, by, compat)
    node_list = nodes.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("_k"), F.struct(node_data.alias("data")).alias("e")))).alias("_n")
    ).select(*by, F.transform("_n", lambda x: x["e"]).alias("nodes"))
    edge_list = edges.groupBy(*by).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("source").alias("_s"), F.col("target").alias("_t"), F.struct(edge_data.alias("data")).alias("e")))
        ).alias("_e")
    ).select(*by, F.transform("_e", lambda x: x["e"]).alias("edges"))
    docs = runs.join(node_list, on=list(by), how="left").join(edge_list, on=list(by), how="left")
    doc = F.struct(
        F.struct(F.col("name"), F.col("collection")).alias("data"),
        F.struct(
            F.coalesce("nodes", F.array().cast(node_list.schema["nodes"].dataType)).alias("nodes"),
            F.coalesce("edges", F.array().cast(edge_list.schema["edges"].dataType)).alias("edges"),
        ).alias("elements"),
    )
    return docs.select(*by, F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def write_network_json(documents: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write each run's document as one text file under a folder per run."""
    rows = documents.select(*by, "json")
    rows = rows.repartition(*by) if by else rows.coalesce(1)
    writer = rows.write
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def write_network_lines(
    nodes: DataFrame, edges: DataFrame, runs: DataFrame, path: str, by: Sequence[str] = (), compat: bool = False
) -> None:
    """Write each run's network with one JSON element per line: its name and collection, its nodes, then its edges.

    The elements equal those of ``network_documents``, in the same order across a
    run's files, but a run is spread over tasks by ranges.
    """
    keep = {"ignoreNullFields": "false"}

    def lines(rows: DataFrame, part: int, first: Column, second: Column, data: Column) -> DataFrame:
        order = [F.lit(part).alias("_part"), first.cast("long").alias("_first"), second.cast("long").alias("_second")]
        return rows.select(*by, *order, F.to_json(F.struct(data.alias("data")), keep).alias("value"))

    rows = lines(runs, 0, F.lit(0), F.lit(0), F.struct("name", "collection"))
    rows = rows.unionByName(lines(nodes, 1, F.col("id"), F.lit(0), _node_data(nodes, by, compat)))
    rows = rows.unionByName(lines(edges, 2, F.col("source"), F.col("target"), _edge_data(edges, by, compat)))
    order = [*by, "_part", "_first", "_second"]
    writer = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*by, "value").write
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def write_elements(elements: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write numbered elements as one JSON object per line, in order of ``line_no`` across the files of a run.

    Fields that an element lacks are left out of its line.
    """
    order = [*by, "line_no"]
    fields = F.struct(*[c for c in elements.columns if c not in order])
    rows = elements.repartitionByRange(*order).sortWithinPartitions(*order).select(*by, F.to_json(fields).alias("value"))
    writer = rows.write
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)
