"""Saved results: a listing of a results folder (path, is_dir, body, ...) read back as tables.

Result files are named ``<collection><tag>.<extension>`` with a run tag such
as ``S0075p_C30p`` (support in basis points, confidence in percent).  Network
documents are JSON; edge files are space-delimited with a header.  Documents
written by older versions spell two keys differently, and some are truncated;
unparsable ones are set aside with their path instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.functions.labels import TAG_PATTERN, file_name, tag_confidence, tag_support
from basketnet.operators._keys import number_in_order
from basketnet.operators.runs import SchemaMismatch
from basketnet.sinks.files import LEGACY_KEYS

NODE_DATA_FIELDS = [
    ("id", "string"), ("name", "string"), ("label", "string"), ("group", "string"), ("community", "string"),
    ("count", "long"), ("support_percent", "double"), (LEGACY_KEYS["support_percent"], "double"),
]
EDGE_DATA_FIELDS = [("id", "string"), ("source", "string"), ("target", "string"), ("lift", "double"),
                    ("pair_count", "long"), ("support_percent", "double"), (LEGACY_KEYS["support_percent"], "double")]


def _struct(fields) -> str:
    return "struct<" + ", ".join(f"`{n}`: {t}" for n, t in fields) + ">"


DOCUMENT_SCHEMA = (
    "data struct<name: string, collection: string>, "
    f"elements struct<nodes: array<struct<data: {_struct(NODE_DATA_FIELDS)}>>, "
    f"edges: array<struct<data: {_struct(EDGE_DATA_FIELDS)}>>>"
)


def list_results(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """A results listing from a folder on a file system: (path, is_dir, size_bytes, modified_at, body)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        "path", F.lit(False).alias("is_dir"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"), F.decode("content", "UTF-8").alias("body"),
    )


def result_files(listing: DataFrame, suffix: str) -> DataFrame:
    """Files (not folders) whose path ends with ``suffix``."""
    return listing.filter(~F.col("is_dir") & F.col("path").endswith(suffix))


def parse_run_path(listing: DataFrame) -> DataFrame:
    """(path, file_name, collection, extension, min_support, min_confidence) for every file.

    The tag is the last match in the file name; the collection is the text
    before it and the extension the text after it.  Without a tag only the
    extension (after the last dot) is known.
    """
    files = listing.filter(~F.col("is_dir")).select("path", file_name(F.col("path")).alias("file_name"))
    name = F.col("file_name")
    tagged = name.rlike(TAG_PATTERN)
    last = rf"^(.*)({TAG_PATTERN})(.*)$"
    after = F.regexp_extract(name, last, 5)
    return files.select(
        "path",
        "file_name",
        F.when(tagged, F.regexp_extract(name, last, 1)).alias("collection"),
        F.when(tagged, F.regexp_replace(after, r"^\.", "")).otherwise(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias(
            "extension"
        ),
        tag_support(name).alias("min_support"),
        tag_confidence(name).alias("min_confidence"),
    )


def read_edge_list(listing: DataFrame) -> DataFrame:
    """(path, source, target) from every ``.edges.txt`` body; header and empty lines skipped."""
    files = result_files(listing, ".edges.txt").select("path", "body")
    lines = files.select("path", F.posexplode(F.split(F.coalesce("body", F.lit("")), "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    lines = lines.filter((F.col("pos") > 0) & (F.col("line") != ""))
    return lines.select(
        "path",
        F.expr("try_cast(get(split(line, ' '), 0) AS BIGINT)").alias("source"),
        F.expr("try_cast(get(split(line, ' '), 1) AS BIGINT)").alias("target"),
    )


def parsed_documents(listing: DataFrame) -> DataFrame:
    """(path, valid, doc): every ``.json`` body parsed; ``valid`` is false for bodies that are not JSON."""
    files = result_files(listing, ".json").select("path", "body")
    return files.select(
        "path",
        F.expr("try_parse_json(body) IS NOT NULL").alias("valid"),
        F.from_json("body", DOCUMENT_SCHEMA).alias("doc"),
    )


def _either(data: Column, new: str) -> Column:
    return F.coalesce(data[new], data[LEGACY_KEYS[new]])


def _valid_documents(listing: DataFrame) -> DataFrame:
    """The valid documents of a listing, or of its ``parsed_documents`` where the caller stored those."""
    return (listing if "doc" in listing.columns else parsed_documents(listing)).filter("valid")


def network_elements(listing: DataFrame) -> DataFrame:
    """One row per node or edge element of every valid network document.

    (path, run_name, collection, kind, id, label, group, source, target, lift);
    older key spellings are accepted.
    """
    none = F.lit(None).cast("string")

    def node(element: Column) -> Column:
        data = element["data"]
        group = F.coalesce(data["group"], data["community"])
        return _element("node", data["id"], data["label"], group, none, none, F.lit(None).cast("double"))

    def edge(element: Column) -> Column:
        data = element["data"]
        return _element("edge", none, none, none, data["source"], data["target"], data["lift"])

    parts = [F.coalesce(F.transform(f"doc.elements.{side}", make), F.array()) for side, make in (("nodes", node), ("edges", edge))]
    return _valid_documents(listing).select(
        "path", F.col("doc.data.name").alias("run_name"), F.col("doc.data.collection").alias("collection"),
        F.inline(F.concat(*parts)),
    )


def _element(kind: str, *values: Column) -> Column:
    names = ["id", "label", "group", "source", "target", "lift"]
    return F.struct(F.lit(kind).alias("kind"), *[value.alias(name) for value, name in zip(values, names)])


def display_nodes(listing: DataFrame) -> DataFrame:
    """(path, id, label, group, support_percent) of every node in every valid document."""
    rows = _valid_documents(listing).select("path", F.explode("doc.elements.nodes").alias("e"))
    data = F.col("e.data")
    return rows.select(
        "path", data["id"].alias("id"), data["label"].alias("label"), data["group"].alias("group"),
        _either(data, "support_percent").alias("support_percent"),
    )


def collected_nodes(listing: DataFrame) -> DataFrame:
    """Node elements of valid documents with run tag, collection and thresholds parsed from the tag."""
    docs = _valid_documents(listing)
    tag = F.col("doc.data.name")
    rows = docs.select(
        "path", file_name(F.col("path")).alias("file_name"), F.col("doc.data.collection").alias("collection"),
        tag.alias("tag"),
        tag_support(tag).alias("min_support"),
        tag_confidence(tag).alias("min_confidence"),
        F.explode("doc.elements.nodes").alias("e"),
    )
    return rows.select(
        "path", "file_name", "collection", "tag", "min_support", "min_confidence",
        F.col("e.data.id").alias("id"), F.col("e.data.label").alias("label"),
        _either(F.col("e.data"), "support_percent").alias("support_percent"),
    )


def collected_edges(listing: DataFrame) -> DataFrame:
    """Edge elements of valid documents, keyed by path."""
    return network_elements(listing).filter(F.col("kind") == "edge").select("path", "source", "target", "lift")


def published_runs(listing: DataFrame) -> DataFrame:
    """(path, cohort, min_support, min_confidence) of every valid document, null where its data does not say.

    The cohort is that of the export file the collection is named after, such as ``rx_export_pso.csv``.
    """
    tag, collection = F.col("doc.data.name"), F.col("doc.data.collection")
    return _valid_documents(listing).select(
        "path",
        F.upper(F.nullif(F.regexp_extract(collection, r"rx_export_(.*?)\.csv", 1), F.lit(""))).alias("cohort"),
        tag_support(tag).alias("min_support"),
        tag_confidence(tag).alias("min_confidence"),
    )


def labelled_edges(listing: DataFrame) -> DataFrame:
    """(path, lhs, rhs, saved_lift): the edges of valid documents with the labels of their ends.

    Of nodes with the same id, the first in the document counts.  Edges without both labels are left out.
    """
    nodes = _valid_documents(listing).select("path", F.posexplode("doc.elements.nodes").alias("at", "e"))
    labels = nodes.groupBy("path", F.col("e.data.id").alias("id")).agg(F.min_by("e.data.label", "at").alias("label"))
    labels = labels.where("label is not null")
    edges = collected_edges(listing).join(labels.toDF("path", "source", "lhs"), ["path", "source"])
    edges = edges.join(labels.toDF("path", "target", "rhs"), ["path", "target"])
    return edges.select("path", "lhs", "rhs", F.col("lift").alias("saved_lift"))


def unparsable_documents(listing: DataFrame) -> DataFrame:
    """Paths of ``.json`` bodies that are not valid JSON."""
    documents = listing if "doc" in listing.columns else parsed_documents(listing)
    return documents.filter(~F.col("valid")).select("path", F.lit("invalid json").alias("reason"))


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, source, target) from space-delimited edge files with a header, read straight from storage."""
    raw = spark.read.options(sep=" ", header="true").csv(path)
    cols = raw.columns
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.expr(f"try_cast(`{cols[0]}` AS BIGINT)").alias("source"),
        F.expr(f"try_cast(`{cols[1]}` AS BIGINT)").alias("target"),
    )


EDGE_FIELDS = {
    "source": "bigint", "target": "bigint", "source_label": "string", "target_label": "string",
    "pair_count": "bigint", "support_percent": "double", "lift": "double",
}


def union_edge_files(listing: DataFrame) -> DataFrame:
    """All saved edge tables as one, with ``iteration`` numbering the files from 0 in path order.

    Columns go by each file's header.  Files without edges add no rows but keep
    their number.  Files with edges and differing headers raise SchemaMismatch.
    """
    files = listing.where(~F.col("is_dir") & F.col("path").endswith(".edges.txt"))
    numbers = number_in_order(files.select("path"), ["path"], "iteration")
    lines = F.split(F.coalesce("body", F.lit("")), "\n")
    edges = F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda line: line != "")
    runs = files.select("path", lines[0].alias("header"), edges.alias("edges")).where(F.size("edges") > 0)
    headers = [row["header"] for row in runs.select("header").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise SchemaMismatch(f"edge files differ in their columns: {headers[0]!r} and {headers[1]!r}")
    columns = headers[0].split(" ") if headers else list(EDGE_FIELDS)
    fields = runs.join(numbers, "path").select("iteration", F.explode("edges").alias("edge"))
    fields = fields.select("iteration", F.split("edge", " ").alias("fields"))
    return fields.select(
        "iteration", *[F.col("fields")[columns.index(name)].cast(kind).alias(name) for name, kind in EDGE_FIELDS.items()]
    )
