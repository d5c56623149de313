"""Sources, sinks and label functions: splits, tags, popup text and file round trips."""

import json
import os

import pytest
from pyspark.sql import functions as F

from basketnet.functions import labels as L
from basketnet.functions.columns import ColumnCollision, rename_columns
from basketnet.operators.enrich import enrich_names
from basketnet.sinks import files as W
from basketnet.sources import metadata as M
from basketnet.sources import results as RS
from basketnet.sources import transactions as TX


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("1, a\tb  c,,d",)], "line string")
    assert df.select(TX.split_fields("line")).first()[0] == ["1", "", "a", "b", "c", "", "d"]


def test_export_line_classes(spark):
    rows = [
        ("f", 1, "rx_no,date,clinic,patient,herb,dose"),
        ("f", 2, "   \r"),
        ("f", 3, "1 2 3"),
        ("f", 4, "1,2023-01-01,CL1,9,,3g"),
        ("f", 5, " 1\t2023-01-01\tCL1\t9\tA\t3g\r"),
        ("f", 6, " 1\t2023-01-01\tCL1\t9\tA\t3g\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    classes = [r["line_class"] for r in TX.classify_export_lines(lines).orderBy("line_no").collect()]
    assert classes == ["header", "blank", "short", "empty_item", "usable", "usable"]
    q = TX.export_quality(lines).first()
    assert (q["n_lines"], q["n_usable"], q["n_transactions"], q["n_repeated"]) == (6, 2, 1, 1)


def test_run_tags_and_titles(spark):
    df = spark.createDataFrame([(0.75, 20.0), (1.0, 29.0), (0.5, 40.0)], "s double, c double")
    got = df.select(L.run_tag(F.col("s"), F.col("c")), L.run_title(F.lit("PSO"), F.col("s"), F.col("c"))).collect()
    assert [r[0] for r in got] == ["S0075p_C20p", "S0100p_C29p", "S0050p_C40p"]
    assert got[0][1] == "PSO_(Support=0.75%, Confidence=20.0%)"


def test_parse_run_paths(spark):
    listing = spark.createDataFrame(
        [("/x/tid.demo.csvS0075p_C30p.json", False), ("/x/notes.txt", False), ("/x", True)],
        "path string, is_dir boolean",
    )
    got = {r["path"]: r for r in RS.parse_run_path(listing).collect()}
    a = got["/x/tid.demo.csvS0075p_C30p.json"]
    assert (a["collection"], a["extension"], a["min_support"], a["min_confidence"]) == ("tid.demo.csv", "json", 0.0075, 0.3)
    b = got["/x/notes.txt"]
    assert (b["collection"], b["extension"], b["min_support"]) == (None, "txt", None)
    assert "/x" not in got


def test_popup_text(spark):
    flags = {c: 0.0 for c in L.ATTRIBUTE_COLUMNS}
    flags.update(qi_cold=1.0, flavor_pungency=1.0, meridian_lung=1.0)
    known = spark.createDataFrame([({**flags, "mechanisms": "allergy"})])
    assert known.select(L.node_description(F.col("mechanisms"))).first()[0] == "  氣(寒) 味(辛) 經絡(肺) 作用(allergy)"
    unknown = spark.createDataFrame([({**{c: -1.0 for c in L.ATTRIBUTE_COLUMNS}, "mechanisms": ""})])
    assert unknown.select(L.node_description(F.col("mechanisms"))).first()[0] == " "


def test_names_and_search_terms(spark):
    # made-up metadata rows: a repeated header, padded key and aliases, a repeated key
    raw = spark.createDataFrame(
        [
            ("Type", "DrugName", "Latin", "Pinyin", "Kampo", 1),
            ("plant", " 白根 ", " Radix Alba\t", "bai gen", "", 2),
            ("plant", "黑根", "Radix Nigra", None, "", 3),
            ("plant", "黑根", "Radix Nigra Nova", "hei gen", "", 4),
        ],
        "type string, drug_name string, latin string, pinyin string, kampo string, row_no long",
    )
    names = M.clean_item_names(raw)
    items = spark.createDataFrame([("白根",), ("黑根",), ("無名",)], "item string")
    got = {r["item"]: r for r in enrich_names(items, names).collect()}
    assert got["白根"]["search_term_1"] == '"Radix-Alba" OR "bai-gen"'
    assert got["白根"]["search_term_2"] == "白根"
    assert got["黑根"]["latin"] == "Radix-Nigra-Nova"
    assert all(got["無名"][c] == "" for c in ("latin", "pinyin", "kampo", "search_term_1", "search_term_2"))


def test_rename_detects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`A+Count` int, `B+Sum` int, x int")
    assert rename_columns(df, r"(.+?)\+.+", "$1").columns == ["A", "B", "x"]
    clash = spark.createDataFrame([(1, 2)], "`A+Count` int, `A+B+Count` int")
    with pytest.raises(ColumnCollision):
        rename_columns(clash, r"(.+?)\+.+", "$1")


def test_rule_file_round_trip_with_awkward_labels(spark, scratch_dir):
    # made-up labels with a tab, quotes, a space and non-ASCII text
    rows = [("a\tb", 'q"uote', 1, 1, 10, 4, 3, 2, 0.2, 0.5, 1.6666666666666667, None),
            ("白 根", "x,y", 1, 1, 10, 3, 4, 2, 0.2, 0.6666666666666666, 1.6666666666666667, 1.8)]
    rules = spark.createDataFrame(rows, W.RULE_SCHEMA)
    path = os.path.join(scratch_dir, "rules")
    W.write_rules(rules, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert open(os.path.join(path, files[0]), encoding="utf-8").readline().rstrip("\n").split("\t") == W.RULE_SCHEMA.names
    back = W.read_rules(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rules.collect()))


def test_edge_file_round_trip(spark, scratch_dir):
    # made-up labels, among them an empty and a missing one
    rows = [(1, 2, "白 根", "b", 3, 1.5, 2.25), (2, 1, "b", "白 根", 3, 1.5, 2.25), (3, 4, "", None, 3, None, 2.25)]
    edges = spark.createDataFrame(rows, W.EDGE_SCHEMA)
    path = os.path.join(scratch_dir, "edges")
    W.write_edges(edges, path)
    assert sorted(map(tuple, W.read_edges(spark, path).collect())) == sorted(rows)


def test_network_document_shape(spark, scratch_dir):
    nodes = spark.createDataFrame([("R", 1, "白根", 3, 30.0, "G0"), ("R", 2, "黑根", 2, 20.0, "G0")],
                                  "run string, id long, label string, count long, support_percent double, community string")
    edges = spark.createDataFrame([("R", 1, 2, 2.5)], "run string, source long, target long, lift double")
    runs = spark.createDataFrame([("R", "S0100p_C40p", "demo.csv")], "run string, name string, collection string")
    docs = W.network_documents(nodes, edges, runs, ["run"])
    path = os.path.join(scratch_dir, "json")
    W.write_network_json(docs, path, ["run"])
    text = spark.read.text(path).first()["value"]
    assert "白根" in text
    doc = json.loads(text)
    assert doc["data"] == {"name": "S0100p_C40p", "collection": "demo.csv"}
    assert [n["data"]["name"] for n in doc["elements"]["nodes"]] == ["1", "2"]
    assert doc["elements"]["edges"][0]["data"]["source"] == "1"
    listing = spark.createDataFrame([("/r/demo.csvS0100p_C40p.json", False, text), ("/r/bad.json", False, text[:40])],
                                    "path string, is_dir boolean, body string")
    elements = RS.network_elements(listing)
    assert elements.filter("kind = 'node'").count() == 2 and elements.filter("kind = 'edge'").count() == 1
    assert [r["path"] for r in RS.unparsable_documents(listing).collect()] == ["/r/bad.json"]
    legacy = W.network_documents(nodes, edges, runs, ["run"], compat=True).first()["json"]
    assert "itemsetSupportPecent" in legacy
    legacy_listing = spark.createDataFrame([("/r/old.json", False, legacy)], "path string, is_dir boolean, body string")
    assert {r["support_percent"] for r in RS.collected_nodes(legacy_listing).collect()} == {30.0, 20.0}


def test_strict_csv_read_fails_on_bad_row(spark):
    # made-up line table with one unusable herb name
    table = spark.createDataFrame([("1", "A"), ("2", "  ")], "rx_id string, drug_name string")
    assert TX.read_transactions_csv(table).count() == 1
    with pytest.raises(TX.BadTransactionLine):
        TX.read_transactions_csv(table, strict=True)


def test_headed_csv_file_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # made-up prescription lines with a comment, a padded name, a quoted field and an empty item
        fh.write('rx,herb\n# exported\n1," red widget "\n1,"a,b"\n2,\n')
    rows = sorted(map(tuple, TX.read_transactions_csv_file(spark, path, "rx", "herb").collect()))
    assert rows == [("1", "a,b"), ("1", "redwidget")]
    with pytest.raises(TX.BadTransactionLine):
        TX.read_transactions_csv_file(spark, path, "rx", "herb", strict=True)


def test_edge_files_read_from_storage(spark, scratch_dir):
    rows = [(1, 2, "a", "b", 3, 1.5, 2.25), (2, 5, "b", "c", 3, 1.5, 2.25)]
    path = os.path.join(scratch_dir, "edges")
    W.write_edges(spark.createDataFrame(rows, W.EDGE_SCHEMA), path)
    got = sorted((r["source"], r["target"]) for r in RS.read_edge_files(spark, path).collect())
    assert got == [(1, 2), (2, 5)]


def test_union_runs_tags_and_checks_schemas(spark):
    from basketnet.operators.runs import SchemaMismatch, union_runs

    a = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    out = union_runs({0: a, 1: empty, 2: a})
    assert sorted((r["x"], r["iteration"]) for r in out.collect()) == [(1, 0), (1, 2)]
    with pytest.raises(SchemaMismatch):
        union_runs({0: a, 1: spark.createDataFrame([("s",)], "x string")})


def test_export_files_read_with_line_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export_x.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        # made-up export: a header, a CR line end, a blank line and a comma-space separator
        fh.write("rx_no date clinic patient herb dose\r\n1 2023-01-01 CL1 9 白根 3g\r\n\r\n2, 2023-01-02 CL1 9 黑根 4g\n")
    lines = TX.read_export_lines(spark, path)
    got = TX.read_transactions_text(lines, header=True).orderBy("line_no").collect()
    assert [(r["line_no"], r["txn_id"], r["item"]) for r in got] == [(2, "1", "白根"), (3, "", None), (4, "2", "9")]


def test_attribute_file_last_line_wins(spark, scratch_dir):
    path = os.path.join(scratch_dir, "attrs.csv")
    flags = ",".join(["0"] * 21)
    with open(path, "w", encoding="utf-8") as fh:
        # made-up attribute file: header, a padded key, a repeated header and a corrected repeat
        fh.write("DrugName," + ",".join(L.ATTRIBUTE_COLUMNS) + "\n")
        fh.write(f" 白根\t,1,{flags}\n")
        fh.write("drugname," + ",".join([""] * 22) + "\n")
        fh.write(f"白根,0,{flags}\n")
    got = M.read_item_attributes(spark, path).collect()
    assert len(got) == 1 and got[0]["item"] == "白根" and got[0]["qi_hot"] == 0.0


def test_results_folder_listing(spark, scratch_dir):
    nodes = spark.createDataFrame([("R", 1, "白根", "G0")], "run string, id long, label string, community string")
    edges = spark.createDataFrame([("R", 1, 1, 1.0)], "run string, source long, target long, lift double")
    runs = spark.createDataFrame([("R", "S0050p_C20p", "demo.csv")], "run string, name string, collection string")
    doc = W.network_documents(nodes, edges, runs, ["run"]).first()["json"]
    folder = os.path.join(scratch_dir, "results", "r1")
    os.makedirs(folder)
    with open(os.path.join(folder, "demo.csvS0050p_C20p.json"), "w", encoding="utf-8") as fh:
        fh.write(doc)
    listing = RS.list_results(spark, os.path.join(scratch_dir, "results"), ".json")
    got = RS.collected_nodes(listing).collect()
    assert [(r["collection"], r["min_support"], r["min_confidence"], r["label"]) for r in got] == [
        ("demo.csv", 0.005, 0.2, "白根")
    ]
