"""Restartable, incremental and streaming jobs end where a single batch run ends."""

import os

import pytest
from pyspark.sql import functions as F

from basketnet import session
from basketnet.plans import jobs, standard, standard_sql
from basketnet.plans import upsert as U
from basketnet.streaming import frequencies as SF
from basketnet.streaming import rules as SR
from compare import assert_same, data_dir, duck

RULE_KEY = ["cohort", "grid_id", "lhs", "rhs"]


def test_a_stopped_upsert_is_retried_without_doubling(spark, scratch_dir, monkeypatch):
    src = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "baskets")
    lines = standard.prescription_items(spark, src, extra=("clinic_code", "line_no", "batch_id"))
    unmarked = os.path.join(root, "increments", "data", "attempt=a-stopped")
    write = U.write_attempt
    monkeypatch.setattr(U, "write_attempt", lambda rows, path, units: rows.write.parquet(unmarked))
    U.apply_batches(spark, root, lines)
    monkeypatch.setattr(U, "write_attempt", write)
    U.apply_batches(spark, root, lines)
    assert_same(U.basket_table(spark, root), duck(src), standard_sql.MERGED_BASKETS)


def test_outputs_are_found_again_by_the_next_session(spark):
    configured = spark.conf.get("basketnet.output.dir")
    spark.conf.set("basketnet.output.dir", "")
    folder = session.stable_output(spark, "baskets", "/data")
    spark.conf.set("basketnet.output.dir", configured)
    assert folder.startswith(os.path.join(spark.conf.get("spark.checkpoint.dir"), "outputs", "baskets"))


def test_basket_upsert_merges_late_lines_and_replays_cleanly(spark, scratch_dir):
    src = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "baskets")
    lines = standard.prescription_items(spark, src, extra=("clinic_code", "line_no", "batch_id", "issued_at"))
    lines = lines.select("cohort", "clinic_code", "rx_id", "line_no", "item", "batch_id", "issued_at")
    cut = lines.approxQuantile("batch_id", [0.5], 0.0)[0]
    U.apply_batches(spark, root, lines.filter(F.col("batch_id") <= cut))
    U.compact(spark, root)
    U.apply_batches(spark, root, lines.filter(F.col("batch_id") > cut))
    con = duck(src)
    assert_same(U.basket_table(spark, root), con, standard_sql.MERGED_BASKETS)
    U.apply_batches(spark, root, lines.filter(F.col("batch_id") == cut))
    assert_same(U.basket_table(spark, root), con, standard_sql.MERGED_BASKETS)


def test_materialized_baskets_serve_the_stored_copy(spark, scratch_dir):
    src = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "stored")
    first = jobs.materialize_baskets(spark, src, out=out)
    n = first.count()
    other = jobs.materialize_baskets(spark, data_dir("odd"), out=out)
    assert other.count() == n
    fresh = jobs.materialize_baskets(spark, data_dir("odd"), refresh=True, out=out)
    assert fresh.count() == standard.whole_baskets(spark, data_dir("odd")).count() != n


def _land(spark, src, folder, table, key, parts):
    """Copy a table into ``parts`` landing files split by ``key`` order; returns the file folders."""
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    edges = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *edges, None]
    out = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col(key) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col(key) <= bounds[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        out.append(path)
    return out


def _move_in(spark, parts, landing):
    for i, p in enumerate(parts):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


def test_streamed_frequencies_and_rules_survive_restart(spark, scratch_dir):
    src = data_dir("odd")
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "land")
    # lines land in batch order, so late lines arrive after their prescriptions
    parts = _land(spark, src, staging, "rx_lines", "batch_id", 4)
    _move_in(spark, parts[:2], os.path.join(landing, "rx_lines"))
    freq_out, rule_out = os.path.join(scratch_dir, "f"), os.path.join(scratch_dir, "r")
    SF.stream_item_frequencies(spark, landing, freq_out).count()
    SR.stream_basket_rules(spark, landing, rule_out).count()
    _move_in(spark, parts[2:], os.path.join(landing, "rx_lines"))
    con = duck(src)
    assert_same(SF.stream_item_frequencies(spark, landing, freq_out), con, standard_sql.ITEM_SHARE_PER_COHORT)
    assert_same(SR.stream_basket_rules(spark, landing, rule_out), con, standard_sql.STREAMED_RULES)


def test_ingest_partitions_rows(spark, scratch_dir):
    src = data_dir("odd")
    clean = jobs.prescription_ingest_job(spark, src, os.path.join(scratch_dir, "ingest"))
    (run,) = [d for d in os.listdir(os.path.join(scratch_dir, "ingest")) if d.startswith("run-")]
    bad = spark.read.parquet(os.path.join(scratch_dir, "ingest", run, "state=quarantine"))
    distinct_in = spark.read.parquet(os.path.join(src, "rx_lines.parquet")).distinct().count()
    assert clean.count() + bad.count() == distinct_in
    assert bad.filter("reason IS NULL").count() == 0
