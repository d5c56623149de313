"""Per-cohort joint-support rules kept current while prescription lines stream in.

Spark's state store holds the herbs of every prescription seen so far.  New
lines of a prescription yield only what they add: the prescription itself when
it is new, its new herbs, and the pairs that these form.  Each micro-batch
appends those additions as one row per cohort and pair, so every co-occurrence
is counted once however late its lines arrive, and earlier lines are not read
again.  A micro-batch that is replayed after a failure counts once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketnet.functions import metrics
from basketnet.operators.baskets import usable_lines
from basketnet.operators.rules import RULE_COLUMNS, attach_item_counts, filter_rules, rule_metrics
from basketnet.session import checkpoint_dir, ship_with_tasks, stable_output
from basketnet.streaming._common import landing_stream, read_epochs, run_available, write_epoch

ship_with_tasks(__name__)

ADDITIONS = "cohort string, item_a string, item_b string"


def additions(key: tuple, lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new lines add to a prescription: (null, null) for itself, (item, null) and (item_a, item_b)."""
    known = list(state.get[0]) if state.exists else []
    rows = [] if known else [(None, None)]
    for item in sorted({item for part in lines for item in part["item"]} - set(known)):
        rows.append((item, None))
        rows += [(min(item, other), max(item, other)) for other in known]
        known.append(item)
    state.update((known,))
    yield pd.DataFrame([(key[0], a, b) for a, b in rows], columns=["cohort", "item_a", "item_b"], dtype=object)


def rules_from_state(
    spark: SparkSession, root: str, min_support: float = 0.005, min_confidence: float = 0.2, min_lift: float = 1.0
) -> DataFrame:
    """The current joint-support rules from the stored additions."""
    added = read_epochs(spark, root)
    if added is None:
        added = spark.createDataFrame([], f"{ADDITIONS}, n long")
    counts = added.groupBy("cohort", "item_a", "item_b").agg(F.sum("n").alias("n"))
    totals = counts.where("item_a is null").select("cohort", F.col("n").alias("n_transactions"))
    items = counts.where("item_a is not null and item_b is null")
    freqs = items.select("cohort", F.col("item_a").alias("item"), F.col("n").alias("count")).join(totals, "cohort")
    pairs = counts.where("item_b is not null").withColumnRenamed("n", "pair_count")
    counted = attach_item_counts(pairs, freqs, ["cohort"])
    counted = counted.filter(F.col("pair_count") >= metrics.min_count(min_support, "n_transactions"))
    return filter_rules(rule_metrics(counted, ["cohort"]), min_confidence, min_lift).select("cohort", *RULE_COLUMNS)


def stream_basket_rules(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream rx_lines from ``data_dir``, keep pair counts current, return the rules (0.5 %, 20 %, lift 1)."""
    checkpoint_dir(spark)
    out = out or stable_output(spark, "stream_basket_rules", data_dir)
    root = os.path.join(out, "additions")
    lines = usable_lines(landing_stream(spark, data_dir, "rx_lines")).filter(F.col("cohort").isNotNull())
    added = (
        lines.select("cohort", "rx_id", "item")
        .groupBy("cohort", "rx_id")
        .applyInPandasWithState(additions, ADDITIONS, "items array<string>", "append", GroupStateTimeout.NoTimeout)
    )

    def fold(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy("cohort", "item_a", "item_b").agg(F.count(F.lit(1)).alias("n")), root, epoch)

    run_available(added, fold, os.path.join(out, "checkpoint"))
    return rules_from_state(spark, root)
