"""Session helpers: a local session for scripts and tests, and shared folders.

Jobs that cut lineage or keep state write under the folder that the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a private temporary folder, so tests and laptop runs work without
configuration; a cluster session without it is an error.
"""

from __future__ import annotations

import hashlib
import os
import sys
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "basketnet.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "basketnet") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketnet-ckpt-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs: ``basketnet.output.dir`` if set, else ``outputs`` in ``spark.checkpoint.dir``.

    Both are the same in every session, so later sessions find what earlier
    ones stored.  Only a local session without either gets a folder that ends
    with it.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "outputs")
    return os.path.join(base, *parts)


def stable_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """The output folder of ``job`` for one input folder, the same on every run."""
    return output_dir(spark, job, hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12])


def ship_with_tasks(module_name: str) -> None:
    """Serialize the functions of a module by value when Python tasks use them.

    Executors then run grouped-map functions without having this package
    installed; only the standard library and pandas must be present there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
