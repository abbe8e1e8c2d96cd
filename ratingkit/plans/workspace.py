"""Where jobs write their tables, and lineage cuts.

Jobs write under a shared folder that every executor can reach. It is taken from the
session: ``spark.ratingkit.output.dir`` when set, else a ``ratingkit`` folder inside the
session's checkpoint directory (``spark.checkpoint.dir``). Only a local-mode session
with neither setting gets a fresh temporary folder; on a cluster that is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.ratingkit.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a local temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ratingkit jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingkit-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ratingkit"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, table: str, source: str) -> str:
    """The folder of a table that is kept from run to run, one for each folder of input tables."""
    return f"{output_root(spark)}/{table}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint directory and return a frame reading it.

    Used by iterative jobs so that each step's plan starts from stored data: the plan
    stays short and a lost executor recomputes only the current step.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
