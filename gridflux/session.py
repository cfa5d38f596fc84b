"""Session settings and the shared work folder used for outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "gridflux.work.dir"


def use_utc(spark: SparkSession) -> None:
    """All buckets, dates and hours in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and quarantines.

    Order of preference: ``gridflux.work.dir``, then the cluster's
    ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    When none is set and Spark runs in local mode, a private folder is created
    and registered as the checkpoint directory. On a cluster an unset folder is
    an error: a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or gridflux.work.dir) to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="gridflux-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs a checkpoint directory."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def materialize(df):
    """Cut a long lineage that is reused several times: write ``df`` to the checkpoint
    directory (shared storage on a cluster) and continue from the written copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the work root."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
