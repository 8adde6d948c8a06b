"""Spark session defaults and the shared folder used for stored tables."""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # tables bucketed by pageview id need no shuffle for joins on pageview id and day
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "readership", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on.

    The reports compute calendar dates from UTC timestamps, so the session zone is UTC.
    Adaptive execution stays on so that shuffle partitions are coalesced and skewed
    join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    It is read from ``spark.checkpoint.dir``. When a local session has none, a fresh
    folder is made and set as the checkpoint folder of this session; a cluster session
    without one is an error, since executors cannot share a folder of the driver machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="readership-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", path)
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def store_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of the stored table ``name`` built from the sources under ``root``.

    Tables built from different source folders, or by different library versions, never
    share a location, so a resumed backfill only sees partitions written from the same
    inputs by the same code.
    """
    from readership import __version__
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/readership-store/v{__version__}/{tag}/{name}"
