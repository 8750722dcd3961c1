"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every fleetops job relies on.  Timestamps are UTC microseconds, so
# hour truncation and window alignment must happen in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings fleetops needs to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "fleetops", **conf) -> SparkSession:
    """Create (or reuse) a session with fleetops' settings and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts all live below it, so
    that they survive the loss of any executor.  A session without the
    setting gets an error, never a silent machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: fleetops writes its tables and stream "
            "checkpoints to that shared folder"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *scope: str) -> str:
    """A stable folder for one job over one input scope (for example a table root).

    The same job over the same inputs maps to the same folder, so a rerun
    replaces its earlier output and a restarted stream resumes from its
    checkpoint.
    """
    digest = hashlib.sha1("\x1f".join(scope).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/fleetops/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{checkpoint_root(spark)}/fleetops/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/fleetops/lineage")


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared folder, computed once.

    ``DataFrame.checkpoint`` runs the plan once to count and again to write
    the files; persisting first lets the write read the computed blocks.
    The blocks are released once the files exist, and later reads use the
    files, which survive the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint()
    held.unpersist()
    return out
