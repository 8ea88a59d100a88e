"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.clinic_warehouse.root"
# What one task reads. Spark's own sizes suit wide rows; of the narrow, well packed rows of
# these tables they hold so many that a task's aggregates and sorts take gigabytes.
TASK_INPUT = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Bytes of a stored table for which a shuffle gets a partition of its own.
SHUFFLED_BYTES = 2 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Timestamps are zone-less wall-clock values, so the session zone is UTC.
    ANSI mode stays on (the Spark default), so overflow raises instead of
    wrapping. Adaptive execution re-plans joins from measured sizes and splits
    skewed partitions. Larger tables get more tasks rather than larger ones,
    unless the session has sizes of its own.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for setting, size in TASK_INPUT.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)
    ensure_checkpoint_dir(spark)
    return spark


def size_shuffles(spark: SparkSession, table: str) -> None:
    """Let shuffles start from enough partitions for the stored ``table``, so that larger tables get more tasks.

    Adaptive execution merges the partitions of smaller shuffles. A higher number in the session stays.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(path) or ())
    wanted = size // SHUFFLED_BYTES
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be shared by all executors.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder; a cluster session without one
    is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinic-warehouse-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder under which query runs write their tables.

    ``spark.clinic_warehouse.root`` if set, else a folder beside the
    checkpoint folder.
    """
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/clinic_warehouse"


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a named job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
