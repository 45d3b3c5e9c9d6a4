"""Session construction and the shared work folder.

Jobs that write intermediate tables, checkpoints or streaming progress put
them under the folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; only a local session without it gets a
fresh private folder, because on a cluster a machine-local folder would not
be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that join strategies, partition counts and skewed join
    partitions are decided from runtime sizes; the UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per task for scans and shuffle partitions: large enough to
# keep task overhead small, small enough to sort and aggregate in memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, executor_cores: int = 4, executors: int = 1000,
                     target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes``.

    Scans split into ``target_bytes`` tasks; the initial shuffle width
    covers the input at that size (at least two waves of the cluster's
    cores) and AQE coalesces small partitions and splits skewed ones at
    runtime.  Broadcast joins stay limited to small, runtime-measured sides.
    """
    cores = executor_cores * executors
    partitions = max(2 * cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and stream state.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets one private folder per application; any other
    session must be configured, since executors on other machines could not
    see a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
        _LOCAL_WORK_DIRS[app_id] = path
    return _LOCAL_WORK_DIRS[app_id]


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never reused folder under the work folder for one run's output.

    Each run writes to its own folder, so a failed or repeated run never
    removes or half-overwrites what an earlier run published.
    """
    return "/".join([work_dir(spark), *parts, "run-" + uuid.uuid4().hex[:12]])
