"""Session construction and shared storage locations.

Jobs never hard-code storage: checkpoints and outputs live below the folder
the cluster names in ``spark.checkpoint.dir`` (or one given explicitly with
``tracelens.output.dir``).  Only a local-mode session without either setting
gets a private scratch folder, which keeps tests and laptop runs working.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tracelens.output.dir"


def build_session(app_name: str = "tracelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  partition_bytes: str = "256m") -> SparkSession:
    """Return a session with the settings the analyses are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions towards
    ``partition_bytes``, splits skewed join partitions, and turns a join into a
    broadcast only after measuring the smaller side at run time.  Scans split
    files into ``partition_bytes`` pieces.  On a cluster, set
    ``shuffle_partitions`` to a generous upper bound (for example a few times
    the total cores); adaptive execution reduces it per stage.  The session
    time zone is UTC because trace times are microseconds from a fixed origin.
    Checkpoints written by iterative jobs are removed by Spark once no longer
    referenced.  The web UI is off for batch jobs.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", partition_bytes)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``.  When neither
    is set and the session runs in local mode, a fresh private folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not conf:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tracelens jobs")
        conf = tempfile.mkdtemp(prefix="tracelens-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write results when no output folder is given."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tracelens-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``.

    Each run gets its own folder, so a job never removes output it did not
    create itself in the same run.
    """
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
