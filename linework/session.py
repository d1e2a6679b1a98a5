"""Session settings and shared folders.

Jobs that write intermediate or final files put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to
every executor.  Only a local-mode session, where one disk serves every
task, gets a temporary folder of its own when none is named.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is planned for: adaptive execution with
# skew-join splitting, and UTC session time so timestamp_ntz values are
# never shifted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task: input splits and post-shuffle partitions.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int,
               target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes`` on ``cores``.

    Shuffles start with enough partitions that each holds about
    ``target_bytes`` (never fewer than twice the cores), and adaptive
    execution merges the small ones back to that size, so a partition fits
    in an executor's memory share and spills rarely.
    """
    shuffle = max(2 * cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_bytes),
    }


def build_session(master: str | None = None, app_name: str = "linework",
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    With ``input_bytes`` and ``cores`` the partition settings of
    :func:`scale_conf` are added.  ``conf`` entries override everything;
    pass ``spark.checkpoint.dir`` there on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if input_bytes and cores:
        settings.update(scale_conf(input_bytes, cores))
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_parts(spark: SparkSession) -> int:
    """Number of output parts where the caller leaves it open."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the running context (``setCheckpointDir``) or, failing that,
    from ``spark.checkpoint.dir``.  Only a local-mode session without either
    gets a fresh folder of its own.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory and spark.sparkContext.master.startswith("local"):
            # A single-machine session: its own disk is shared by every task.
            directory = tempfile.mkdtemp(prefix="linework-")
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every "
            "executor can reach before running jobs that write files")
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
