"""Session settings and shared work folders.

Jobs that must write intermediate or output data (checkpoints, stream
progress, snapshot tables) put it under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so
work written there survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings tuned for large inputs: adaptive execution re-plans joins and
# partition counts at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Post-shuffle partitions are coalesced towards this size at runtime, and
    # a join partition several times larger than the median is split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Streaming state (seen games and payloads) lives in RocksDB, off the JVM
    # heap, and is snapshotted into each query's checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Bytes of input per shuffle partition when sizing shuffles for a dataset.
BYTES_PER_SHUFFLE_PARTITION = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int, ceiling: int = 200_000) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about 256 MB each,
    at least two per core, so partitions fit executor memory without spilling
    and adaptive execution can still coalesce the small ones."""
    wanted = -(-input_bytes // BYTES_PER_SHUFFLE_PARTITION)
    return int(max(2 * cores, min(wanted, ceiling)))


def build_session(master: str | None = None, app_name: str = "moundkit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (shared
    storage); a machine-local folder is only chosen for local-mode sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running moundkit jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moundkit-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared base folder for job outputs: the configured checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


# Work folders of this process that are still there.
_made: list[str] = []


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    ensure_checkpoint_dir(spark)
    _made.append(f"{work_root(spark)}/moundkit/{label}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` gave out in this process; any other path is an error."""
    _made.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_work_dirs(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that are made within the block when it ends.

    For a step that writes its result to a folder made before: nothing reads
    the others any more. One such block runs at a time.
    """
    before = set(_made)
    try:
        yield
    finally:
        for path in [path for path in _made if path not in before]:
            remove_work_dir(spark, path)
