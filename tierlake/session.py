"""Session settings and per-run working folders.

The library never changes the caller's session.  ``build_session`` is a
convenience for scripts and tests that want the settings the jobs were tuned
with; ``workspace`` hands out a fresh folder for jobs that write files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed join partitions and coalesces the
# small shuffle partitions of the dimension-sized results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (one row per day, week x product, day x product)
    # lives in RocksDB on local disk with changelog checkpoints, not on the
    # JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tierlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with ``RECOMMENDED_CONF`` applied.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target scale; on a laptop use the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output files put them under this folder,
    which on a cluster must be storage that every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a local folder is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs that write"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tierlake/{purpose}-{uuid.uuid4().hex[:12]}"
