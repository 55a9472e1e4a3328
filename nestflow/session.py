"""Spark settings the jobs are written for, sized for a cluster.

``settings(cores)`` returns configuration to pass to ``SparkSession.builder``; nothing here
changes a running session behind the caller's back.

* Adaptive execution re-plans joins at run time, coalesces small shuffle partitions and splits
  skewed ones, so a hot account or lookup id does not leave one task with most of a join.
* Shuffle partitions start at a few per core and are coalesced to ~128 MB each; scans split files
  at 128 MB, so partitions fit executor memory at any data size.
* The session time zone is UTC: message timestamps are written in UTC.
* Streaming state lives in RocksDB, so per-account running state can exceed executor memory.
* Checkpoint files of intermediate results are cleaned up once no longer referenced.
"""

from __future__ import annotations


def settings(cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 3 * cores)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.showConsoleProgress": "false",
        # checkpointed intermediate results are removed once nothing refers to them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def builder(cores: int, checkpoint_dir: str | None = None, master: str | None = None):
    """A ``SparkSession.builder`` carrying :func:`settings`."""
    from pyspark.sql import SparkSession
    b = SparkSession.builder
    if master:
        b = b.master(master)
    for k, v in settings(cores, checkpoint_dir).items():
        b = b.config(k, v)
    return b
