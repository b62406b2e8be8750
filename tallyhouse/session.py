"""Session helpers: sensible defaults and the shared scratch location."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Keeps the state of streams on disk, not in executor memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def get_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster the setting must exist (every executor has to reach it). In
    local mode, when nothing is configured, a fresh temporary folder is used so
    tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tallyhouse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, data_dir: str, label: str) -> str:
    """The folder of one stored table for ``data_dir``.

    It lies under ``spark.tallyhouse.storageDir``, where later applications find
    it again. Without that setting it lies under the checkpoint folder and lasts
    as long as the application.
    """
    root = spark.conf.get("spark.tallyhouse.storageDir", None) or f"{checkpoint_root(spark).rstrip('/')}/tallyhouse"
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{label}-{source}"


def run_together(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Run independent jobs at the same time, so that small ones share the cluster; their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
