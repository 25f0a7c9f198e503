"""Cluster utilities for shared scratch space, checkpointing and parallelism."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Minimum size of the input splits Spark creates from a file.
_MIN_SPLIT_BYTES = 4 * 1024**2
# Cap Arrow batches: a row may hold a whole file, and a Python worker uses several times the
# batch size in memory.
_ARROW_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_shared_dir_lock = threading.Lock()
_settings_lock = threading.Lock()
_setting_ref_counts = Counter()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    with _shared_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(_get_local_fallback_dir(sc.master))
        return sc.getCheckpointDir()


def _get_local_fallback_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="wattledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss.

    Arrow batches sent to Python workers are capped at a few megabytes, without splitting rows,
    unless the session sets its own limit.
    """
    get_shared_dir(rows.sparkSession)
    with default_setting(rows.sparkSession, *_ARROW_BATCH_LIMIT_CONF):
        return rows.checkpoint()


def materialize_observing(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a default for an unset Spark config key until the last thread exits the context."""
    with _settings_lock:
        if (
            uses_default := (spark, name) in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if uses_default:
            with _settings_lock:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the larger of shuffle partitions and cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for `rows`, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores; return larger scans unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = planned_bytes(df) < cores * _MIN_SPLIT_BYTES
    return (
        df.repartition(cores, key) if is_small and len(df.inputFiles()) < cores else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
