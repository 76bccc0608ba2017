"""Spark session setup, shared scratch storage and parallel execution of independent writes."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution (AQE) renders the full plan for the Spark UI after every stage, even with the UI off.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A fan-out task can output dozens of times its input, so spread even small inputs across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # One sync generates several hundred classes, many of them identical. Caching them avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The streaming queries never evict keys, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording Python call sites costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes. Rows of codes and small numbers expand about 15x when sorted or grouped,
# so with Spark's defaults a single task can hold gigabytes, especially the one processing the largest quote.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM does not JIT-compile larger methods. One that both ranks and decodes terms would run interpreted per row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Half the target task size, because rows take more bytes in a shuffle than in Parquet.
INPUT_BYTES_PER_PARTITION = 8 * 2**20

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The last value set by ``configure_shuffle_partitions``, used to distinguish it from a user-configured value.
_CHOSEN_PARTITIONS = "spark.pricebook.chosenPartitions"
_partitions_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pricebook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    configure_task_sizes(spark)
    return spark


def configure_task_sizes(spark: SparkSession) -> None:
    """Apply any ``TASK_SIZES`` settings not already configured. They are never reverted, because evaluation is lazy."""
    for name, value in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to ``input_bytes``, unless it was configured explicitly.

    AQE coalesces small partitions but splits only skewed ones, so with a fixed count the rows that each task sorts
    or groups grow with the table. The count only increases and is never reverted, because evaluation is lazy.
    """
    with _partitions_lock:
        previous_partitions = spark.conf.get(_CHOSEN_PARTITIONS, None)
        if spark.conf.get(_INITIAL_PARTITIONS, None) not in (None, previous_partitions):
            return
        default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        required_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
        if previous_partitions or required_partitions > default_partitions:
            for name in (_INITIAL_PARTITIONS, _CHOSEN_PARTITIONS):
                spark.conf.set(
                    name,
                    max(
                        default_partitions,
                        required_partitions,
                        int(previous_partitions or 0),
                    ),
                )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as the query finishes.

    Otherwise they remain until driver garbage collection, so a job with many writes may accumulate all of them.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pricebook-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/pricebook-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that none waits on another's straggler tasks.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
