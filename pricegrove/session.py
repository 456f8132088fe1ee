"""Spark session setup, configurable size thresholds and the shared directory for intermediate data."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size at which an operator switches strategy. Exceeding it never drops rows or skips cases."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = SizeThreshold("spark.pricegrove.broadcastBytes", 64 << 20)
SLICE_ROWS = SizeThreshold("spark.pricegrove.sliceRows", 1_000_000)
PARTITION_BYTES = SizeThreshold("spark.pricegrove.partitionBytes", 192 << 20)
MODEL_BYTES = SizeThreshold("spark.pricegrove.modelBytes", 128 << 20)
TASK_ROWS = SizeThreshold("spark.pricegrove.taskRows", 1_000_000)
SINGLE_FIT_ROWS = SizeThreshold("spark.pricegrove.singleFitRows", 0)

MAX_CONCURRENT_STEPS = 8
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    app_name: str = "pricegrove", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session for the library's jobs; the master and resources come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs repeat the same steps; these two settings keep the generated code cached so it compiles only once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession, fallback: str | None = None) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without the setting, ``fallback`` serves. Only a session that runs on a single machine may lack both.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or fallback
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="pricegrove-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for the outputs of one job run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def arrow_batches_within(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches to about ``size`` bytes for all jobs the session starts while the context is active."""
    previous_size = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_size)


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps in a thread pool so small jobs don't leave cores idle, and return results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
