"""Helpers for reading and writing binary files on shared storage from Spark tasks.

Each task attempt writes to a unique file name and reports it in its output rows. Spark commits the output of only one
attempt, so the resulting manifest lists only complete files, and partial files from lost executors are never read.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from pricegrove.sources.files import exists, qualify_path, get_task_filesystem


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI for a new output folder. Raises FileExistsError if it already exists."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    return qualify_path(spark, folder)


def task_attempt_file_name() -> str:
    """Return a file name unique to the current task attempt."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = get_task_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for reading byte ranges."""
    filesystem, path = get_task_filesystem(uri)
    return filesystem.open_input_file(path)
