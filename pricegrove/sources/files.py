"""Filesystem helpers that work on any storage Spark can access."""

import re
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pricegrove.session import run_concurrently


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a path or glob, in sorted order."""
    path, filesystem = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob."""
    path, filesystem = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def qualify_path(spark: SparkSession, name: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    path, filesystem = _resolve_hadoop_path(spark, name)
    return filesystem.makeQualified(path).toString()


def create_marker(spark: SparkSession, name: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    path, filesystem = _resolve_hadoop_path(spark, name)
    filesystem.create(path, False).close()


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails rather than overwriting an existing table."""
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(tables: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``output_dir/<name>``."""
    write_tasks = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, write_tasks),
        )
    )


def get_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for accessing a fully qualified URI from within a task."""
    # Hadoop does not URL-encode local paths, and uses its own S3 schemes (s3a, s3n).
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _resolve_hadoop_path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
