"""Checkpoint intermediate results to avoid recomputation and survive executor loss, and measure their size."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pricegrove.session import PARTITION_BYTES, get_shared_folder, get_task_slots


@dataclass(frozen=True)
class Staged:
    """A checkpointed DataFrame with its row count and size in bytes.

    After filtering rows or selecting a subset of columns, the statistics are upper bounds.
    """

    frame: DataFrame
    rows: int
    size: int

    def where(self, condition: Column) -> "Staged":
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: Column | str) -> "Staged":
        return replace(self, frame=self.frame.select(*columns))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared checkpoint directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_stats(df: DataFrame) -> Staged:
    """Checkpoint a DataFrame and collect its row count and estimated size in the same pass."""
    row_size = sum(
        map(_variable_width_bytes, df.schema),
        F.lit(16 * len(df.columns)).cast("bigint"),
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, F.count("*").alias("rows"), F.sum(row_size).alias("size")
        )
    )
    metrics = observation.get
    return Staged(checkpointed_df, metrics["rows"], metrics["size"] or 0)


def repartition_for_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small scan or checkpoint by a unique key so that expensive per-row work uses every core.

    Input that already has at least one partition per core, as any large input does, is returned unchanged.
    """
    task_slots = get_task_slots(df.sparkSession)
    return (
        df.repartition(task_slots, *key_cols)
        if df.rdd.getNumPartitions() < task_slots
        else df
    )


def repartition_by_size(df: DataFrame, *key_cols: str) -> DataFrame:
    """Like ``repartition_for_parallelism``, but also account for the uncompressed size of a numeric table.

    Its files may decompress to far more data than one task should hold.
    """
    required_partitions = estimate_partition_count(
        df.sparkSession, df.count() * 16 * len(df.columns)
    )
    min_partitions = max(df.rdd.getNumPartitions(), get_task_slots(df.sparkSession))
    return (
        df.repartition(required_partitions, *key_cols)
        if required_partitions > min_partitions
        else repartition_for_parallelism(df, *key_cols)
    )


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the partition count for ``size_bytes``, rounded up to a multiple of the task slots if it exceeds them."""
    required_partitions = math.ceil(size_bytes / PARTITION_BYTES.of(spark))
    task_slots = get_task_slots(spark)
    return (
        required_partitions
        if required_partitions <= task_slots
        else task_slots * math.ceil(required_partitions / task_slots)
    )


def _variable_width_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return 0
