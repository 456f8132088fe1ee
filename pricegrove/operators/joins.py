"""Skew-aware joins from a large fact table to a dimension table with one or a few rows per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats
from pricegrove.session import BROADCAST_BYTES, get_shuffle_partitions

# A stream's keys cannot be counted in advance, so assume that any key may hold up to this fraction of the rows.
_STREAM_KEY_SHARE = 1 / 3


def skew_aware_join(
    fact_df: DataFrame,
    dim: DataFrame | Staged,
    join_keys: Sequence[str],
    how: str = "left",
    fact_count: str | None = None,
) -> DataFrame:
    """Join ``dim`` to ``fact_df`` (``left`` or ``inner``) without sending all rows of a hot key to one task.

    Dimension tables of pairs, categories or files grow with the data, so ``dim`` is measured first and broadcast
    if it is small enough. Otherwise, if its hot keys cover most fact rows, those keys are still broadcast and only
    the remaining fact rows are shuffled. ``fact_count`` may name a column of ``dim`` with the fact row count per key.
    """
    join_keys = list(join_keys)
    broadcast_limit = BROADCAST_BYTES.of(fact_df.sparkSession)
    if isinstance(dim, Staged):
        # Measure again if over the limit: a subset of a large table may be small enough to broadcast.
        staged_dim = (
            dim if dim.size <= broadcast_limit else checkpoint_with_stats(dim.frame)
        )
    else:
        staged_dim = checkpoint_with_stats(dim)
    if staged_dim.size <= broadcast_limit:
        return fact_df.join(F.broadcast(staged_dim.frame), join_keys, how)
    if fact_df.isStreaming:
        num_salts = math.ceil(
            _STREAM_KEY_SHARE * get_shuffle_partitions(fact_df.sparkSession)
        )
        return _join_with_salt(
            fact_df, staged_dim.frame, join_keys, how, F.lit(num_salts)
        )

    key_counts_df, total_rows = _count_facts_per_key(
        fact_df, staged_dim.frame, join_keys, fact_count
    )
    # At the average dimension row size, the keys above this threshold fill less than half the broadcast limit.
    is_hot_key = (
        F.col("_facts") * (broadcast_limit * staged_dim.rows / staged_dim.size / 2)
        > total_rows
    )
    if (
        broadcast_limit
        and 2 * _sum_fact_counts(key_counts_df.where(is_hot_key)) > total_rows
    ):
        hot_dim = checkpoint_with_stats(
            staged_dim.frame.join(key_counts_df.where(is_hot_key), join_keys, "semi")
        )
        if hot_dim.size <= broadcast_limit:
            cold_fact_df = fact_df.join(
                F.broadcast(hot_dim.frame.select(join_keys)), join_keys, "anti"
            )
            cold_joined_df = _salted_join_by_counts(
                cold_fact_df,
                staged_dim.frame,
                join_keys,
                how,
                key_counts_df,
                total_rows,
            )
            return fact_df.join(F.broadcast(hot_dim.frame), join_keys).unionByName(
                cold_joined_df
            )
    return _salted_join_by_counts(
        fact_df, staged_dim.frame, join_keys, how, key_counts_df, total_rows
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str,
    fact_count: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts only the keys with more fact rows than an average partition.

    If ``dim_df`` is materialised and has the fact row count per key, name that column in ``fact_count``
    to avoid recounting.
    """
    return _salted_join_by_counts(
        fact_df,
        dim_df,
        join_keys,
        how,
        *_count_facts_per_key(fact_df, dim_df, join_keys, fact_count)
    )


def _count_facts_per_key(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: list[str], fact_count: str | None
) -> tuple[DataFrame, int]:
    if fact_count:
        key_counts_df = dim_df.select(*join_keys, F.col(fact_count).alias("_facts"))
    else:
        key_counts_df = checkpoint(
            fact_df.groupBy(join_keys).agg(F.count("*").alias("_facts"))
        )
    return key_counts_df, _sum_fact_counts(key_counts_df)


def _sum_fact_counts(key_counts_df: DataFrame) -> int:
    return key_counts_df.agg(F.sum("_facts")).first()[0] or 0


def _salted_join_by_counts(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str,
    key_counts_df: DataFrame,
    total_rows: int,
) -> DataFrame:
    rows_per_partition = total_rows // get_shuffle_partitions(fact_df.sparkSession) + 1
    # There are always fewer hot keys than shuffle partitions, which bounds the size of this broadcast.
    hot_keys_df = F.broadcast(
        key_counts_df.where(F.col("_facts") > rows_per_partition).select(
            *join_keys,
            F.ceil(F.col("_facts") / rows_per_partition).cast("int").alias("_pieces")
        )
    )
    tagged_fact_df = fact_df.join(hot_keys_df, join_keys, "left")
    tagged_dim_df = dim_df.join(hot_keys_df, join_keys, "left")
    return _join_with_salt(
        tagged_fact_df, tagged_dim_df, join_keys, how, F.coalesce("_pieces", F.lit(1))
    )


def _join_with_salt(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    """Replicate each dimension row for every salt of its key, assign each fact row one salt, and join.

    The salt is derived from the input partition id, so a retried task assigns the same salt.
    """
    salted_fact_df = fact_df.withColumn(
        "_salt", F.spark_partition_id() % num_salts
    ).drop("_pieces")
    replicated_dim_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_pieces")
    return salted_fact_df.join(
        replicated_dim_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
