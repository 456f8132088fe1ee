"""Train, validation and test splits and cross-validation folds.

Assignment is based on a seeded hash of the row's key rather than its position, so it is deterministic
across runs, partitionings and task retries.
"""

import bisect
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrove.operators.ranking import with_row_numbers

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_PERCENT, VALIDATION_PERCENT = 70, 15

_BUCKET_BITS = 12


def with_split(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column with an approximate 70/15/15 ratio. Assignments stay stable as the table grows."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    split = (
        F.when(bucket < TRAIN_PERCENT, TRAIN)
        .when(bucket < TRAIN_PERCENT + VALIDATION_PERCENT, VALIDATION)
        .otherwise(TEST)
    )
    return rows.withColumn("split", split)


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return rows.where(F.col("split").isin(*splits))


def with_exact_split(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add a ``split`` column with exact sizes: a 30 percent holdout, half of it for test, both rounded up.

    ``key`` must be a unique integer column. The input is scanned three times and never shuffled.
    """
    random_order = _RandomOrder(rows, key, f"split:{seed}")
    train_size = random_order.size * TRAIN_PERCENT // 100
    validation_size = (random_order.size - train_size) // 2
    split_index = random_order.section([train_size, train_size + validation_size])
    return rows.withColumn(
        "split", F.get(F.lit([TRAIN, VALIDATION, TEST]), split_index)
    )


def with_folds(
    rows: DataFrame, key: str, fold_counts: dict[str, int], seed: int = SEED
) -> DataFrame:
    """Add a 0-based fold index column for each entry in ``fold_counts``, such as ``{"fold": 4}``.

    Folds are equal in size, except that the remainder is distributed over the first ones. ``key`` must
    be a unique integer column. The input is scanned three times and never shuffled.
    """
    random_order = _RandomOrder(rows, key, f"fold:{seed}")
    fold_exprs = {}
    for name, num_folds in fold_counts.items():
        fold_size, remainder = divmod(random_order.size, num_folds)
        fold_exprs[name] = random_order.section(
            [fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)]
        )
    return rows.withColumns(fold_exprs)


def compute_split_shares(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``share_pct`` of each non-empty split."""
    split_counts_df = rows.groupBy("split").agg(F.count("*").alias("row_count"))
    # The unpartitioned window is safe because there is only one row per split.
    return split_counts_df.withColumn(
        "share_pct",
        100 * F.col("row_count") / F.sum("row_count").over(Window.partitionBy()),
    )


class _RandomOrder:
    """An ordering of rows by a seeded key hash that can be split at exact positions without a global sort.

    The hash is one-to-one on 64-bit keys, so there are no ties. A histogram of its leading bits
    identifies the small bucket that contains each position, and only those buckets are ranked.
    """

    def __init__(self, rows: DataFrame, key: str, salt: str):
        self._hash = F.xxhash64(F.lit(salt), F.col(key).cast("bigint"))
        bucket = F.shiftright(self._hash, 64 - _BUCKET_BITS)
        self._hashes = rows.select(self._hash.alias("hash"), bucket.alias("bucket"))
        bucket_counts = sorted(self._hashes.groupBy("bucket").count().collect())
        self._buckets = [row["bucket"] for row in bucket_counts]
        self._starts = list(
            itertools.accumulate((row["count"] for row in bucket_counts), initial=0)
        )
        self.size = self._starts[-1]

    def section(self, split_points: Sequence[int]) -> Column:
        """Return each row's 0-based section index, given the start position of every section after the first."""
        boundaries = [
            self._locate(position) for position in split_points if position < self.size
        ]
        if not boundaries:
            return F.lit(0)
        candidates_df = self._hashes.where(
            F.col("bucket").isin([bucket for bucket, _ in boundaries])
        )
        ranked_df = with_row_numbers(candidates_df, ["bucket"], ["hash"], "number")
        is_boundary = F.concat_ws(":", "bucket", "number").isin(
            [f"{bucket}:{rank}" for bucket, rank in boundaries]
        )
        boundary_hashes = {
            (row.bucket, row.number): row.hash
            for row in ranked_df.where(is_boundary).collect()
        }
        return sum(
            (self._hash >= boundary_hashes[boundary]).cast("int")
            for boundary in boundaries
        )

    def _locate(self, position: int) -> tuple[int, int]:
        index = bisect.bisect_right(self._starts, position) - 1
        return self._buckets[index], position - self._starts[index] + 1
