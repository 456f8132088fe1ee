"""Blocks of binned rows that are cached between the Spark jobs of a fit, and helpers to process them.

The library is pickled by value for the workers, so every serialized object includes its class definition.
Data that is cached or sent with every job therefore uses only plain tuples and arrays.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.binning import Quantizer, Tree
from pricegrove.models.arrays import coalesce_batches, to_matrix, to_numeric_array

# The JVM stores blocks as bytes at any storage level, but this level skips compression.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_BLOCK_ROWS = 100_000
# All of a node's rows may fall in one range. Assigning several ranges to each partition reduces skew.
_RANGES_PER_PARTITION = 3
_COLLECTED_OBJECTS = 20_000


class Block(NamedTuple):
    """One bin array per feature, stored as offsets from the block minimum ``lowest``, ranging up to ``highest``.

    Narrow ranges have three benefits: bins fit in one byte, histograms are small, and many split conditions
    are constant across the block.
    """

    lines: tuple[np.ndarray, ...]
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> "Block":
        """Build a block from a bin matrix of shape (rows, features)."""
        min_bins = bins.min(axis=0)
        max_offsets = np.ptp(bins, axis=0).astype(np.intp)
        bin_columns = (
            col.astype(np.min_scalar_type(bound))
            for col, bound in zip((bins - min_bins).T, max_offsets)
        )
        return cls(tuple(bin_columns), min_bins, max_offsets)

    def predict(self, tree: Tree) -> np.ndarray:
        return tree._replace(cut=tree.cut - self.lowest.take(tree.feature)).predict(
            self.lines, self.highest
        )


def build_block_rdd(
    rows: DataFrame, quantizer: Quantizer, num_partitions: int, columns: Sequence[str]
) -> RDD:
    """Build an RDD of tuples: the ``Block`` fields for ``bins``, then one array per numeric column in ``columns``.

    Rows are range-partitioned, first by the feature with the most bins, so each of its bins spans few partitions.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _BLOCK_ROWS):
            block = tuple(Block.of(to_matrix(chunk["bins"]))), *(
                to_numeric_array(chunk[name]) for name in columns
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    sort_cols = [
        *(
            F.col("bins")[idx]
            for idx in np.roll(quantizer.bin_counts.argsort(), 1).tolist()
        ),
        columns[0],
    ]
    num_ranges = num_partitions * min(
        math.ceil(quantizer.rows / num_partitions / _BLOCK_ROWS), _RANGES_PER_PARTITION
    )
    return (
        rows.select("bins", *columns)
        .repartitionByRange(num_ranges, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(serialize_blocks, "block binary")
        .withColumn("range", F.spark_partition_id())
        .repartitionById(num_partitions, "range")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def broadcast_partial(context: SparkContext, function: Callable, *args) -> Callable:
    """Like ``partial``, but broadcast the function once, because pickling it takes longer than a short job."""
    broadcast_fn = _broadcast_function(context, function)
    return lambda last_arg: broadcast_fn.value(*args, last_arg)


@lru_cache(maxsize=8)
def _broadcast_function(context: SparkContext, function: Callable) -> Broadcast:
    return context.broadcast(
        _CallOnUnpickle(
            pickle.loads, cloudpickle.dumps(_CallOnUnpickle(_install, function))
        )
    )


class _CallOnUnpickle:
    """A deferred call that unpickles to the result of ``function(*args)``."""

    def __init__(self, function: Callable, *args):
        self._call = function, args

    def __reduce__(self) -> tuple:
        return self._call


def _install(function: Callable) -> Callable:
    # Workers run garbage collection after every task. Freezing avoids rescanning all imported modules each time.
    if len(gc.get_objects()) > _COLLECTED_OBJECTS:
        gc.freeze()
    # Freeing one large allocation makes glibc reuse freed memory for later arrays instead of mapping new pages.
    np.empty(30 << 20, np.uint8)
    return function
