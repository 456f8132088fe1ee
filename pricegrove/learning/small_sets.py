"""Fit models on small training sets in parallel, one model per task.

Distributed boosting runs one Spark job per level of the trees grown in lockstep: 48,000 jobs for the default search,
regardless of the row count. For sets measured to be small, Spark therefore parallelizes over models instead of rows.
Both paths use the same split rule: each node splits at the best of all bin edges.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.binning import TrainingSets, Tree
from pricegrove.learning.histograms import (
    BinCodes,
    find_best_splits,
    dense_histogram,
    running_amounts,
    cumulative_histogram,
)
from pricegrove.models.arrays import to_matrix, to_numeric_array, take_unchecked
from pricegrove.session import SizeThreshold

# Each level is aggregated in chunks of whole nodes that fit in the CPU cache. A chunk holds about
# _STRETCH_ROWS rows, with every _BINS_PER_ROW histogram bins counting as one extra row.
_STRETCH_ROWS, _BINS_PER_ROW = 16_000, 8
# Interval, in levels, at which each node's binned rows are made contiguous, also for cache locality.
_LEVELS_PER_GATHER = 5


class LocalSample(NamedTuple):
    """A task-local subset of a training set, sorted by key."""

    key: np.ndarray
    actual: np.ndarray
    label: np.ndarray
    bins: np.ndarray


def all_within_row_limit(training_sets: TrainingSets, limit: SizeThreshold) -> bool:
    """Return whether every set's training row count is within the limit."""
    return max(quantizer.rows for quantizer in training_sets.scales) <= limit.of(
        training_sets.rows.sparkSession
    )


def run_parallel_jobs(
    training_sets: TrainingSets,
    jobs: Sequence,
    job_fn: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``job_fn(part, job, train, held_out)`` in one task per job and training set, and return the combined output."""

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches)).sort_by("key")
        columns = [
            *(to_numeric_array(rows[name]) for name in LocalSample._fields[:-1]),
            to_matrix(rows["bins"]),
        ]
        held_out = to_numeric_array(rows["held_out"])
        samples = (
            LocalSample(*(column[mask] for column in columns))
            for mask in (~held_out, held_out)
        )
        return job_fn(rows["part"][0].as_py(), jobs[rows["job"][0].as_py()], *samples)

    num_sets = len(training_sets.scales)
    replicated_df = training_sets.rows.withColumn(
        "job", F.explode(F.sequence(F.lit(0), F.lit(len(jobs) - 1)))
    )
    return replicated_df.repartitionById(
        num_sets * len(jobs), F.col("job") * num_sets + F.col("part")
    ).mapInArrow(run_partition, schema)


class _Members(NamedTuple):
    """Rows that have not reached a leaf yet, with their node's index within the level and their amounts."""

    row: np.ndarray
    place: np.ndarray
    amounts: np.ndarray

    def of_nodes(self, node_mask: np.ndarray) -> "_Members":
        selected_idx = np.flatnonzero(take_unchecked(node_mask, self.place))
        return _Members(*(take_unchecked(column, selected_idx) for column in self))


class TreeGrower:
    """Grows regression trees on one sample, level by level. A *code* is a global bin index across all features."""

    def __init__(self, bins: np.ndarray):
        bin_counts = bins.max(axis=0) + 1
        self._layout = BinCodes(bin_counts)
        self._codes = np.ascontiguousarray(
            (bins + self._layout.first).T, np.min_scalar_type(bin_counts.sum())
        )
        _warm_up_allocator()

    def grow(
        self,
        weight: np.ndarray,
        label: np.ndarray,
        depth: int,
        min_leaf: int = 1,
        fitted: np.ndarray | None = None,
    ) -> Tree:
        """Fit a tree to integer-valued labels and weights.

        If given, ``fitted`` is filled in place with the leaf value of every row with a nonzero weight.
        """
        row_idx = np.flatnonzero(weight)
        # Pack the weight and weighted label into a complex number so that one operation sums both.
        members = _Members(
            row_idx,
            np.zeros(len(row_idx), np.intp),
            (weight * (1 + 1j * label)).take(row_idx),
        )
        node_no = np.ones(1, np.int64)
        sums = members.amounts.sum(keepdims=True)
        levels = []
        histograms = None
        num_features, num_rows = self._codes.shape
        while len(node_no):
            feature, code = np.full((2, len(node_no)), -1)
            parent = np.empty(0, np.intp)
            left = np.empty(0, complex)
            if len(levels) < depth and len(members.row):
                if (
                    len(sums) << self._layout.bits
                    > num_features * len(members.row) // 2
                ):
                    histograms = None
                    cumulative_sums = running_amounts(
                        self._keys(members), members.amounts
                    )
                    parent, best_code, left = self._layout.best_splits(
                        *cumulative_sums, sums, min_leaf
                    )
                else:
                    histograms = self._histograms(members, sums, histograms)
                    parent, best_code, left = self._layout.best_splits(
                        *cumulative_histogram(histograms), sums, min_leaf
                    )
                    histograms = histograms[parent]
                feature[parent], code[parent] = (
                    self._layout.feature_of[best_code],
                    best_code,
                )
            mean = sums.imag / np.maximum(sums.real, 1)
            levels.append(
                (node_no, feature, code - self._layout.first[feature], mean, sums.real)
            )

            if len(parent) < len(node_no):
                if fitted is not None:
                    fitted[members.row] = take_unchecked(mean, members.place)
                members = members.of_nodes(feature >= 0)
            row_idx, node_idx, _ = members
            goes_right = take_unchecked(
                self._codes, take_unchecked(feature * num_rows, node_idx) + row_idx
            ) > take_unchecked(code, node_idx)
            members = members._replace(
                place=take_unchecked(2 * np.cumsum(feature >= 0) - 2, node_idx)
                + goes_right
            )
            node_no = (2 * node_no[parent, None] + [0, 1]).ravel()
            sums = np.column_stack([left, sums[parent] - left]).ravel()
        return Tree(*map(np.concatenate, zip(*levels)))

    def _keys(self, members: _Members) -> np.ndarray:
        """Pack each member's node index and bin code into one key, returning one array row per feature."""
        row_idx, node_idx, _ = members
        codes = (
            self._codes
            if len(row_idx) == self._codes.shape[1]
            else take_unchecked(self._codes, row_idx, axis=1)
        )
        return node_idx << self._layout.bits | codes

    def _histograms(
        self, members: _Members, sums: np.ndarray, parent_histograms: np.ndarray | None
    ) -> np.ndarray:
        """Sum amounts by node and code. The larger sibling's histogram is the parent's minus the smaller sibling's."""
        if parent_histograms is None:
            keys = self._keys(members)
            return dense_histogram(
                keys, members.amounts, len(sums) << self._layout.bits
            ).reshape(len(sums), -1)
        smaller_idx = np.arange(0, len(sums), 2) + (sums.real[1::2] < sums.real[::2])
        histograms = self._histograms(
            members.of_nodes(np.bincount(smaller_idx, minlength=len(sums)) > 0),
            sums,
            None,
        )
        histograms[smaller_idx ^ 1] = parent_histograms - histograms[smaller_idx]
        return histograms


class _Runs(NamedTuple):
    """Rows grouped by node: node index ``place`` has ``size`` contiguous rows, each given by its offset into the bins."""

    place: np.ndarray
    size: np.ndarray
    row_start: np.ndarray
    amounts: np.ndarray

    def stretches(self, bins: np.ndarray) -> Iterator["_Runs"]:
        """Yield cache-sized chunks of runs, given each run's histogram bin count. A long run gets its own chunk."""
        offsets = np.append(0, self.size.cumsum())
        chunk_ids = (offsets[1:] + bins.cumsum() // _BINS_PER_ROW) // _STRETCH_ROWS
        chunk_starts = (
            np.flatnonzero(np.diff(chunk_ids) | (self.size[:-1] >= _STRETCH_ROWS)) + 1
        )
        for start, end in pairwise([0, *chunk_starts.tolist(), len(self.size)]):
            rows = slice(offsets[start], offsets[end])
            yield _Runs(
                self.place[start:end],
                self.size[start:end],
                self.row_start[rows],
                self.amounts[rows],
            )


class _Splits(NamedTuple):
    """Runs with a positive split gain, each with its best feature and cut (first on ties) and left and right sums."""

    run: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray


class FeatureSubsetGrower:
    """Like ``TreeGrower``, but with per-node feature subsampling. Histograms cover only the sampled features."""

    def __init__(self, bins: np.ndarray):
        self._counts = bins.max(axis=0).astype(np.intp) + 1
        self._bins = np.ascontiguousarray(bins, np.min_scalar_type(self._counts.max()))
        _warm_up_allocator()

    def grow(
        self,
        weight: np.ndarray,
        label: np.ndarray,
        depth: int,
        min_leaf: int,
        sample_features: Callable[[int], np.ndarray],
    ) -> Tree:
        """Fit a tree to integer-valued labels and weights. ``sample_features(num_nodes)`` gives each node's candidates."""
        row_idx = np.flatnonzero(weight > 0)
        bins = self._bins
        num_features = len(self._counts)
        amounts = take_unchecked(weight, row_idx) * (
            1 + 1j * take_unchecked(label, row_idx)
        )
        runs = _Runs(
            np.zeros(1, np.intp),
            np.array([len(row_idx)]),
            row_idx * num_features,
            amounts,
        )
        node_no = np.ones(1, np.int64)
        sums = amounts.sum(keepdims=True)
        levels = []
        while True:
            feature, cut = np.full((2, len(node_no)), -1)
            levels.append(
                (node_no, feature, cut, sums.imag / np.maximum(sums.real, 1), sums.real)
            )
            if len(levels) > depth or not len(runs.amounts):
                return Tree(*map(np.concatenate, zip(*levels)))
            if len(levels) % _LEVELS_PER_GATHER == 0:
                bins = take_unchecked(bins, runs.row_start // num_features, axis=0)
                runs = runs._replace(row_start=np.arange(0, bins.size, num_features))

            candidates = np.sort(sample_features(len(sums)))
            child_sums = np.empty((len(sums), 2), complex)
            child_runs = []
            for chunk in runs.stretches(
                take_unchecked(self._counts, candidates).sum(axis=1).take(runs.place)
            ):
                splits = self._best_splits(
                    bins, chunk, sums[chunk.place], candidates[chunk.place], min_leaf
                )
                parent = chunk.place[splits.run]
                (
                    feature[parent],
                    cut[parent],
                    child_sums[parent, 0],
                    child_sums[parent, 1],
                ) = splits[1:]
                child_runs.append(self._divided(bins, chunk, splits, 2 * min_leaf))
            runs = _Runs(*map(np.concatenate, zip(*child_runs)))
            is_split = feature >= 0
            runs = runs._replace(
                place=take_unchecked(is_split.repeat(2).cumsum() - 1, runs.place)
            )
            node_no = (2 * node_no[is_split, None] + [0, 1]).ravel()
            sums = child_sums[is_split].ravel()

    def _best_splits(
        self,
        bins: np.ndarray,
        runs: _Runs,
        sums: np.ndarray,
        candidates: np.ndarray,
        min_leaf: int,
    ) -> _Splits:
        features = candidates.ravel()
        num_candidates = candidates.shape[1]
        widths = take_unchecked(self._counts, features)
        ends = widths.cumsum()
        starts = ends - widths
        histogram = np.zeros(ends[-1], complex)
        if len(sums) == 1:
            for rows in (
                slice(offset, offset + _STRETCH_ROWS)
                for offset in range(0, len(runs.amounts), _STRETCH_ROWS)
            ):
                for feature, start in zip(features, starts):
                    feature_bins = take_unchecked(
                        bins.ravel()[feature:], runs.row_start[rows]
                    )
                    np.add.at(
                        histogram[start:],
                        feature_bins.astype(np.intp),
                        runs.amounts[rows],
                    )
        else:
            for slot in range(num_candidates):
                flat_idx = features[slot::num_candidates].repeat(runs.size)
                keys = starts[slot::num_candidates].repeat(runs.size)
                flat_idx += runs.row_start
                keys += take_unchecked(bins, flat_idx)
                np.add.at(histogram, keys, runs.amounts)
        nonempty_keys, cumulative_sums = cumulative_histogram(histogram)
        run, best_idx, left = find_best_splits(
            cumulative_sums, nonempty_keys.searchsorted(starts), sums, min_leaf
        )
        candidate_idx = ends.searchsorted(nonempty_keys[best_idx], "right")
        return _Splits(
            run,
            features[candidate_idx],
            nonempty_keys[best_idx] - starts[candidate_idx],
            left,
            sums[run] - left,
        )

    def _divided(
        self, bins: np.ndarray, runs: _Runs, splits: _Splits, min_split: int
    ) -> _Runs:
        """Partition rows into runs for the children that can be split again, indexed as if every node had children.

        All left children come first, which avoids a sort.
        """
        split_feature, (left_bound, right_bound) = np.zeros(
            len(runs.size), np.intp
        ), np.zeros((2, len(runs.size)), bins.dtype)
        can_split = splits.left.real >= min_split, splits.right.real >= min_split
        left_runs = splits.run[can_split[0]]
        right_runs = splits.run[can_split[1]]
        right_bound[:] = self._counts.max()
        split_feature[splits.run], left_bound[left_runs], right_bound[right_runs] = (
            splits.feature,
            splits.cut[can_split[0]] + 1,
            splits.cut[can_split[1]],
        )

        feature_bins = take_unchecked(
            bins, split_feature.repeat(runs.size) + runs.row_start
        )
        ends = runs.size.cumsum()
        left_rows = np.flatnonzero(feature_bins < left_bound.repeat(runs.size))
        right_rows = np.flatnonzero(feature_bins > right_bound.repeat(runs.size))
        offsets = np.concatenate(
            [
                [0],
                left_rows.searchsorted(ends[left_runs]),
                len(left_rows) + right_rows.searchsorted(ends[right_runs]),
            ]
        )
        node_idx = np.append(2 * runs.place[left_runs], 2 * runs.place[right_runs] + 1)
        order = np.append(left_rows, right_rows)
        return _Runs(
            node_idx,
            offsets[1:] - offsets[:-1],
            take_unchecked(runs.row_start, order),
            take_unchecked(runs.amounts, order),
        )


def _warm_up_allocator() -> None:
    """Allocate and free one large block so that glibc reuses memory between levels, cutting runtime by a third."""
    np.empty(30 << 20, np.uint8)
