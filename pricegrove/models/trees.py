"""Array-based representation of a bounded group of trees, for vectorized batch inference within a task.

Feature values are first encoded as small integer codes: a numeric value's rank among the feature's
split thresholds, or a categorical value's index among the categories used in the feature's splits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from pricegrove.functions.text import MISSING_TEXT
from pricegrove.models.arrays import bin_indices, to_numeric_array, take_unchecked
from pricegrove.sources.files import get_task_filesystem

LEAF = "leaf"
NUMBER = "number"
CATEGORY = "category"

# A per-row split lookup costs as much as evaluating this many splits on all rows.
_SPLITS_PER_LOOKUP = 45
# Fixed overhead of evaluating one split on all rows, expressed as a row count.
_SPLIT_OVERHEAD_ROWS = 30_000
# Chunk size for per-row split lookups. Larger arrays would exceed the CPU cache and require new memory pages.
_LOOKUP_ROWS = 7_500


def node_depth(node_no: np.ndarray) -> np.ndarray:
    """Return the depth of each node. The root is node 1 at depth 0, and node n has children 2n and 2n + 1."""
    return np.frexp(node_no)[1] - 1


class RoutingTable:
    """Node arrays sorted by tree and node number. Codes <= ``cut`` go left; a ``feature`` of -1 marks a leaf."""

    def __init__(
        self,
        tree_no: np.ndarray,
        node_no: np.ndarray,
        feature: np.ndarray,
        cut: np.ndarray,
    ):
        self.tree_no, self.node_no = tree_no, node_no
        self.is_leaf = feature < 0
        node_keys = (tree_no.astype(np.int64) << 32) + node_no
        # A leaf is its own left child, so rows that reach a leaf stay there while other rows keep descending.
        self.left = np.where(
            self.is_leaf,
            np.arange(len(node_keys)),
            np.searchsorted(node_keys, node_keys + node_no),
        )
        self.feature = np.maximum(feature, 0).astype(np.intp)
        self.cut = np.where(self.is_leaf, np.iinfo(np.int32).max, cut.astype(np.int32))
        roots = np.flatnonzero(node_no == 1).tolist()
        self.spans = [
            slice(*bounds) for bounds in zip(roots, [*roots[1:], len(node_keys)])
        ]

    def goes_right(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        return code > take_unchecked(self.cut, node)

    def leaf_values(
        self,
        tree_span: slice,
        values: np.ndarray,
        codes: Sequence[np.ndarray],
        max_codes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the entry of ``values`` for the leaf each row reaches in one tree. ``codes`` has one array per feature.

        If ``max_codes`` gives each feature's maximum code, unreachable branches are skipped.
        """
        children = {}
        root = self._first_open(tree_span.start, max_codes)
        level, max_splits = [root], self._tests_per_level(len(codes[0]))
        while (level := [node for node in level if not self.is_leaf[node]]) and len(
            level
        ) <= max_splits:
            for node in level:
                children[node] = [
                    self._first_open(self.left.item(node) + side, max_codes)
                    for side in (0, 1)
                ]
            level, max_splits = [
                child for node in level for child in children[node]
            ], min(max_splits, 255 - len(children))
        if not level and not children:
            return np.full(len(codes[0]), values[root])
        if not level and values.dtype == np.uint8:
            return self._sweep(root, children, codes, values)

        frontier = [
            child
            for pair in children.values()
            for child in pair
            if child not in children
        ] or [root]
        frontier_idx = self._sweep(
            root, children, codes, dict(zip(frontier, np.arange(256, dtype=np.uint8)))
        )
        if not level:
            return take_unchecked(values.take(frontier), frontier_idx)
        frontier_idx = frontier_idx if children else np.zeros(len(codes[0]), np.uint8)
        start_depth, max_depth = node_depth(
            self.node_no[[min(level), tree_span.stop - 1]]
        )
        return self._descend(
            tree_span,
            np.array(frontier),
            frontier_idx,
            np.ascontiguousarray(codes),
            max_depth - start_depth,
            values,
        )

    def _tests_per_level(self, num_rows: int) -> int:
        """Return the maximum splits per level for which evaluating each on all rows is cheaper than per-row lookups."""
        return _SPLITS_PER_LOOKUP * num_rows // (num_rows + _SPLIT_OVERHEAD_ROWS)

    def _first_open(self, node: int, max_codes: np.ndarray | None) -> int:
        """Return the first node at or below ``node`` that is a leaf or can send rows to both children."""
        while max_codes is not None and not self.is_leaf[node]:
            if (
                0
                <= (cut := self.cut.item(node))
                < max_codes.item(self.feature.item(node))
            ):
                break
            node = self.left.item(node) + (cut < 0)
        return node

    def _sweep(
        self,
        node: int,
        children: dict,
        codes: Sequence[np.ndarray],
        labels: np.ndarray | dict,
    ) -> np.ndarray:
        """Return, for each row, the uint8 label of the first node on its path that has no entry in ``children``."""
        if node not in children:
            return labels[node]
        left, right = [
            self._sweep(child, children, codes, labels) for child in children[node]
        ]
        # uint8 arithmetic wraps around, so this selects ``right`` where the code exceeds the cut and ``left`` elsewhere.
        result = (codes[self.feature.item(node)] > self.cut.item(node)).view(np.uint8)
        result *= np.subtract(right, left)
        result += left
        return result

    def _descend(
        self,
        tree_span: slice,
        nodes: np.ndarray,
        node_idx: np.ndarray,
        codes: np.ndarray,
        num_levels: int,
        values: np.ndarray,
    ) -> np.ndarray:
        """Traverse ``num_levels`` levels from each row's start node, ``nodes[node_idx]``, and return the values reached."""
        result = np.empty(len(node_idx), values.dtype)
        feature_offsets = np.empty(tree_span.stop, np.intp)
        feature_offsets[tree_span], row_offsets = self.feature[tree_span] * len(
            node_idx
        ), np.arange(min(len(node_idx), _LOOKUP_ROWS))
        for start in range(0, len(node_idx), _LOOKUP_ROWS):
            node = take_unchecked(nodes, node_idx[start : start + _LOOKUP_ROWS])
            flat_codes = codes.ravel()[start:]
            for _ in range(num_levels):
                code_idx = take_unchecked(feature_offsets, node)
                code_idx += row_offsets[: len(node)]
                node, go_right = take_unchecked(self.left, node), self.goes_right(
                    node, take_unchecked(flat_codes, code_idx)
                )
                node += go_right
            values.take(node, out=result[start : start + _LOOKUP_ROWS], mode="wrap")
        return result


class TreeEnsemble(RoutingTable):
    """Trees built from rows of a model's node table. ``inputs`` lists the (name, kind) of each split feature."""

    def __init__(self, nodes: pa.Table, inputs: Sequence[tuple[str, str]]):
        nodes = pa.concat_batches(
            nodes.sort_by(
                [("tree_no", "ascending"), ("node_no", "ascending")]
            ).to_batches()
        )
        self.inputs = inputs
        self.value = to_numeric_array(nodes["leaf_value"]).copy()
        self.cover = to_numeric_array(nodes["cover"])

        feature = np.full(len(nodes), -1)
        cut = np.full(len(nodes), -1)
        self._known, category_masks = [], []
        for feature_idx, (name, kind) in enumerate(self.inputs):
            node_idx = np.flatnonzero(
                pc.and_(
                    pc.equal(nodes["feature"], name), pc.equal(nodes["node_kind"], kind)
                )
            )
            feature[node_idx] = feature_idx
            if kind == NUMBER:
                split_values, cut[node_idx] = np.unique(
                    to_numeric_array(nodes["threshold"])[node_idx], return_inverse=True
                )
            else:
                left_values = nodes["left_values"].take(node_idx)
                encoded = left_values.flatten().dictionary_encode()
                split_values = encoded.dictionary
                left_mask = np.zeros((len(node_idx), len(split_values) + 1), bool)
                left_mask[
                    to_numeric_array(pc.list_parent_indices(left_values)),
                    to_numeric_array(encoded.indices),
                ] = True
                category_masks.append((node_idx, left_mask))
            self._known.append(split_values)
        super().__init__(
            to_numeric_array(nodes["tree_no"]),
            to_numeric_array(nodes["node_no"]),
            feature,
            cut,
        )

        # Each categorical node has its own segment of the mask, one flag per code. All other nodes share an all-True one.
        self._unlisted = (
            np.ones(max(map(len, self._known)) + 1, bool) if category_masks else None
        )
        self._stretch = np.zeros(len(nodes) if category_masks else 0, np.intp)
        for node_idx, left_mask in category_masks:
            self._stretch[node_idx] = (
                len(self._unlisted) + np.arange(len(node_idx)) * left_mask.shape[1]
            )
            self._unlisted = np.append(self._unlisted, ~left_mask)

    def encode(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Encode a batch as a matrix of integer codes with one row per input feature."""
        dtype = np.min_scalar_type(max(map(len, self._known), default=0))
        codes = np.zeros((max(len(self.inputs), 1), len(columns[0])), dtype)
        for feature_idx, (split_values, column) in enumerate(zip(self._known, columns)):
            if isinstance(split_values, np.ndarray):
                codes[feature_idx] = bin_indices(to_numeric_array(column), split_values)
            else:
                codes[feature_idx] = to_numeric_array(
                    pc.index_in(column.fill_null(MISSING_TEXT), split_values).fill_null(
                        len(split_values)
                    )
                )
        return codes

    def goes_right(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        above_cut = super().goes_right(node, code)
        return (
            above_cut
            if self._unlisted is None
            else above_cut
            & take_unchecked(self._unlisted, take_unchecked(self._stretch, node) + code)
        )

    def reached(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row in the batch."""
        return self._reach(np.arange(len(self.value)), columns)

    def predictions(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf value of every row in the batch."""
        return self._reach(self.value, columns)

    def _reach(
        self, values: np.ndarray, columns: Sequence[pa.Array]
    ) -> Iterator[np.ndarray]:
        codes = self.encode(columns)
        return (self.leaf_values(tree_span, values, codes) for tree_span in self.spans)

    def _tests_per_level(self, num_rows: int) -> int:
        return super()._tests_per_level(num_rows) if self._unlisted is None else 0


@dataclass(frozen=True)
class StoredTreeGroups:
    """Tree groups stored in a shared directory, which a task loads one at a time."""

    folder: str
    groups: int
    inputs: Sequence[tuple[str, str]]

    def __iter__(self) -> Iterator[TreeEnsemble]:
        filesystem, path = get_task_filesystem(self.folder)
        for group in range(self.groups):
            yield TreeEnsemble(
                pq.read_table(
                    f"{path}/group={group}", filesystem=filesystem, use_threads=False
                ),
                self.inputs,
            )
