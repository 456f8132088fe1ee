"""The common model type, produced by both learners and consumed by every job."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricegrove.models.trees import CATEGORY, LEAF, StoredTreeGroups, TreeEnsemble
from pricegrove.operators.encoding import TargetEncoding
from pricegrove.operators.features import align_feature_columns
from pricegrove.session import MODEL_BYTES, new_work_folder
from pricegrove.sources.files import write_table

BOOSTED, FOREST = "boosted", "forest"

NODE_SCHEMA = """
    tree_no int, node_no int, node_kind string, feature string, threshold double,
    left_values array<string>, leaf_value double, cover bigint
"""

BYTES_PER_NODE = 80

_INPUT_PREFIX = "_input_"


@dataclass(frozen=True)
class PriceModel:
    """A tree ensemble whose nodes are stored in a DataFrame.

    The prediction is ``bias`` plus the sum (boosted) or mean (forest) of the leaf values that a row reaches.
    Numeric values that are missing or at most ``threshold`` go left, as do categories listed in ``left_values``.
    If ``encoding`` is set, categorical features are target-encoded before the trees are evaluated.
    """

    family: str
    target: str
    features: tuple[str, ...]
    bias: float
    learning_rate: float
    nodes: DataFrame
    encoding: TargetEncoding | None = None

    @cached_property
    def tree_sizes(self) -> list[Row]:
        """Per-tree statistics, sorted by ``tree_no``: ``nodes``, ``leaves``, ``size``, ``strays``, ``tests``, ``mean``.

        ``size`` is in bytes, ``strays`` counts nodes that split on a column not in ``features``, ``tests`` holds
        the distinct split features with their node kinds, and ``mean`` is the cover-weighted mean leaf value.
        """
        is_leaf = F.col("node_kind") == LEAF
        tree_stats = self.nodes.groupBy("tree_no").agg(
            F.count("*").alias("nodes"),
            F.count_if(is_leaf).alias("leaves"),
            F.sum(
                F.octet_length(F.array_join("left_values", ",")) + BYTES_PER_NODE
            ).alias("size"),
            F.count_if(~is_leaf & ~F.col("feature").isin(*self.features)).alias(
                "strays"
            ),
            F.collect_set(F.when(~is_leaf, F.struct("feature", "node_kind"))).alias(
                "tests"
            ),
            (
                F.sum(F.when(is_leaf, F.col("leaf_value") * F.col("cover")))
                / F.max("cover")
            ).alias("mean"),
        )
        return sorted(tree_stats.collect())

    @property
    def node_count(self) -> int:
        return sum(tree.nodes for tree in self.tree_sizes)

    @property
    def divisor(self) -> int:
        """The divisor for the sum of leaf values: the number of trees for a forest, otherwise 1."""
        return len(self.tree_sizes) if self.family == FOREST else 1

    def first_trees(self, num_trees: int) -> "PriceModel":
        """Return the model truncated to its first ``num_trees`` trees."""
        return replace(self, nodes=self.nodes.where(F.col("tree_no") < num_trees))

    @cached_property
    def inputs(self) -> list[tuple[str, str]]:
        """The distinct ``(feature, node_kind)`` pairs used in splits."""
        return sorted(
            {tuple(split) for tree in self.tree_sizes for split in tree.tests}
        )

    @cached_property
    def tree_groups(self) -> Iterable[TreeEnsemble]:
        """The trees in order, in groups that a task can iterate over repeatedly.

        Most models fit in one group, which is serialized with the job. A deep forest grows with its training data,
        so above the model size limit the groups are written to shared storage and loaded by each task.
        """
        spark = self.nodes.sparkSession
        max_bytes = MODEL_BYTES.of(spark)
        if sum(tree.size for tree in self.tree_sizes) <= max_bytes:
            return [TreeEnsemble(self.nodes.toArrow(), self.inputs)]
        folder = new_work_folder(spark, "trees")
        upper_bounds = [
            last for _, last in tree_ranges(self.tree_sizes, "size", max_bytes)
        ]
        group_id = F.size(
            F.filter(F.lit(upper_bounds), lambda bound: bound < F.col("tree_no"))
        )
        write_table(
            self.nodes.withColumn("group", group_id).repartition("group"),
            folder,
            partition_by="group",
        )
        return StoredTreeGroups(folder, len(upper_bounds), self.inputs)

    def trees_between(self, first: int, last: int) -> TreeEnsemble:
        return TreeEnsemble(
            self.nodes.where(F.col("tree_no").between(first, last)).toArrow(),
            self.inputs,
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the temporary columns used by ``input_columns``. Features absent from ``df`` are treated as missing."""
        aligned_columns = {
            _INPUT_PREFIX + name: value
            for name, value in align_feature_columns(df, self.features).items()
        }
        prepared_df = df.withColumns(aligned_columns)
        return (
            self.encoding.apply(prepared_df, _INPUT_PREFIX)
            if self.encoding
            else prepared_df
        )

    def input_columns(self) -> list[Column]:
        """Return the columns needed to evaluate the trees, padded with literals to at least two columns."""
        split_columns = [
            F.col(_INPUT_PREFIX + name).cast("string" if kind == CATEGORY else "double")
            for name, kind in self.inputs
        ]
        padded_columns = split_columns + [
            F.lit(float(index)) for index in range(len(split_columns), 2)
        ]
        return [
            column.alias(f"input_{index}")
            for index, column in enumerate(padded_columns)
        ]


def tree_ranges(
    tree_stats: list[Row], size_field: str, limit: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive ``tree_no`` ranges whose total ``size_field`` fits ``limit``. An oversized tree gets its own."""
    start, total = 0, 0
    for index, tree in enumerate(tree_stats):
        if total and total + tree[size_field] > limit:
            yield tree_stats[start].tree_no, tree_stats[index - 1].tree_no
            start, total = index, 0
        total += tree[size_field]
    yield tree_stats[start].tree_no, tree_stats[-1].tree_no
