"""Partition *bundles* (groups of candidate matching texts) into *tiles* small enough for one task.

A large bundle is first processed within random splits, which resolves most of a near-duplicate cluster at linear cost.
Only the texts that remain unresolved are then probed against every split, so no pair is missed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS_PER_SPLIT = 1_000_000
# Once the final pass needs at most this many tiles per split, more rounds of random splitting are not worth the cost.
_TILES_PER_SPLIT = 8


def load(piece_rows: int, words: Column | str) -> Column:
    """Return an aggregate expression for the fractional number of splits a group needs, by row or word count."""
    return F.greatest(F.count("*") / piece_rows, F.sum(words) / _WORDS_PER_SPLIT)


def assign_split_tiles(
    entries: DataFrame, cut: int, num_splits_col: str = "pieces"
) -> DataFrame:
    """Assign one ``tile`` per random split, seeded by ``cut``, and mark every text as a ``probe``."""
    return entries.withColumns(
        {
            "tile": F.xxhash64("bundle", _random_split_id(num_splits_col, cut)),
            "probe": F.lit(True),
        }
    )


def across_pieces(entries: DataFrame, unsettled: Column | str) -> DataFrame:
    """Assign tiles that cross join the ``probe_pieces`` splits of a bundle's unresolved texts with all its ``pieces``."""
    row_ids, column_ids = (
        F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        for name in ("probe_pieces", "pieces")
    )
    probes_df = entries.where(unsettled).withColumns(
        {
            "row": _random_split_id("probe_pieces", -1),
            "column": column_ids,
            "probe": F.lit(True),
        }
    )
    members_df = entries.withColumns(
        {
            "row": row_ids,
            "column": _random_split_id("pieces", -1),
            "probe": F.lit(False),
        }
    )
    return probes_df.unionByName(members_df).withColumn(
        "tile", F.xxhash64("bundle", "row", "column")
    )


@dataclass
class ConvergenceTracker:
    """Stops random splitting once the final pass is cheap or the latest round failed to halve its tile count."""

    tiles: float = math.inf

    def is_last_pass(self, bundles_df: DataFrame) -> bool:
        prev_tiles = self.tiles
        num_splits, self.tiles = bundles_df.agg(
            F.sum("pieces"), F.expr("sum(double(pieces) * probe_pieces)")
        ).first()
        return (
            self.tiles <= _TILES_PER_SPLIT * num_splits or 2 * self.tiles > prev_tiles
        )


def _random_split_id(num_splits_col: str, cut: int) -> Column:
    return F.pmod(
        F.xxhash64("text", "bundle", F.lit(cut)), F.coalesce(num_splits_col, F.lit(1))
    )
