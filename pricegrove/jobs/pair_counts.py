"""Incremental updates of the stored brand/model counts from CSV deliveries."""

from pyspark.sql import DataFrame

from pricegrove.jobs.deliveries import Delivery, DeliveryStore
from pricegrove.operators import records
from pricegrove.operators.pairs import merge_pair_counts, count_pairs
from pricegrove.schema import LINE_SCHEMA
from pricegrove.sources.files import write_tables

_COUNTS_SCHEMA = """
    brand string, model string, old_count bigint, added_count bigint, listing_count bigint, newly_trainable boolean
"""


class PairCountStore(DeliveryStore):
    """Brand/model counts, committed atomically with the line ledger so that each line is counted exactly once."""

    def counts(self) -> DataFrame:
        """Return each pair's ``listing_count`` and its delta from the latest merge that changed any count."""
        return self.folder.latest("counts", _COUNTS_SCHEMA)

    def initialize(self, listings: DataFrame) -> None:
        """Seed the store with counts from existing listings. Does nothing if it is already initialized."""
        if not self.folder.has():
            empty_delivery = self._receive(self.folder.latest("ledger", LINE_SCHEMA))
            self._commit(
                "listings",
                merge_pair_counts(count_pairs(listings), self.counts()),
                empty_delivery,
            )

    def merge(self, lines: DataFrame) -> None:
        """Merge new valid records into the counts. Records without a header are deferred until it arrives."""
        delivery = self._receive(lines)
        if delivery.changes_anything:
            valid_df = records.to_typed_listings(delivery.examined)
            counts = self.counts()
            self._commit(
                "merge",
                (
                    counts
                    if valid_df.isEmpty()
                    else merge_pair_counts(counts, count_pairs(valid_df))
                ),
                delivery,
            )

    def _commit(self, label: str, counts: DataFrame, delivery: Delivery) -> None:
        with self.folder.commit(label) as commit_dir:
            write_tables({"counts": counts, **delivery.bookkeeping}, commit_dir)
