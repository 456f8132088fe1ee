"""Ingestion of CSV deliveries into the typed listing table, with a quarantine and a per-file report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.jobs.deliveries import DeliveryStore
from pricegrove.operators import records
from pricegrove.schema import LISTING_PRICE, LISTING_SCHEMA
from pricegrove.sources.files import write_tables

_LISTINGS_SCHEMA = LISTING_SCHEMA.replace(
    "listing_id bigint", "file_id bigint, line_no int"
)
_FILES_SCHEMA = "file_id bigint, has_header boolean, record_count bigint, sound_count bigint, priced_count bigint"


class ListingStore(DeliveryStore):
    """Store of the listings and file statistics from all ingested deliveries."""

    def listings(self) -> DataFrame:
        """Return the valid records as typed listings."""
        return self.folder.accumulated("listings", _LISTINGS_SCHEMA)

    def report(self) -> DataFrame:
        """Return each file's header status and its counts of valid, rejected and priced records."""
        return (
            self.folder.accumulated("files", _FILES_SCHEMA)
            .groupBy("file_id")
            .agg(
                F.bool_or("has_header").alias("has_header"),
                F.sum("sound_count").alias("sound_count"),
                F.sum(F.col("record_count") - F.col("sound_count")).alias(
                    "rejected_count"
                ),
                F.sum("priced_count").alias("priced_count"),
            )
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest a delivery idempotently. Duplicate and already stored lines are counted only once."""
        with self.folder.commit("load") as commit_dir:
            self.write_delivery(lines, commit_dir)

    def write_delivery(self, lines: DataFrame, commit_dir: str) -> None:
        """Write a delivery's incremental changes to the directory of the pending commit."""
        delivery = self._receive(lines)
        listings = records.to_typed_listings(delivery.examined)
        received_stats = delivery.new_lines.groupBy("file_id").agg(
            F.bool_or(records.parse_header_names().isNotNull()).alias("has_header"),
            F.count_if(records.is_record()).alias("record_count"),
        )
        loaded_stats = listings.groupBy("file_id").agg(
            F.count("*").alias("sound_count"),
            F.count(LISTING_PRICE).alias("priced_count"),
        )
        file_stats = received_stats.join(loaded_stats, "file_id", "left").fillna(0)
        write_tables(
            {"listings": listings, "files": file_stats, **delivery.bookkeeping},
            commit_dir,
        )
