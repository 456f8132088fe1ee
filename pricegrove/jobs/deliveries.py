"""Shared logic for CSV delivery stores: each line is processed exactly once, even if its header arrives late."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.operators import records
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.records import CONFLICTING_HEADER, LINE_KEY, NO_HEADER
from pricegrove.operators.staging import checkpoint, checkpoint_with_stats
from pricegrove.schema import LINE_SCHEMA
from pricegrove.sources.commits import CommitLog

_REJECTED_SCHEMA = "file_id bigint, line_no int, reason string, line_text string"


class Delivery(NamedTuple):
    """A processed delivery: its new lines, its parsed records and the state tables to include in the commit."""

    new_lines: DataFrame
    examined: DataFrame
    bookkeeping: dict[str, DataFrame]
    changes_anything: bool


class DeliveryStore:
    """Base class for stores that receive a file's lines out of order and across multiple deliveries.

    A ledger tracks the key of every line, plus the text of headers and of records still awaiting a header. Each
    delivery reads only the ledger entries for its own files. If a file's header conflicts with the stored one, all
    of that file's lines in the delivery are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = CommitLog(spark, path)

    def quarantine(self) -> DataFrame:
        """Return the lines that currently cannot be loaded, each with its rejection reason."""
        headers = records.extract_headers(
            self.folder.accumulated("ledger", LINE_SCHEMA)
        )
        rejected = skew_aware_join(
            self.folder.accumulated("rejected", _REJECTED_SCHEMA), headers, ["file_id"]
        )
        return (
            rejected.where((F.col("reason") != NO_HEADER) | F.isnull("names"))
            .drop("names")
            .distinct()
        )

    def _receive(self, lines: DataFrame) -> Delivery:
        incoming = checkpoint_with_stats(
            lines.dropDuplicates(list(LINE_KEY)).withColumn("refused", F.lit(False))
        )
        ledger = lines.limit(0)
        if self.folder.has():
            ledger = checkpoint(
                self.folder.search("ledger", LINE_SCHEMA, incoming.frame, "file_id")
            )
            incoming = checkpoint_with_stats(
                _filter_new_lines(incoming.frame.drop("refused"), ledger)
            )
        new_lines = incoming.frame.where("NOT refused").drop("refused")

        record_lines = records.filter_record_lines(new_lines).withColumn(
            "is_new", F.lit(True)
        )
        if self.folder.has():
            new_header_files = records.extract_headers(new_lines).select("file_id")
            retry_lines = skew_aware_join(
                records.filter_record_lines(ledger),
                new_header_files,
                ["file_id"],
                "inner",
            )
            record_lines = record_lines.unionByName(
                retry_lines.withColumn("is_new", F.lit(False))
            )
        parsed = records.parse_records_with_headers(
            record_lines, records.extract_headers(new_lines.unionByName(ledger))
        )
        parsed = checkpoint(
            parsed.withColumn(
                "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
            )
        )

        pending_text = F.when(F.col("reason") == NO_HEADER, F.col("line_text")).alias(
            "line_text"
        )
        new_entries = parsed.where("is_new").select(*LINE_KEY, pending_text)
        new_entries = new_entries.unionByName(
            new_lines.where(~records.is_record().eqNullSafe(True))
        )
        conflicting_lines = incoming.frame.where("refused").withColumn(
            "reason", F.lit(CONFLICTING_HEADER)
        )
        state_tables = {
            "ledger": self.folder.compacting("ledger", new_entries, LINE_KEY),
            "rejected": records.rejected(parsed).union(
                records.rejected(conflicting_lines)
            ),
        }
        return Delivery(new_lines, parsed, state_tables, incoming.rows > 0)


def _filter_new_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return lines whose key is not in the ledger, plus all lines flagged ``refused`` for a conflicting header."""
    stored_headers = ledger.where("line_no = 0").select(
        "file_id", F.col("line_text").alias("stored")
    )
    conflicts = (
        lines.where("line_no = 0")
        .join(stored_headers, "file_id")
        .where("NOT line_text <=> stored")
    )
    flagged = skew_aware_join(
        lines, conflicts.select("file_id", F.lit(True).alias("refused")), ["file_id"]
    ).fillna(False)
    return flagged.join(
        ledger.withColumn("refused", F.lit(False)), [*LINE_KEY, "refused"], "anti"
    )
