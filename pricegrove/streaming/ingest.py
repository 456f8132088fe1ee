"""Streaming ingestion of CSV lines into the typed listing table."""

from pyspark.sql.streaming import StreamingQuery

from pricegrove.jobs.ingest import ListingStore
from pricegrove.schema import LINE_SCHEMA
from pricegrove.streaming.runner import read_parquet_stream, start_stream


def start_ingest(
    store: ListingStore, lines_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume ingesting the line files at ``lines_path``, writing each micro-batch as one delivery.

    Records whose header has not arrived are buffered in the store, so a large headerless file overloads no single task.
    """
    lines = read_parquet_stream(store.folder.spark, lines_path, LINE_SCHEMA)
    return start_stream(lines, store.folder, store.write_delivery, interval)
