"""Reports on CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession

from pricegrove.jobs.ingest import ListingStore
from pricegrove.jobs.pair_counts import PairCountStore
from pricegrove.operators import records
from pricegrove.schema import LINE_SCHEMA
from pricegrove.session import new_work_folder
from pricegrove.sources.files import exists
from pricegrove.sources.tables import Tables
from pricegrove.streaming.ingest import start_ingest


def listing_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV lines into a new store and return the typed listings."""
    store = ListingStore(spark, new_work_folder(spark, "listings"))
    store.load(Tables(spark, sf_dir).lines())
    return store.listings()


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the CSV lines into a new store and return the per-file load report."""
    store = ListingStore(spark, new_work_folder(spark, "listings"))
    start_ingest(store, Tables(spark, sf_dir).path("listing_lines")).awaitTermination()
    return store.report()


def csv_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rejected CSV records with their rejection reasons, so they can be fixed at the source."""
    return records.get_rejected_lines(Tables(spark, sf_dir).lines())


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's column types to detect numeric columns that would be treated as categorical."""
    return records.infer_types(Tables(spark, sf_dir).lines())


def csv_reference_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardized vehicle reference table for request validation; empty if there is no CSV input."""
    tables = Tables(spark, sf_dir)
    lines = (
        tables.lines()
        if exists(spark, tables.path("listing_lines"))
        else spark.createDataFrame([], LINE_SCHEMA)
    )
    return records.to_standardized_vehicles(records.parse_records(lines))


def csv_unparsed_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw values in numeric columns that fail to parse and become null."""
    return records.find_unparsed_numbers(Tables(spark, sf_dir).lines())


def merge_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the listings' brand/model pair counts, merge in the CSV ads, and flag newly trainable pairs."""
    tables = Tables(spark, sf_dir)
    store = PairCountStore(spark, new_work_folder(spark, "pair-counts"))
    store.initialize(tables.listings())
    store.merge(tables.lines())
    return store.counts()
