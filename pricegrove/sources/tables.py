"""Readers for the input tables, stored as Parquet or as directories of CSV files with headers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricegrove.models.model import PriceModel
from pricegrove.operators import records
from pricegrove.operators.pairs import count_pairs
from pricegrove.operators.staging import checkpoint, repartition_for_parallelism
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.schema import (
    AD_ID,
    LINE_SCHEMA,
    LISTING_ID,
    LISTING_SCHEMA,
    REQUEST_SCHEMA,
    VEHICLE_COLUMNS,
)
from pricegrove.sources.csv_files import read_lines, read_records
from pricegrove.sources.files import exists
from pricegrove.sources.model_store import load_model

FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Tables:
    """A directory that holds each input table as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.path("car_listings"))

    def kept_listings(self) -> DataFrame:
        """Return the listing training set, repartitioned across all cores for expensive per-row work."""
        listings = self.listings()
        return build_listing_training_set(
            repartition_for_parallelism(listings, LISTING_ID), count_pairs(listings)
        )

    def lines(self) -> DataFrame:
        return read_csv_lines(self.spark, self.path("listing_lines"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("quote_requests"))

    def ads(self) -> DataFrame:
        return read_ads(self.spark, self.path("numeric_ads"))

    def model(self, name: str = "current") -> PriceModel:
        return load_model(self.spark, self.folder, name)


def read_csv_lines(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw CSV lines from a Parquet table of lines or directly from CSV files."""
    return (
        read_lines(spark, path)
        if _is_csv(file_format)
        else spark.read.schema(LINE_SCHEMA).parquet(path)
    )


def read_listings(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw listings with their declared schema. For CSV input, valid records are assigned IDs."""
    if _is_csv(file_format):
        return parse_listing_lines(
            read_lines(spark, path, count_files=True), repeats=False
        )
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def parse_listing_lines(lines: DataFrame, repeats: bool = True) -> DataFrame:
    """Parse CSV lines into raw listings, keeping only valid records."""
    return records.with_row_ids(
        records.to_typed_listings(records.parse_records(lines, repeats=repeats)),
        LISTING_ID,
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read raw price requests with their declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_ads(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read numeric ads with all available feature columns.

    CSV files may have different columns. Their ads are assigned new IDs on load, replacing any existing ones.
    """
    if not _is_csv(file_format):
        return spark.read.parquet(path)
    return records.with_row_ids(
        records.parse_numeric_table(read_lines(spark, path, count_files=True)).drop(
            AD_ID
        ),
        AD_ID,
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, key: str = "row_id"
) -> DataFrame:
    """Read valid records from CSV files with headers, inferring types and generating a ``key`` column for splitting.

    Quoted fields may contain line breaks.
    """
    return records.with_row_ids(
        records.parse_with_inferred_schema(read_records(spark, path)).drop(key), key
    )


def read_csv_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read valid records from CSV files with headers using ``schema``. Quoted fields may contain line breaks."""
    return records.parse_with_schema(
        read_records(spark, path), StructType.fromDDL(schema)
    )


def read_optional_listings(
    spark: SparkSession, path: str | None, file_format: str = "parquet"
) -> DataFrame | None:
    """Read the reference listings used to validate requests, with only the columns present in the data.

    Quoting can run without them, so a missing input returns None. An input that exists but is unreadable raises.
    """
    if path is None or not exists(spark, path):
        return None
    if not _is_csv(file_format):
        return spark.read.parquet(path)
    parsed = records.parse_records(
        read_lines(spark, path, count_files=True), repeats=False
    )
    vehicles = checkpoint(records.to_standardized_vehicles(parsed))
    non_null_counts = vehicles.agg(
        *(F.count(name).alias(name) for name in VEHICLE_COLUMNS)
    ).first()
    populated_columns = [name for name in VEHICLE_COLUMNS if non_null_counts[name]]
    return vehicles.select(*populated_columns) if populated_columns else None


def _is_csv(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(f"Unknown format {file_format!r}; expected one of {FORMATS}.")
    return file_format == "csv"
