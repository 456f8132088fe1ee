"""Streaming metrics for request quality and model accuracy. Each micro-batch writes only its changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricegrove.models.model import PriceModel
from pricegrove.models.scoring import predict
from pricegrove.operators.cleaning import standardize
from pricegrove.operators.distributions import Bounds
from pricegrove.operators.evaluation import summarize_errors, with_errors
from pricegrove.operators.features import labelled
from pricegrove.operators.requests import summarize_daily_checks
from pricegrove.operators.staging import checkpoint
from pricegrove.schema import (
    LISTING_PRICE,
    LISTING_SCHEMA,
    REQUEST_SCHEMA,
    TEXT_COLUMNS,
)
from pricegrove.sources.commits import CommitLog
from pricegrove.sources.files import write_table, write_tables
from pricegrove.streaming.runner import (
    read_parquet_stream,
    build_seen_requests_table,
    start_stream,
    deduplicate_requests,
)


@dataclass(frozen=True)
class RequestMonitor:
    """Tracks daily counts of invalid and unusual requests. Late requests always count toward their event date."""

    arriving: DataFrame
    usual: dict[str, Bounds]
    folder: CommitLog

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""

        def write_batch(batch_df: DataFrame, commit_dir: str) -> None:
            requests = checkpoint(deduplicate_requests(batch_df, self.folder))
            write_tables(
                {
                    "added": summarize_daily_checks(requests, self.usual),
                    **build_seen_requests_table(requests, self.folder),
                },
                commit_dir,
            )

        return start_stream(
            self.arriving.drop(*TEXT_COLUMNS), self.folder, write_batch, interval
        )

    def figures(self) -> DataFrame:
        """Return the metrics as of the latest committed batch."""
        increments = self.folder.accumulated(
            "added", summarize_daily_checks(self.arriving, self.usual).schema
        )
        return increments.groupBy("request_day").sum().toDF(*increments.columns)


@dataclass(frozen=True)
class ErrorMonitor:
    """Tracks the model's cumulative prediction errors per brand over all labelled listings."""

    running: DataFrame
    folder: CommitLog

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""

        def write_batch(batch_df: DataFrame, commit_dir: str) -> None:
            write_table(
                batch_df.withColumn("version", F.lit(self.folder.count())),
                f"{commit_dir}/updated",
            )

        return start_stream(self.running, self.folder, write_batch, interval, "update")

    def figures(self) -> DataFrame:
        """Return the metrics as of the latest committed batch."""
        updates = self.folder.accumulated(
            "updated", self.running.withColumn("version", F.lit(0)).schema
        )
        latest = F.max_by(F.struct(*self.running.columns), "version").alias("newest")
        return updates.groupBy("brand").agg(latest).select("newest.*")


def create_request_monitor(
    spark: SparkSession,
    requests_path: str,
    usual_bounds: dict[str, Bounds],
    output: str,
) -> RequestMonitor:
    """Create a monitor for the request files arriving at ``requests_path``."""
    return RequestMonitor(
        read_parquet_stream(spark, requests_path, REQUEST_SCHEMA),
        usual_bounds,
        CommitLog(spark, output),
    )


def create_error_monitor(
    spark: SparkSession, listings_path: str, model: PriceModel, output: str
) -> ErrorMonitor:
    """Create a monitor that scores the listing files arriving at ``listings_path``."""
    listings = standardize(
        labelled(
            read_parquet_stream(spark, listings_path, LISTING_SCHEMA), LISTING_PRICE
        )
    )
    errors = with_errors(predict(listings, model), LISTING_PRICE)
    return ErrorMonitor(summarize_errors(errors, ["brand"]), CommitLog(spark, output))
