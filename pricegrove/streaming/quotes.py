"""Quote streaming requests exactly once, despite retries, late arrivals and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricegrove.jobs.quoting import quote_accepted_requests, screen
from pricegrove.models.importance import TOP_FEATURES, feature_importance
from pricegrove.models.model import BOOSTED, PriceModel
from pricegrove.models.shapley import explain
from pricegrove.operators.explanations import price_drivers
from pricegrove.operators.requests import MarketProfile, get_rejected_requests
from pricegrove.operators.staging import checkpoint
from pricegrove.schema import REQUEST_ID, REQUEST_SCHEMA
from pricegrove.sources.commits import CommitLog
from pricegrove.sources.files import write_tables
from pricegrove.streaming.runner import (
    read_parquet_stream,
    build_seen_requests_table,
    start_stream,
    deduplicate_requests,
)

_RESPONSE_SCHEMA = f"""
    {REQUEST_SCHEMA}, request_day date,
    year_unusual boolean, mileage_unusual boolean, engine_unusual boolean, warning_count int
"""
_PRICE_SCHEMA = """
    predicted double, low_price double, high_price double,
    price_text string, lkr_text string, low_text string, high_text string,
    base_value double, contributions map<string, double>
"""
_PRICE_DRIVER_SCHEMA = """
    request_id bigint, base_value double, direction string, driver_rank int, feature string, contribution double
"""


class QuoteStream:
    """Produces quotes and rejections for a request stream, plus price drivers if ``explained`` is set."""

    def __init__(self, spark: SparkSession, output: str, explained: bool = True):
        self.folder = CommitLog(spark, output)
        self.explained = explained

    def start(
        self,
        requests_path: str,
        model: PriceModel,
        market: MarketProfile,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume quoting the request files at ``requests_path``."""
        top_features = (
            checkpoint(feature_importance(model, TOP_FEATURES[BOOSTED]))
            if self.explained
            else None
        )

        def write_batch(batch_df: DataFrame, commit_dir: str) -> None:
            validated = checkpoint(
                screen(deduplicate_requests(batch_df, self.folder), market)
            )
            tables = {
                "quotes": quote_accepted_requests(validated, model),
                "rejected": get_rejected_requests(validated),
            }
            if self.explained:
                quotes = checkpoint(explain(tables["quotes"], model))
                contributions_by_feature = F.map_from_arrays(
                    F.lit(list(model.features)), "contributions"
                )
                tables |= {
                    "quotes": quotes.withColumn(
                        "contributions", contributions_by_feature
                    ),
                    "drivers": price_drivers(
                        quotes.select(REQUEST_ID, "base_value", "contributions"),
                        model.features,
                    ),
                    "top_features": top_features,
                }
            write_tables(
                tables | build_seen_requests_table(validated, self.folder), commit_dir
            )

        request_stream = read_parquet_stream(
            self.folder.spark, requests_path, REQUEST_SCHEMA
        )
        return start_stream(request_stream, self.folder, write_batch, interval)

    def quotes(self) -> DataFrame:
        return self.folder.accumulated("quotes", f"{_RESPONSE_SCHEMA}, {_PRICE_SCHEMA}")

    def rejected(self) -> DataFrame:
        return self.folder.accumulated(
            "rejected", f"{_RESPONSE_SCHEMA}, reasons array<string>"
        )

    def drivers(self) -> DataFrame:
        return self.folder.accumulated("drivers", _PRICE_DRIVER_SCHEMA)

    def top_features(self) -> DataFrame:
        """Return the most important features of the model that produced the latest quotes."""
        return self.folder.latest(
            "top_features", "feature string, importance double, importance_rank int"
        )
