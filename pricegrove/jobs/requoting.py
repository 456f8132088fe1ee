"""Reprice requests after a model change and upsert them into the stored quote table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.models.model import PriceModel
from pricegrove.models.scoring import predict
from pricegrove.operators.requests import prepare_requests
from pricegrove.operators.staging import checkpoint
from pricegrove.schema import REQUEST_ID
from pricegrove.sources.commits import CommitLog
from pricegrove.sources.files import write_table

_QUOTES_SCHEMA = """
    request_id bigint, request_day date, model_name string, predicted double, old_predicted double, outcome string
"""


def price_requests_in_period(
    requests: DataFrame,
    model: PriceModel,
    model_name: str,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Price the raw requests dated from ``since`` (inclusive) to ``before`` (exclusive). Both bounds are optional."""
    if since:
        requests = requests.where(
            F.col("requested_at") >= F.lit(since).cast("timestamp_ntz")
        )
    if before:
        requests = requests.where(
            F.col("requested_at") < F.lit(before).cast("timestamp_ntz")
        )
    request_day = F.col("requested_at").cast("date").alias("request_day")
    predictions = predict(prepare_requests(requests), model)
    return predictions.select(
        REQUEST_ID, request_day, F.lit(model_name).alias("model_name"), "predicted"
    )


class QuoteStore:
    """Store of the latest quote per request, partitioned by month so an upsert rewrites only changed partitions.

    ``outcome`` is ``kept`` for quotes from the initial load, and ``inserted`` or ``updated`` for later ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = CommitLog(spark, path)

    def quotes(self) -> DataFrame:
        return self.folder.latest_partitions("quotes", _QUOTES_SCHEMA)

    def upsert(self, quotes: DataFrame) -> None:
        """Upsert quotes from ``price_requests_in_period``. Unchanged quotes are left as is, so reruns are idempotent."""
        if not self.folder.has():
            self._commit(
                quotes.withColumns(
                    {
                        "old_predicted": F.lit(None).cast("double"),
                        "outcome": F.lit("kept"),
                    }
                )
            )
            return
        incoming = checkpoint(quotes)
        existing = self.folder.latest_partitions(
            "quotes", _QUOTES_SCHEMA, _collect_months(incoming)
        )
        joined = existing.join(
            incoming.withColumnsRenamed(
                {"model_name": "new_model", "predicted": "new_price"}
            ),
            [REQUEST_ID, "request_day"],
            "full",
        )
        is_changed = F.expr(
            "new_model is not null and not (new_model <=> model_name and new_price <=> predicted)"
        )
        updates = {
            "model_name": F.col("new_model"),
            "predicted": F.col("new_price"),
            "old_predicted": F.col("predicted"),
            "outcome": F.when(F.isnull("model_name"), "inserted").otherwise("updated"),
        }
        merged_columns = {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
        merged = checkpoint(
            joined.withColumns({**merged_columns, "changed": is_changed})
        )
        if changed_months := _collect_months(merged.where("changed")):
            self._commit(
                merged.where(_month_partition().isin(changed_months)).select(
                    *existing.columns
                )
            )

    def _commit(self, quotes: DataFrame) -> None:
        with self.folder.commit("quotes") as commit_dir:
            write_table(
                quotes.withColumn("month", _month_partition()),
                f"{commit_dir}/quotes",
                partition_by="month",
            )


def _month_partition() -> Column:
    return F.trunc("request_day", "month").cast("string")


def _collect_months(quotes: DataFrame) -> set[str]:
    return {
        month for (month,) in quotes.select(_month_partition()).distinct().collect()
    }
