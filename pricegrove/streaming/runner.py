"""Shared streaming utilities: a file source, an exactly-once sink and request deduplication across batches."""

from collections.abc import Callable
from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricegrove.operators.requests import prepare_requests
from pricegrove.sources.commits import CommitLog

# Cap the micro-batch size so that little work is lost if the query stops while processing a backlog.
_BATCH_BYTES = 64 << 30

_SEEN_KEY = ["request_day", "request_id"]
_SEEN = "request_day date, request_id bigint"


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema."""
    if path.endswith(".parquet"):
        # The file source treats a plain path as a directory, but accepts a glob that matches a single file.
        parent, name = split(path)
        path = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", _BATCH_BYTES)
        .parquet(path)
    )


def deduplicate_requests(batch_df: DataFrame, commit_log: CommitLog) -> DataFrame:
    """Prepare a batch's requests, add ``request_day`` and drop those in the ``seen`` table of earlier commits.

    Retries can arrive arbitrarily late, so a watermark cannot expire the keys. Deduplicating per batch also collapses
    retry storms before the shuffle, and only reads the keys for days that occur in the batch.
    """
    request_day = F.col("requested_at").cast("date").alias("request_day")
    requests = prepare_requests(batch_df).select("*", request_day)
    if not commit_log.has():
        return requests
    return requests.join(
        commit_log.search("seen", _SEEN, batch_df.select(request_day), "request_day"),
        _SEEN_KEY,
        "anti",
    )


def build_seen_requests_table(
    requests: DataFrame, commit_log: CommitLog
) -> dict[str, DataFrame]:
    """Build the ``seen`` table of request keys for the next commit, used to deduplicate later batches."""
    return {
        "seen": commit_log.compacting("seen", requests.select(*_SEEN_KEY), _SEEN_KEY)
    }


def start_stream(
    stream_df: DataFrame,
    commit_log: CommitLog,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch as one commit by calling ``write_batch(batch_df, commit_dir)``.

    A batch replayed after a restart is skipped if its commit was already published, which gives exactly-once
    semantics. With an ``interval`` such as ``"30 seconds"`` the query runs indefinitely; without one it processes
    the available data and terminates.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (commit_log.newest() or "").endswith(f"-batch{batch_id}"):
            # A skipped batch must still be evaluated so that aggregation state advances.
            batch_df.write.format("noop").mode("append").save()
            return
        with commit_log.commit(f"batch{batch_id}") as commit_dir:
            write_batch(batch_df, commit_dir)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{commit_log.path}/stream"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
