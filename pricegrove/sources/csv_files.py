"""Read CSV files as a table of numbered lines. Large files are read in parallel, block by block."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricegrove.functions.cells import ends_inside_quotes
from pricegrove.models.arrays import to_numeric_array
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.ranking import with_row_numbers
from pricegrove.operators.staging import checkpoint
from pricegrove.session import new_work_folder
from pricegrove.sources.files import write_table

_BLOCK_KEY = ["file", "block"]
# 0 is outside quotes, 1 is inside quotes.
_QUOTE_STATES = (0, 1)
_FRAGMENT_SCHEMA = """
    file string, block bigint, end int, line_text string,
    before_0 boolean, after_0 boolean, start_0 int, before_1 boolean, after_1 boolean, start_1 int
"""


def read_lines(spark: SparkSession, path: str, count_files: bool = False) -> DataFrame:
    """Read ``file_id``, ``line_no`` and ``line_text`` from a file, directory or glob.

    ``file_id`` is a hash of the file's name and numbered lines, so keys are stable across directories, and new
    content under an existing name counts as a new file. With ``count_files``, ``file_id`` is instead the file's
    position in path order, which guarantees a unique key for every line.
    """
    lines, file_ids = _assign_line_numbers(spark.read.text(path))
    if not count_files:
        digests = lines.groupBy("file").agg(
            F.bit_xor(F.xxhash64("line_no", "line_text")).alias("digest")
        )
        file_ids = digests.select(
            "file",
            F.xxhash64(F.substring_index("file", "/", -1), "digest").alias("file_id"),
        )
    return skew_aware_join(lines, file_ids, ["file"]).select(
        "file_id", "line_no", "line_text"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records like ``read_lines`` with ``count_files``, but preserve line breaks inside quoted fields.

    Each record takes the number of its first line. A block's initial quote state depends on all preceding blocks,
    so each block is parsed for both states and a prefix scan over the per-block results selects the correct one.

    The text is written once, compressed, as fragments split at every possible record boundary. Only records with
    multiple fragments, such as those that cross a block boundary, are shuffled.
    """
    text = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        *_block_columns(),
        text.alias("line_text"),
        ends_inside_quotes(text).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
    )
    fragments = write_table(
        lines.mapInArrow(_pieces, _FRAGMENT_SCHEMA),
        new_work_folder(spark, "csv-pieces"),
    )
    blocks = checkpoint(
        fragments.groupBy(*_BLOCK_KEY).agg(
            F.max("end").alias("lines"),
            F.array(*(F.max_by(f"after_{state}", "end") for state in _QUOTE_STATES))
            .cast("array<int>")
            .alias("effect"),
            *(
                F.max(f"start_{state}").alias(f"start_{state}")
                for state in _QUOTE_STATES
            ),
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    record_start = F.col("shift") + _select_by_quote_state("start")
    block_states = (
        _prefix_scan_quote_states(blocks, file_window)
        .withColumns(
            {
                "state": F.col("before")[0],
                "shift": F.sum("lines").over(file_window) - F.col("lines"),
            }
        )
        .withColumn(
            "carried",
            F.max(record_start).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .join(_assign_file_ids(blocks), "file")
        .select(*_BLOCK_KEY, "file_id", "state", "shift", "carried")
    )
    numbered = skew_aware_join(fragments, block_states, _BLOCK_KEY).withColumn(
        "line_no", F.coalesce(record_start, "carried").cast("int")
    )
    is_partial = _select_by_quote_state("before") | _select_by_quote_state("after")
    record_key = ["file_id", "line_no"]
    parts = F.collect_list(F.struct(F.col("shift") + F.col("end"), "line_text"))
    reassembled = (
        numbered.where(is_partial)
        .groupBy(record_key)
        .agg(F.array_join(F.sort_array(parts).line_text, "\n"))
    )
    records = (
        numbered.where(~is_partial).select(*record_key, "line_text").union(reassembled)
    )
    return records.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge lines into fragments that belong to one record regardless of the block's initial quote state.

    Line numbers are relative to the block, and ``end`` is exclusive. For each initial state, a fragment has the quote
    states ``before`` and ``after`` it and the ``start`` of its record, which is null if that is in an earlier block.
    """
    for (file, block), chunks in groupby(
        _split_batches_by_block(batches),
        lambda chunk: [chunk[name][0].as_py() for name in _BLOCK_KEY],
    ):
        line_offset = 0
        state = np.array([[False], [True]])
        last_start = np.array([[-1], [-1]])
        for chunk in chunks:
            after = _compute_quote_states(
                to_numeric_array(chunk["opens"]),
                to_numeric_array(chunk["stays_open"]),
                state,
            )
            before = np.hstack([state, after[:, :-1]])
            start = np.maximum.accumulate(
                np.where(before, last_start, line_offset + np.arange(len(chunk))),
                axis=1,
            )
            bounds = np.flatnonzero(
                np.r_[True, ~before[:, 1:].all(axis=0), True]
            ).astype(np.int32)
            first, end = bounds[:-1], bounds[1:]
            columns = {
                "file": pa.repeat(file, len(end)),
                "block": pa.repeat(block, len(end)),
                "end": line_offset + end,
                "line_text": pc.binary_join(
                    pa.ListArray.from_arrays(bounds, chunk["line_text"]), "\n"
                ),
            }
            for initial in _QUOTE_STATES:
                columns[f"before_{initial}"], columns[f"after_{initial}"] = (
                    before[initial, first],
                    after[initial, end - 1],
                )
                columns[f"start_{initial}"] = pa.array(
                    start[initial, first], pa.int32(), mask=start[initial, first] < 0
                )
            yield pa.record_batch(columns)
            line_offset = line_offset + len(chunk)
            state = after[:, -1:]
            last_start = start[:, -1:]


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches of lines at block boundaries."""
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY)
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(to_numeric_array(is_boundary)) + 1, len(batch)]
        ):
            yield batch[start:end]


def _compute_quote_states(
    opens: np.ndarray, stays_open: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside quotes, one row per initial state. See ``_prefix_scan_quote_states``."""
    flips = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return (
        np.where(last_reset >= 0, (opens + flips)[last_reset], initial_states) + flips
    ) % 2 == 1


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("state") == 0, F.col(f"{prefix}_0")).otherwise(
        F.col(f"{prefix}_1")
    )


def _prefix_scan_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``before``: the quote state (1 inside quotes, else 0) before each transition, indexed by initial state.

    A transition's ``effect`` maps its input state to its output state. It preserves the state, flips it or resets it
    to a constant, so only the last reset and the flips after it matter.
    """
    effect = F.col("effect")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.count_if(effect[0] > effect[1]).over(preceding)
    last_reset = F.last(
        F.when(effect[0] == effect[1], effect[0] + F.col("flips")), ignorenulls=True
    ).over(preceding)
    states = (
        (F.coalesce(last_reset, F.lit(state)) + F.col("flips")) % 2 for state in (0, 1)
    )
    return (
        transitions.withColumn("flips", flips)
        .withColumn("before", F.array(*states).cast("array<int>"))
        .drop("flips")
    )


def _assign_line_numbers(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with ``file``, ``block`` and ``line_no``, and each file's ``file_id`` in path order."""
    lines = checkpoint(
        text_df.select(
            *_block_columns(),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    blocks = checkpoint(
        lines.groupBy(*_BLOCK_KEY).agg(
            F.count("*").alias("lines"), F.min("position").alias("first")
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    with_offsets = skew_aware_join(
        lines,
        blocks.select(*_BLOCK_KEY, (lines_before - F.col("first")).alias("shift")),
        _BLOCK_KEY,
    )
    numbered = with_offsets.select(
        *_BLOCK_KEY,
        (F.col("position") + F.col("shift")).cast("int").alias("line_no"),
        "line_text",
    )
    return numbered, _assign_file_ids(blocks)


def _assign_file_ids(blocks: DataFrame) -> DataFrame:
    return with_row_numbers(blocks.select("file").distinct(), [], ["file"], "file_id")


def _block_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    ]
