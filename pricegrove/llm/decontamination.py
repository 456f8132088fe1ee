"""Find benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of ``window`` consecutive words contains several overlapping k-grams, and the one with the smallest hash
is its fingerprint. The choice depends only on the window's contents, so a window shared by a document and a benchmark
item has the same fingerprint at the same offset on both sides. Joining on fingerprints and extending each match word
by word therefore finds every shared window. The extension compares the actual words, so there are no false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.llm.arrays import (
    Words,
    make_translation_table,
    ngram_hashes,
    to_list_array,
    ranges,
    iter_text_blocks,
)
from pricegrove.llm.corpus import documents
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_TRANSLATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not bytes([byte]).isalnum()), lower_case=True
)
_MAX_FILTER_BITS = 1 << 27
_FINGERPRINTS_TYPE = (
    "array<struct<fingerprint long, window int, position long,"
    " gram array<binary>, before array<binary>, after array<binary>>>"
)


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Report the spans of each document that match at least ``window`` consecutive words of a benchmark item.

    Returns ``doc_id``, ``n_words``, ``spans`` (merged word ranges ``[start, end)``), ``n_hit`` (number of matched
    words), ``item_ids`` (distinct, sorted as strings) and ``contaminated`` (at least one word and at least
    ``min_percent`` percent of the words match). A-Z is lower-cased. Items shorter than the window must match in full.

    Null and empty texts have no words, in both documents and items. Items with a null id still match but are not
    listed, and duplicate item ids are listed once. Documents with a null id are dropped, and duplicate document ids
    keep the row with the greatest text.

    The corpus is scanned once and never shuffled. A Bloom filter of at most 16 MiB prunes fingerprints that occur in
    no item; the rest go through a broadcast join or, for a large benchmark, a shuffle join.
    """
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("item_id"),
        F.coalesce(F.col(item_text_column).cast("string"), F.lit("")).alias("text"),
    )
    winnowed = items.mapInArrow(
        partial(_winnow_items, window),
        f"item_id string, fingerprints {_FINGERPRINTS_TYPE}",
    )
    renames = {name: f"item_{name}" for name in ("gram", "before", "after")}
    item_fingerprints = checkpoint_with_stats(
        winnowed.select("item_id", F.inline("fingerprints"))
        .drop("position")
        .withColumnsRenamed(renames)
        .distinct()
    )
    windows = item_fingerprints.frame.agg(F.collect_set("window")).first()[0] or [
        window
    ]
    winnow_docs = partial(
        _winnow_documents,
        windows,
        df.sparkSession.sparkContext.broadcast(_build_bit_filter(item_fingerprints)),
    )
    docs = documents(df, id_column, text_column)
    doc_fingerprints = checkpoint(
        docs.mapInArrow(
            winnow_docs, f"doc_id long, n_words long, fingerprints {_FINGERPRINTS_TYPE}"
        )
    )

    matches = skew_aware_join(
        doc_fingerprints.select("doc_id", F.inline("fingerprints")),
        item_fingerprints,
        ["fingerprint", "window"],
        "inner",
    )
    report = doc_fingerprints.select("doc_id", "n_words").join(
        _merge_spans(_extend_matches(matches)), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return report.select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    ).withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")),
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each matching k-gram in both directions and keep the spans that are at least one window long."""
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = (
        F.col("position")
        + F.size("gram")
        + _common_prefix_length("after", "item_after")
    )
    spans = matches.where("gram = item_gram").withColumn(
        "span", F.struct(start.alias("start"), end.alias("end"))
    )
    return spans.where("span.end - span.start >= window")


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    is_equal = F.zip_with(
        left_column,
        right_column,
        lambda left, right: F.coalesce(left == right, F.lit(False)),
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    merged = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return (
        spans.groupBy("doc_id")
        .agg(
            F.collect_set("span").alias("found"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {"starts": F.sort_array("found.start"), "ends": F.sort_array("found.end")}
        )
        .select("doc_id", merged.alias("spans"), "item_ids")
    )


def _build_bit_filter(item_fingerprints: Staged) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark fingerprints, packed into 64-bit words."""
    num_bits = min(1024 << item_fingerprints.rows.bit_length(), _MAX_FILTER_BITS)
    nonzero_words = (
        item_fingerprints.frame.select(
            F.col("fingerprint").bitwiseAND(num_bits - 1).cast("int").alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits"))
        .toArrow()
    )
    bit_filter = np.zeros(num_bits // 64, np.int64)
    bit_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bit_filter


def _winnow_items(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"], _TRANSLATION_TABLE)
        hashes = words.hashes()
        window_sizes = np.minimum(words.counts, window)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            item_indices, flat_fingerprints = _winnow(words, hashes, size)
            fingerprints = to_list_array(
                flat_fingerprints, np.bincount(item_indices, minlength=len(block))
            )
            yield pa.record_batch(
                {"item_id": block["item_id"], "fingerprints": fingerprints}
            ).filter(window_sizes == size)


def _winnow_documents(
    windows: list[int], bit_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.of(block["text"], _TRANSLATION_TABLE)
        hashes = words.hashes()
        index_arrays, fingerprint_arrays = zip(
            *(_winnow(words, hashes, window, bit_filter.value) for window in windows)
        )
        doc_indices = np.concatenate(index_arrays)
        fingerprints = to_list_array(
            pa.concat_arrays(fingerprint_arrays).take(np.argsort(doc_indices)),
            np.bincount(doc_indices, minlength=len(block)),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "fingerprints": fingerprints,
            }
        )


def _winnow(
    words: Words, hashes: np.ndarray, window: int, bit_filter: np.ndarray | None = None
) -> tuple[np.ndarray, pa.StructArray]:
    """Fingerprint every window, returning the source text indices and the fingerprints with their context words."""
    gram_size = window // 2 + 1
    context_size = window - gram_size
    gram_hashes = ngram_hashes(hashes, gram_size).view(np.int64)
    min_hashes = gram_hashes[: max(len(gram_hashes) - context_size, 0)].copy()
    for offset in range(1, context_size + 1):
        np.minimum(
            min_hashes, gram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    window_starts = ranges(words.first[:-1], np.maximum(words.counts - window + 1, 0))
    if bit_filter is not None:
        bit_indices = min_hashes[window_starts] & (64 * len(bit_filter) - 1)
        window_starts = window_starts[
            (bit_filter[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        ]
    gram_starts = np.unique(
        window_starts
        + gram_hashes[window_starts[:, None] + np.arange(context_size + 1)].argmin(
            axis=1
        )
    )

    text_indices = np.searchsorted(words.first, gram_starts, "right") - 1
    positions = gram_starts - words.first[text_indices]
    gram_sizes = np.full(len(gram_starts), gram_size)
    n_before = np.minimum(positions, context_size)
    n_after = np.minimum(
        words.first[text_indices + 1] - gram_starts - gram_size, context_size
    )
    fields = {
        "fingerprint": gram_hashes[gram_starts],
        "window": np.full(len(gram_starts), window, np.int32),
        "position": positions,
        "gram": to_list_array(words.take(ranges(gram_starts, gram_sizes)), gram_sizes),
        "before": to_list_array(
            words.take(np.repeat(gram_starts, n_before) - ranges(1, n_before)), n_before
        ),
        "after": to_list_array(
            words.take(ranges(gram_starts + gram_size, n_after)), n_after
        ),
    }
    return text_indices, pa.record_batch(fields).to_struct_array()
