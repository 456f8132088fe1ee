"""Exact token counts without encoding the corpus: each distinct pre-token is tokenized once."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.llm import pretokens
from pricegrove.llm.arrays import run_indices, utf8_buffers
from pricegrove.llm.corpus import documents, materialize_table

_HEAD_ENTRY_BYTES = 128
_TIE_BREAK_BUCKETS = 32
_FREQUENCIES_SCHEMA = "doc_id long, pre_token binary, amount long, n_bytes long"


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    head_size: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without added special tokens.

    The first pass finds the distinct pre-tokens in the corpus and counts the subword pieces of each. The second
    pass joins those counts to each document's pre-token frequencies and sums the products. At most ``head_size``
    frequent pre-tokens of up to 128 bytes (the head) are broadcast and joined map-side. This bounds the broadcast
    size and keeps hot keys out of the shuffle join for the rest (the tail). Results do not depend on ``head_size``.

    Null or empty text has zero bytes and zero tokens. Rows with a null id are dropped, and rows that share an id
    are deduplicated by keeping the maximum text.
    """
    spark = df.sparkSession
    docs = documents(df, id_column, text_column)
    piece_counts = materialize_table(
        count_pre_token_pieces(docs, tokenizer_path), "piece-counts"
    )
    head = (
        top_pre_tokens(piece_counts, head_size).select("pre_token", "pieces").toArrow()
    )
    count_frequencies = partial(
        _count_document_frequencies, spark.sparkContext.broadcast(head.combine_chunks())
    )
    frequencies = materialize_table(
        docs.mapInArrow(count_frequencies, _FREQUENCIES_SCHEMA), "pre-token-frequencies"
    )

    head_counts = frequencies.where("n_bytes IS NOT NULL").select(
        "doc_id", "n_bytes", F.col("amount").alias("tokens")
    )
    tail_counts = frequencies.join(piece_counts, "pre_token").select(
        "doc_id", F.expr("amount * pieces AS tokens")
    )
    return (
        head_counts.unionByName(tail_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens"))
    )


def count_pre_token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and its number of subword ``pieces``."""
    tokenizer = pretokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return (
        docs.select("text")
        .mapInArrow(_count_occurrences, "pre_token binary, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(
            partial(_add_piece_counts, tokenizer),
            "pre_token binary, occurrences long, pieces long",
        )
    )


def top_pre_tokens(piece_counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent short pre-tokens in a materialized table.

    The cutoff comes from a histogram of ``occurrences`` with a few thousand buckets, using a hash to break ties.
    A sort with a limit would instead send ``limit`` rows from every partition through a single task.
    """
    bucket = F.floor(4 * F.log2("occurrences")) * _TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("pre_token"), F.lit(_TIE_BREAK_BUCKETS)
    )
    candidates = piece_counts.where(F.length("pre_token") <= _HEAD_ENTRY_BYTES)
    for cutoff, bucket_size in sorted(
        candidates.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - bucket_size) < 0:
            return candidates.where(bucket > cutoff)
    return candidates


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for vocabulary, parts in pretokens.dictionary_encode_blocks(batches):
        occurrences = np.zeros(len(vocabulary), np.int64)
        for part in parts:
            np.add.at(occurrences, part.codes, 1)
        yield pa.record_batch({"pre_token": vocabulary, "occurrences": occurrences})


def _add_piece_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = pretokens.get_worker_tokenizer(shared)
    for batch in batches:
        piece_counts = [
            len(encoding)
            for string_batch in pretokens.iter_string_batches(batch["pre_token"])
            for encoding in tokenizer.encode_batch_fast(
                string_batch, add_special_tokens=False
            )
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _count_document_frequencies(
    head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, yield one row with its byte and head token counts, and one per distinct tail pre-token."""
    for vocabulary, parts in pretokens.dictionary_encode_blocks(batches):
        head_pieces = head.value["pieces"].take(
            pc.index_in(vocabulary, value_set=head.value["pre_token"])
        )
        piece_counts = head_pieces.fill_null(0).to_numpy()
        is_tail = head_pieces.is_null().to_numpy()
        for part in parts:
            doc_ids = part.block["doc_id"]
            doc_indices = run_indices(part.counts)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "pre_token": pa.nulls(len(doc_ids), pa.binary()),
                    "amount": np.bincount(
                        doc_indices, piece_counts[part.codes], len(doc_ids)
                    ).astype(np.int64),
                    "n_bytes": np.diff(utf8_buffers(part.block["text"])[1]),
                }
            )
            tail_indices = np.flatnonzero(is_tail[part.codes])
            packed_keys, frequencies = np.unique(
                doc_indices[tail_indices] << 32 | part.codes[tail_indices],
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(packed_keys >> 32),
                    "pre_token": vocabulary.take(packed_keys & 0xFFFFFFFF),
                    "amount": frequencies,
                    "n_bytes": pa.nulls(len(packed_keys), pa.int64()),
                }
            )
