"""Store token ids as one concatenated array in document order, with Elias-Fano encoded document boundaries.

The array is split into shards, one per task. The output folder contains:

* ``shards/<name>.ids``: little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
* ``shards/<name>.idx``: a header, then the document boundaries and document ids, both Elias-Fano encoded;
* ``manifest``: a Parquet table listing each shard and its offset in the full array. It is written last.
"""

import math
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricegrove.llm import pretokens, task_files
from pricegrove.llm.arrays import (
    chunks,
    to_list_array,
    counts_to_offsets,
    ranges,
    to_binary_array,
)
from pricegrove.llm.elias_fano import EliasFano
from pricegrove.operators.ranking import with_running_totals
from pricegrove.operators.staging import checkpoint
from pricegrove.session import arrow_batches_within, get_task_slots
from pricegrove.sources.files import qualify_path, write_table

_MAGIC = b"PGTOKEN1"
# Magic number, bytes per token id, first document id. Other document ids are stored as deltas from the first.
_HEADER_FORMAT = "<8sBq"
_DOCUMENTS_PER_READ = 1 << 14
_TOKENS_PER_READ = 1 << 20
_REMEMBERED_BYTES = 24 << 20
# Keep batches small: JVM buffers and Python arrays together use many times the batch size, all of it off-heap.
_BATCH_BYTES = 4 << 20


def write_token_files(
    rows: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and write the token ids to a new folder, sorted by document id.

    Returns the manifest: ``shard``, ``first_doc_id``, ``last_doc_id``, ``n_docs``, ``n_tokens`` and ``start``.
    A shard covers about ``shard_bytes`` of text, or less if that would leave cores idle.

    Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped. Rows that share an id are
    written consecutively, ordered by a hash of the text, which preserves the duplicates in an upsampled mixture.
    """
    spark = rows.sparkSession
    folder = task_files.create_output_folder(spark, folder)
    docs = rows.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(math.ceil(total_bytes / shard_bytes), get_task_slots(spark))
    # Salt with the source partition id so that duplicates of one row can spread across several shards.
    salted_docs = docs.withColumns(
        {"variant": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = salted_docs.repartitionByRange(
        num_partitions, "doc_id", "variant", "origin"
    ).sortWithinPartitions("doc_id", "variant")
    shards = sorted_docs.select("doc_id", "text").mapInArrow(
        partial(
            _write_partition,
            folder,
            pretokens.broadcast_tokenizer(spark, tokenizer_path),
            end_id,
        ),
        "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    with arrow_batches_within(spark, _BATCH_BYTES):
        written_shards = checkpoint(shards)
    manifest = with_running_totals(
        written_shards, [], ["first_doc_id", "shard"], {"tokens": F.col("n_tokens")}
    )
    return write_table(
        manifest.select(*shards.columns, F.col("tokens_before").alias("start")),
        f"{folder}/manifest",
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document as ``doc_id``, ``start`` (offset in the full array), ``n_tokens`` and ``ids``.

    ``ids`` is an integer array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder, packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


class ShardReader:
    """Random-access reader for one shard, for Spark tasks or a training loop. The index stays compressed in memory."""

    def __init__(self, folder: str, name: str):
        self._stem = f"{folder}/shards/{name}"
        with task_files.open_random_access(f"{self._stem}.idx") as source:
            index_bytes = source.read()
        magic, self._width, self._first_id = struct.unpack_from(
            _HEADER_FORMAT, index_bytes
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._stem}.idx is not a token index.")
        self.boundaries, end = EliasFano.from_bytes(
            index_bytes, struct.calcsize(_HEADER_FORMAT)
        )
        self._distances, _ = EliasFano.from_bytes(index_bytes, end)

    def __len__(self) -> int:
        return len(self._distances)

    def doc_ids(self, first: int, end: int) -> np.ndarray:
        return self._distances.between(first, end).view(np.int64) + self._first_id

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)`` within this shard."""
        with task_files.open_random_access(f"{self._stem}.ids") as source:
            data = source.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}", stop - start)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Return the token ids of each document stored under ``doc_id``."""
        delta = doc_id - self._first_id
        matches = range(
            bisect_left(self._distances, delta), bisect_right(self._distances, delta)
        )
        return [
            self.tokens(self.boundaries[index], self.boundaries[index + 1])
            for index in matches
        ]


def _write_partition(
    folder: str, shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is not None:
        yield _write_shard(
            folder,
            pretokens.get_worker_tokenizer(shared),
            end_id,
            chain([first_batch], batches),
        )
    # Python workers are reused, and would otherwise retain the memory allocated for their largest block.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _write_shard(
    folder: str, tokenizer: Tokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    dtype = np.dtype(
        "<u2" if max(end_id + 1, tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
    )
    encoder = _CachingEncoder(tokenizer, dtype)
    name = task_files.task_attempt_file_name()
    doc_id_chunks = []
    doc_lengths = []
    with task_files.create(f"{folder}/shards/{name}.ids") as sink:
        for vocabulary, parts in pretokens.dictionary_encode_blocks(batches):
            token_ids, starts, sizes = encoder.encode(vocabulary)
            for part in parts:
                doc_ends = counts_to_offsets(sizes[part.codes])[np.cumsum(part.counts)]
                sink.write(
                    np.insert(
                        token_ids[ranges(starts[part.codes], sizes[part.codes])],
                        doc_ends,
                        end_id,
                    )
                )
                doc_id_chunks.append(part.block["doc_id"].to_numpy().copy())
                doc_lengths.append(np.diff(doc_ends, prepend=0) + 1)
    doc_ids = np.concatenate(doc_id_chunks)
    boundaries = counts_to_offsets(np.concatenate(doc_lengths))
    with task_files.create(f"{folder}/shards/{name}.idx") as sink:
        sink.write(struct.pack(_HEADER_FORMAT, _MAGIC, dtype.itemsize, doc_ids[0]))
        sink.write(EliasFano.encode(boundaries).to_bytes())
        sink.write(EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes())
    stats = {
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "n_docs": [len(doc_ids)],
        "n_tokens": boundaries[-1:],
    }
    return pa.record_batch({"shard": [name]} | stats)


class _CachingEncoder:
    """Pre-token encoder with a per-task cache, which is cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self._tokenizer, self._kind = tokenizer, kind
        self._forget()

    def encode(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pre-tokens, returning a flat token id array and each pre-token's offset and length in it."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # index_in builds a hash table from value_set, so pass the smaller array there.
        vocab_indices = (
            pc.index_in(self._known, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        token_ids, sizes = [self._pieces], [self._sizes]
        for string_batch in pretokens.iter_string_batches(cache_misses):
            encoding = self._tokenizer.encode(
                string_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, self._kind))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(string_batch)
                )
            )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._pieces, self._sizes = np.concatenate(token_ids), np.concatenate(sizes)
        return (
            self._pieces,
            counts_to_offsets(self._sizes)[cache_indices],
            self._sizes[cache_indices],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._pieces, self._sizes = np.empty(0, self._kind), np.empty(0, np.int64)


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        reader = ShardReader(folder, entry["shard"])
        for base in range(0, len(reader), _DOCUMENTS_PER_READ):
            offsets = reader.boundaries.between(
                base, min(base + _DOCUMENTS_PER_READ, len(reader)) + 1
            ).astype(np.int64)
            for first, end in chunks(offsets, _TOKENS_PER_READ):
                bounds = offsets[first : end + 1]
                token_ids = reader.tokens(int(bounds[0]), int(bounds[-1])).astype("<i4")
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids(base + first, base + end),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": (
                            to_binary_array(token_ids, 4 * (bounds - bounds[0]))
                            if packed
                            else to_list_array(token_ids, np.diff(bounds))
                        ),
                    }
                )
