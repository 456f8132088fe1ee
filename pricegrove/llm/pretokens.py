"""Split texts into pre-tokens, so that a tokenizer runs once per distinct pre-token instead of once per occurrence.

A text is split where whitespace follows non-whitespace, and where sentence punctuation follows an ASCII letter.
Word-level and byte-level BPE tokenizers never merge across these boundaries. Finer splitting, normalisation and
special tokens are left to the tokenizer itself, so the tokens are identical to those from encoding the whole text.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricegrove.llm.arrays import (
    WHITE_SPACE,
    chunks,
    to_binary_array,
    iter_text_blocks,
    utf8_buffers,
)

# Pre-tokens are deduplicated within blocks of this many bytes of text, which bounds per-task memory.
BLOCK_BYTES = 32 << 20

_PUNCTUATION = b".,;:!?"
# Non-ASCII characters that regular expressions may treat as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_PROBE_TEXT = "It's  3.5  km,\n\n\tCafé! é. x's...\r\n 中文 ok? "

# Split between two bytes if the first's _END_BOUNDARY_FLAGS and the second's _START_BOUNDARY_FLAGS share a bit.
_END_BOUNDARY_FLAGS = bytes(
    (byte > 0x20) | 2 * bytes([byte]).isalpha() for byte in range(256)
)
_START_BOUNDARY_FLAGS = bytes(
    (byte in WHITE_SPACE) | 2 * (byte in _PUNCTUATION) for byte in range(256)
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast a ``tokenizers`` JSON file. Raises ValueError if the tokenizer merges across pre-tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe_text = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    pre_tokens = decode_pre_tokens(cut(pa.array([probe_text]))[0])
    pretokenized_ids = tokenizer.encode(
        pre_tokens, is_pretokenized=True, add_special_tokens=False
    ).ids
    if pretokenized_ids != tokenizer.encode(probe_text, add_special_tokens=False).ids:
        raise ValueError(
            f"The tokenizer {path} does not encode words independently of their neighbours."
        )
    return spark.sparkContext.broadcast(tokenizer)


def get_worker_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Return the broadcast tokenizer, disabling its own parallelism by default in favour of Spark's.

    Each worker deserializes it once and reuses it across tasks. Every additional instance would leak its word cache.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer_broadcast.value


def cut(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts losslessly, returning all pre-tokens in order and the number of pre-tokens per text."""
    data, offsets = utf8_buffers(texts)
    raw_bytes = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    end_flags, start_flags = (
        np.frombuffer(raw_bytes.translate(table), np.uint8)
        for table in (_END_BOUNDARY_FLAGS, _START_BOUNDARY_FLAGS)
    )
    is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def decode_pre_tokens(pre_tokens: pa.Array) -> list[str]:
    """Decode pre-tokens to Python strings, substituting replacement characters for invalid UTF-8."""
    return [
        raw_bytes.decode(errors="replace")
        for raw_bytes in pre_tokens.to_numpy(zero_copy_only=False)
    ]


def iter_string_batches(pre_tokens: pa.Array) -> Iterator[list[str]]:
    """Yield decoded pre-tokens in batches small enough for a single tokenizer call."""
    for start, end in chunks(utf8_buffers(pre_tokens)[1], 1 << 14):
        yield decode_pre_tokens(pre_tokens[start:end])


@dataclass(frozen=True)
class EncodedTexts:
    """A block of documents with its pre-tokens dictionary-encoded as vocabulary indices."""

    block: pa.RecordBatch
    codes: np.ndarray
    counts: np.ndarray


def dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.BinaryArray, list[EncodedTexts]]]:
    """Yield the pre-token vocabulary and the dictionary-encoded texts for each large block of documents."""
    for large_block in iter_text_blocks(batches, BLOCK_BYTES, max_rows=1 << 20):
        blocks = list(iter_text_blocks([large_block]))
        pre_tokens, counts = zip(*(cut(block["text"]) for block in blocks))
        encoded = pa.chunked_array(pre_tokens).dictionary_encode()
        codes = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        ).to_numpy()
        codes_per_block = np.split(
            codes, np.cumsum([len(chunk) for chunk in pre_tokens[:-1]], dtype=np.int64)
        )
        vocabulary = (
            encoded.chunks[-1].dictionary if len(codes) else pa.array([], pa.binary())
        )
        del pre_tokens, encoded
        yield vocabulary, list(map(EncodedTexts, blocks, codes_per_block, counts))
