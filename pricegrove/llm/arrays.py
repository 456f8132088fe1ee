"""NumPy views of Arrow text columns, for vectorized word tokenization and hashing within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def chunks(
    offsets: np.ndarray, max_size: int, max_runs: int = 1 << 62
) -> Iterator[tuple[int, int]]:
    """Group consecutive runs into ``(start, end)`` chunks of bounded size. An oversized run gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_runs)
        yield start, end
        start = end


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a text column and each text's offset into them. The column must not contain nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 18, max_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole documents. The defaults keep each block's arrays in the CPU cache."""
    for batch in batches:
        for start, end in chunks(utf8_buffers(batch["text"])[1], max_bytes, max_rows):
            yield batch.slice(start, end - start)


def iter_tile_groups(
    batches: Iterable[pa.RecordBatch], column: str = "text", min_size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` into groups of just enough whole tiles for ``column`` to reach ``min_size``."""
    buffered, size = [], 0
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        values = batch[column]
        offsets = (
            values.offsets.to_numpy()
            if pa.types.is_list(values.type)
            else utf8_buffers(values)[1]
        )
        start = 0
        while start < len(batch):
            if size >= min_size and tiles[start] != buffered[-1]["tile"][-1].as_py():
                yield pa.concat_batches(buffered)
                buffered, size = [], 0
            threshold_row = start + np.searchsorted(
                offsets[start + 1 : -1], offsets[start] + min_size - size
            )
            end = int(np.searchsorted(tiles, tiles[threshold_row], "right"))
            buffered.append(batch[start:end])
            start, size = end, size + int(offsets[end] - offsets[start])
    if buffered:
        yield pa.concat_batches(buffered)


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Compute an order-independent 128-bit digest for each consecutive run of distinct hashes."""
    offsets = counts_to_offsets(sizes)
    halves = [
        np.diff(np.cumulative_sum(half, include_initial=True)[offsets])
        for half in (hashes, mix64(hashes))
    ]
    return to_binary_array(np.stack(halves, axis=1), np.arange(len(offsets)) * 16)


def make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if lower_case else bytes(range(256))
    return bytes(_SPACE if byte in separators else byte for byte in table)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``t`` spans word indices ``first[t]:first[t + 1]``."""

    data: np.ndarray
    edges: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        raw, offsets = utf8_buffers(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        )
        # The padding terminates the last word and allows an 8-byte load from any position.
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(data, edges, np.searchsorted(edges, offsets, "right") // 2)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def take(self, positions: np.ndarray) -> pa.BinaryArray:
        """Return the words at the given positions."""
        if not len(positions):
            return pa.array([], pa.binary())
        return to_binary_array(self.data, self.edges).take(2 * positions)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed eight bytes at a time."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        byte_offsets = 8 * ranges(1, num_tail_chunks)
        tail_chunks = (
            uint64_view[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` consecutive words."""
    num_ngrams = max(len(word_hashes) - length + 1, 0)
    ngrams = word_hashes[:num_ngrams].copy()
    for offset in range(1, length):
        ngrams *= GOLDEN_GAMMA
        ngrams += word_hashes[offset : offset + num_ngrams]
    return mix64(ngrams)
