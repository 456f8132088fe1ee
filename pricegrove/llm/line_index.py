"""Executor-side steps of line deduplication: sort words by rarity, index prefixes, then filter and verify pairs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from pricegrove.llm import arrays
from pricegrove.llm.arrays import (
    Words,
    chunks,
    to_list_array,
    counts_to_offsets,
    run_indices,
    ranges,
    run_start_mask,
    iter_text_blocks,
)
from pricegrove.llm.similarity import Jaccard, parity_bitmaps
from pricegrove.models.arrays import coalesce_batches

COUNTS_SCHEMA = "first int, counters array<short>, occurrences array<long>"
LEVELS_SCHEMA = "first int, levels binary, words long"
LINES_SCHEMA = "doc_id long, line_no int, digest binary, parts binary, prefixes binary, frequent array<long>"
POSTINGS_SCHEMA = (
    "tile int, token array<long>, size array<int>, position array<int>, parity array<long>,"
    " doc_id array<long>, line_no array<int>"
)
CANDIDATES_SCHEMA = "doc_id long, line_no int, earliest_doc long, earliest_line int"

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.WHITE_SPACE, lower_case=True)
# A token is a word's rarity level followed by this many bits of its hash.
_HASH_BITS = 32
_LINE_BITS = 12
_PART_DTYPE = np.dtype([("size", "<i4"), ("parity", "<i8")])
# Sets up to each of these sizes are split into 1, 4, 16, ... parts.
_PART_LIMITS = 64 * 4 ** np.arange(9)
_COUNTERS_PER_CHUNK = 1 << 12
_LINES_AT_ONCE = 50_000
_PAIRS_AT_ONCE = 1 << 16
_WORDS_AT_ONCE = 1 << 20

Postings = dict[str, np.ndarray]


@dataclass(frozen=True)
class LineMatcher:
    """Matching settings: similarity threshold, broadcast rarity level per counter, and long posting list cutoff."""

    similarity: Jaccard
    levels: Broadcast
    list_rows: int


def count_words(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's word occurrences in hashed counters, yielding one row per chunk of counters."""
    totals = np.zeros(counters, np.int64)
    for block in iter_text_blocks(batches):
        np.add.at(
            totals,
            _counter_index(
                Words.of(block["text"], _TRANSLATION_TABLE).hashes(), counters
            ),
            1,
        )
    chunk_ids, chunk_offsets = np.divmod(np.flatnonzero(totals), _COUNTERS_PER_CHUNK)
    nonempty_chunks, sizes = np.unique(chunk_ids, return_counts=True)
    columns = {
        "counters": to_list_array(chunk_offsets.astype(np.int16), sizes),
        "occurrences": to_list_array(totals[totals > 0], sizes),
    }
    yield pa.record_batch(
        {"first": (nonempty_chunks * _COUNTERS_PER_CHUNK).astype(np.int32)} | columns
    )


def level_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one chunk of counters across all partitions and convert the totals to rarity levels."""
    totals = np.zeros(_COUNTERS_PER_CHUNK, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            batch["counters"].flatten().to_numpy(),
            batch["occurrences"].flatten().to_numpy(),
        )
    yield pa.record_batch(
        {
            "first": batch["first"][:1],
            "levels": [_rarity_level(totals).tobytes()],
            "words": [totals.sum()],
        }
    )


def index_lines(
    rule: LineMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the word set digest, packed parts and packed prefixes of each line that contains a word.

    ``frequent`` lists the prefix tokens that occur often enough to have a long posting list.
    """
    for block in iter_text_blocks(batches, 1 << 20):
        split_texts = pc.split_pattern(block["text"].cast(pa.binary()), "\n")
        line_counts = split_texts.value_lengths().to_numpy()
        doc_ids = block["doc_id"].take(run_indices(line_counts))
        line_nos = ranges(0, line_counts).astype(np.int32)
        lines = pa.record_batch(
            {"doc_id": doc_ids, "line_no": line_nos, "text": split_texts.flatten()}
        )
        yield from (
            sketch_batch.filter(sizes > 0)
            for sketch_batch, sizes in _sketch_lines(lines, rule)
        )


def post_lines(
    rule: LineMatcher, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the postings of indexed lines, excluding ``skipped`` tokens, grouped into one row per token bucket."""
    for lines in coalesce_batches(batches, _LINES_AT_ONCE):
        postings, _ = _postings(lines, rule.similarity)
        included_idx = np.flatnonzero(
            ~np.isin(postings["token"], lines["skipped"].flatten().to_numpy())
        )
        keys = np.sort(postings["token"][included_idx] % buckets << 32 | included_idx)
        bucket_ids, sizes = np.unique(keys >> 32, return_counts=True)
        columns = {
            name: to_list_array(column.take(keys & 0xFFFFFFFF), sizes)
            for name, column in postings.items()
        }
        yield pa.record_batch({"tile": bucket_ids.astype(np.int32)} | columns)


def filter_lists(
    similarity: Jaccard, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each posting list, yield the lines in a pair that passes all filters, each with the earliest such line."""
    for bucket in arrays.iter_tile_groups(batches, "token", _PAIRS_AT_ONCE):
        postings = {
            name: bucket[name].flatten().to_numpy() for name in bucket.column_names[1:]
        }
        is_candidate = np.zeros(len(postings["token"]), bool)
        for later, earlier in _iter_candidate_pairs(
            postings, ~is_candidate, similarity
        ):
            is_candidate[later] = is_candidate[earlier] = True
        line_no, doc_id, token = keys = [
            postings[name][is_candidate] for name in ("line_no", "doc_id", "token")
        ]
        order = np.lexsort(keys)
        is_list_start = run_start_mask(token[order])
        earliest = order[is_list_start][is_list_start.cumsum() - 1]
        names = ["doc_id", "line_no", "earliest_doc", "earliest_line"]
        yield pa.record_batch(
            [doc_id[order], line_no[order], doc_id[earliest], line_no[earliest]], names
        )


def verify_tiles(
    rule: LineMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the probe lines that match an earlier line in their tile by exact Jaccard similarity."""
    for lines in arrays.iter_tile_groups(batches):
        sketches = pa.concat_batches(
            [sketch_batch for sketch_batch, _ in _sketch_lines(lines, rule)]
        )
        postings, line_idx = _postings(sketches, rule.similarity)
        postings["token"] = postings["token"] ^ lines["tile"].to_numpy()[line_idx]
        word_sets = _WordSets(lines["text"])
        is_matched = np.zeros(len(lines), bool)
        for later, earlier in _iter_candidate_pairs(
            postings, np.asarray(lines["probe"])[line_idx], rule.similarity
        ):
            pairs = np.unique(
                (line_idx[later] << 32 | line_idx[earlier])[
                    ~is_matched[line_idx[later]]
                ]
            )
            # Check one candidate per line first, since that resolves most lines.
            for pairs_to_check in (pairs[run_start_mask(pairs >> 32)], pairs):
                left_idx, right_idx = np.divmod(
                    pairs_to_check[~is_matched[pairs_to_check >> 32]], 1 << 32
                )
                is_matched[
                    left_idx[word_sets.match(left_idx, right_idx, rule.similarity)]
                ] = True
        yield lines.select(["doc_id", "line_no"]).filter(is_matched)


class _WordSets:
    """The distinct words of each line in a batch, compared by value rather than by hash."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, _TRANSLATION_TABLE)
        codes = (
            words.take(np.arange(words.first[-1]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._entries = np.unique(run_indices(words.counts) << 32 | codes)
        self._sizes = np.bincount(self._entries >> 32, minlength=len(texts))
        self._starts = counts_to_offsets(self._sizes)

    def match(
        self, left_idx: np.ndarray, right_idx: np.ndarray, similarity: Jaccard
    ) -> np.ndarray:
        sizes = self._sizes[right_idx]
        intersection_sizes = np.zeros(len(left_idx), np.int64)
        for chunk in (
            slice(*bounds)
            for bounds in chunks(counts_to_offsets(sizes), _WORDS_AT_ONCE)
        ):
            codes = (
                self._entries[ranges(self._starts[right_idx[chunk]], sizes[chunk])]
                & 0xFFFFFFFF
            )
            lookup_keys = np.repeat(left_idx[chunk] << 32, sizes[chunk]) | codes
            is_shared = (
                self._entries.take(
                    np.searchsorted(self._entries, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            intersection_sizes[chunk] = np.bincount(
                run_indices(sizes[chunk]), is_shared
            )
        return similarity.holds(
            intersection_sizes, self._sizes[left_idx] + sizes - intersection_sizes
        )


def _counter_index(hashes: np.ndarray, counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (counters - 1)


def _rarity_level(occurrences: np.ndarray | int) -> np.ndarray:
    """Quantize a count to one byte on a logarithmic scale. Only counts up to 1 map to level 0."""
    return np.minimum(np.ceil(6 * np.log2(np.maximum(occurrences, 1))), 255).astype(
        np.uint8
    )


def _sketch_lines(
    lines: pa.RecordBatch, rule: LineMatcher
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of line sketches in ``LINES_SCHEMA``, each with the sizes of its word sets."""
    for block in iter_text_blocks([lines], 1 << 20, 1 << _LINE_BITS):
        hashes, tokens, sizes = _sort_word_sets_by_rarity(
            Words.of(block["text"], _TRANSLATION_TABLE), rule.levels.value
        )
        part_line_idx, parts, prefixes = _partition_word_sets(
            hashes, tokens, sizes, rule.similarity
        )
        prefix_line_idx = np.repeat(
            part_line_idx, _prefix_lengths(parts, rule.similarity)
        )
        is_frequent = prefixes >> _HASH_BITS >= _rarity_level(rule.list_rows)
        bounds = np.arange(len(block) + 1)
        columns = {
            "digest": arrays.set_digests(hashes, sizes),
            "parts": arrays.to_binary_array(
                parts.view(np.uint8),
                parts.itemsize * np.searchsorted(part_line_idx, bounds),
            ),
            "prefixes": arrays.to_binary_array(
                prefixes, prefixes.itemsize * np.searchsorted(prefix_line_idx, bounds)
            ),
            "frequent": to_list_array(
                prefixes[is_frequent],
                np.bincount(prefix_line_idx[is_frequent], minlength=len(block)),
            ),
        }
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "line_no": block["line_no"]} | columns
        ), sizes


def _sort_word_sets_by_rarity(
    words: Words, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes and tokens of each line's distinct words, rarest first, and each line's set size."""
    hashes = words.hashes()
    line_idx = run_indices(words.counts)
    rank = (
        levels.take(_counter_index(hashes, len(levels))).astype(np.uint64) << 56
        | hashes >> 8
    )
    order = np.argsort(
        line_idx.view(np.uint64) << (64 - _LINE_BITS) | rank >> _LINE_BITS
    )
    distinct_idx = order[run_start_mask(hashes.take(order)) | run_start_mask(line_idx)]
    tokens = (rank.take(distinct_idx) >> (56 - _HASH_BITS)).view(np.int64)
    return (
        hashes.take(distinct_idx),
        tokens,
        np.bincount(line_idx.take(distinct_idx), minlength=len(words.counts)),
    )


def _partition_word_sets(
    hashes: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, similarity: Jaccard
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition large word sets into parts small enough for a 64-bit parity bitmap to distinguish.

    If two sets match, so does at least one pair of their parts, because a ratio of sums cannot exceed all the ratios.
    The larger set determines the number of parts, so a set is also partitioned as its largest possible match would be.
    Returns the line index of each part in ascending order, the parts, and their concatenated prefixes.
    """
    max_match_sizes = similarity.largest_partner(sizes)
    min_depth = np.searchsorted(_PART_LIMITS, sizes)
    max_depth = np.searchsorted(_PART_LIMITS, max_match_sizes)
    word_line_idx = run_indices(sizes)
    line_starts = counts_to_offsets(sizes)[:-1]
    results = []
    for depth in range(max_depth.max() + 1):
        # A set too small to match a larger one can only match exact duplicates, which are found by digest.
        word_idx = ranges(
            line_starts,
            sizes
            * ((min_depth <= depth) & (depth <= max_depth) & (max_match_sizes > sizes)),
        )
        part_ids = word_line_idx.take(word_idx)
        if depth:
            keys = np.sort(
                (
                    part_ids << 2 * depth
                    | hashes.take(word_idx).view(np.int64) >> 6 & 4**depth - 1
                )
                << 32
                | word_idx
            )
            part_ids, word_idx = keys >> 32, keys & 0xFFFFFFFF
        part_starts = np.flatnonzero(run_start_mask(part_ids))
        parts = np.empty(len(part_starts), _PART_DTYPE)
        parts["size"] = np.diff(part_starts, append=len(word_idx))
        parts["parity"] = parity_bitmaps(hashes.take(word_idx), part_starts)
        prefixes = (
            tokens[word_idx[ranges(part_starts, _prefix_lengths(parts, similarity))]]
            ^ depth
        )
        results.append((word_line_idx[word_idx[part_starts]], parts, prefixes))
    part_line_idx, parts, prefixes = map(np.concatenate, zip(*results))
    order = np.argsort(part_line_idx, kind="stable")
    lengths = _prefix_lengths(parts, similarity)
    return (
        part_line_idx[order],
        parts.take(order),
        prefixes[ranges(counts_to_offsets(lengths)[order], lengths[order])],
    )


def _prefix_lengths(parts: np.ndarray, similarity: Jaccard) -> np.ndarray:
    return (
        parts["size"] - similarity.smallest_partner(parts["size"].astype(np.int64)) + 1
    )


def _postings(
    lines: pa.RecordBatch, similarity: Jaccard
) -> tuple[Postings, np.ndarray]:
    """Return the postings of indexed lines and their row indices, skipping words that occur once in the corpus."""
    parts = arrays.utf8_buffers(lines["parts"])[0].view(_PART_DTYPE)
    data, offsets = arrays.utf8_buffers(lines["prefixes"])
    tokens = data.view(np.int64)
    lengths = _prefix_lengths(parts, similarity)
    token_idx = np.flatnonzero(tokens >> _HASH_BITS)
    part_idx = run_indices(lengths).take(token_idx)
    row_idx = run_indices(np.diff(offsets) // tokens.itemsize).take(token_idx)
    postings = {
        "token": tokens.take(token_idx),
        "size": parts["size"].take(part_idx),
        "position": (token_idx - counts_to_offsets(lengths).take(part_idx)).astype(
            np.int32
        ),
        "parity": parts["parity"].take(part_idx),
    }
    return (
        postings
        | {
            name: lines[name].to_numpy().take(row_idx) for name in ("doc_id", "line_no")
        },
        row_idx,
    )


def _iter_candidate_pairs(
    postings: Postings, is_probe: np.ndarray, similarity: Jaccard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, earlier line) posting index pairs that share a posting list and pass all filters."""
    token_order = np.argsort(postings["token"])
    keys = np.cumsum(
        run_start_mask(postings["token"].take(token_order))
    ) << 32 | postings["size"].take(token_order)
    order = token_order.take(np.argsort(keys))
    keys = np.sort(keys)
    sizes = keys & 0xFFFFFFFF
    parity = postings["parity"].take(order).view(np.uint64)
    doc_ids = postings["doc_id"]
    line_nos = postings["line_no"]
    # Positional filter: if this is the first token two parts share, no token before it is in their intersection.
    max_match_sizes = similarity.largest_partner(
        sizes, postings["position"].take(order)
    )
    probes = np.flatnonzero(is_probe.take(order))
    starts = np.searchsorted(
        keys, (keys - sizes + similarity.smallest_partner(sizes))[probes]
    )
    counts = np.maximum(
        np.searchsorted(keys, (keys - sizes + max_match_sizes)[probes], "right")
        - starts,
        0,
    )
    max_distance = np.minimum(similarity.leeway(sizes + max_match_sizes), 64).astype(
        np.uint8
    )
    for chunk in (
        slice(*bounds) for bounds in chunks(counts_to_offsets(counts), _PAIRS_AT_ONCE)
    ):
        candidate_idx = ranges(starts[chunk], counts[chunk])
        distance = np.bitwise_count(
            parity[probes[chunk]].repeat(counts[chunk]) ^ parity.take(candidate_idx)
        )
        near_idx = np.flatnonzero(
            distance <= max_distance[probes[chunk]].repeat(counts[chunk])
        )
        probe_idx = probes[chunk].repeat(counts[chunk])[near_idx]
        candidate_idx = candidate_idx[near_idx]
        passes_filters = (
            distance[near_idx]
            <= similarity.leeway(sizes[probe_idx] + sizes[candidate_idx])
        ) & (sizes[probe_idx] <= max_match_sizes[candidate_idx])
        probe_idx = order[probe_idx[passes_filters]]
        candidate_idx = order[candidate_idx[passes_filters]]
        is_earlier = np.where(
            doc_ids[candidate_idx] == doc_ids[probe_idx],
            line_nos[candidate_idx] < line_nos[probe_idx],
            doc_ids[candidate_idx] < doc_ids[probe_idx],
        )
        yield probe_idx[is_earlier], candidate_idx[is_earlier]
