"""Executor-side steps of near-duplicate detection: compute MinHash signatures and merge each tile's posting lists."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricegrove.llm import arrays
from pricegrove.llm.arrays import counts_to_offsets, run_indices, ranges
from pricegrove.llm.similarity import Jaccard

NUM_PERMUTATIONS = 64
SIGNATURES_SCHEMA = "doc_id long, n_shingles long, digest binary, tokens array<long>"

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.WHITE_SPACE, lower_case=True)
_MULTIPLIERS = (
    arrays.mix64(
        np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    | 1
)


@dataclass(frozen=True)
class DocumentMatcher:
    """Documents match if their signatures have at least ``collisions`` and their shingle sets meet ``similarity``."""

    shingle_words: int
    similarity: Jaccard
    collisions: int


def sign(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size and digest of each document's shingle set, and one token per MinHash signature position."""
    for block in arrays.iter_text_blocks(batches):
        shingles, sizes = _shingle_sets(block["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "digest": arrays.set_digests(shingles, sizes),
                "tokens": arrays.to_list_array(
                    _tokens(shingles, sizes).ravel(), NUM_PERMUTATIONS * (sizes > 0)
                ),
            }
        )


def link_tiles(
    rule: DocumentMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges ``(a, b)`` between components to connect every probe to all its matches in its tile."""
    for rows in arrays.iter_tile_groups(batches):
        edges = np.array(list(_TileIndex(rows, rule).links()), np.int64)
        yield pa.record_batch(dict(zip("ab", edges.reshape(-1, 2).T)))


class _TileIndex:
    """An inverted index over the documents in a group of tiles, with their shingle sets for exact verification."""

    def __init__(self, rows: pa.RecordBatch, rule: DocumentMatcher):
        self._rows, self._rule = rows, rule
        shingle_sets = [
            _shingle_sets(block["text"], rule.shingle_words)
            for block in arrays.iter_text_blocks([rows])
        ]
        shingles, self._sizes = map(np.concatenate, zip(*shingle_sets))
        self._tokens = np.concatenate([_tokens(*block) for block in shingle_sets])

        keys = self._tokens ^ rows["tile"].to_numpy()[:, None]
        _, self._list_of, self._lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self._postings, self._list_starts = np.argsort(
            keys, axis=None
        ) // NUM_PERMUTATIONS, counts_to_offsets(self._lengths)

        # Only shingles that occur in more than one document can be in an intersection.
        _, shingle_ids, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self._shared = shingle_ids[is_shared]
        self._marks = np.zeros(len(doc_freqs), np.int32)
        self._shared_sizes = np.bincount(
            run_indices(self._sizes)[is_shared], minlength=len(rows)
        )
        self._shared_starts = counts_to_offsets(self._shared_sizes)

    def links(self) -> Iterator[tuple[int, int]]:
        component_ids, labels = np.unique(
            self._rows["component"].to_numpy(), return_inverse=True
        )
        can_match = self._rule.similarity.holds(self._shared_sizes, self._sizes)
        for probe in np.flatnonzero(
            can_match & self._rows["probe"].to_numpy(zero_copy_only=False)
        ):
            pending = self._retained(probe, can_match & (labels != labels[probe]))
            batch_size = 8
            # Verify the most likely candidates first, because one edge connects a whole component.
            while len(pending):
                for other_label in set(
                    labels[self._confirmed(probe, pending[:batch_size])]
                ):
                    labels[labels == other_label] = labels[probe]
                    yield component_ids[labels[probe]], component_ids[other_label]
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
                pending = pending[labels[pending] != labels[probe]]

    def _retained(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return eligible documents with enough collisions, most first. Only the probe's prefix lists are merged."""
        in_prefix = (
            self._tokens[probe, :, None]
            == self._rows["prefix"][probe].values.to_numpy()
        ).any(axis=1)
        list_ids = self._list_of[probe, in_prefix]
        postings = self._postings[
            ranges(self._list_starts[list_ids], self._lengths[list_ids])
        ]
        prefix_collisions = np.bincount(postings, minlength=len(is_eligible))
        candidates = np.flatnonzero(prefix_collisions * is_eligible)
        collisions = prefix_collisions[candidates] + (
            (self._tokens[candidates] == self._tokens[probe]) & ~in_prefix
        ).sum(axis=1)
        order = np.argsort(-collisions)
        return candidates[order[collisions[order] >= self._rule.collisions]]

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shared[slice(*self._shared_starts[probe : probe + 2])]
        sizes = self._shared_sizes[candidates]
        self._marks[probe_shingles] = 1
        in_probe = self._marks[
            self._shared[ranges(self._shared_starts[candidates], sizes)]
        ]
        self._marks[probe_shingles] = 0
        intersection_sizes = np.add.reduceat(
            in_probe, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self._rule.similarity.holds(
                intersection_sizes,
                self._sizes[probe] + self._sizes[candidates] - intersection_sizes,
            )
        ]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the shingle count per text."""
    words = arrays.Words.of(texts, _TRANSLATION_TABLE)
    hashes = words.hashes()
    ngrams = arrays.ngram_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, num_words in zip(words.first.tolist(), words.counts.tolist()):
        if num_words >= shingle_words:
            shingles = np.sort(ngrams[start : start + num_words - shingle_words + 1])
        else:
            shingles = arrays.ngram_hashes(
                hashes[start : start + num_words], max(num_words, 1)
            )
        shingle_sets.append(shingles[arrays.run_start_mask(shingles)])
    return np.concatenate(shingle_sets), np.array(list(map(len, shingle_sets)))


def _tokens(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the MinHash signature of each non-empty set, with each value hashed together with its position."""
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        axis=1,
    )
    return arrays.mix64(min_hashes + _MULTIPLIERS).view(np.int64)
