"""Remove near-duplicate lines with an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008).

Each line's distinct words are sorted by corpus frequency, rarest first. Matching lines must share a word in their
prefixes, so only the prefixes are indexed. Length, positional and parity filters prune the candidate pairs of each
posting list. The few lines in a remaining pair are then shuffled, with their text, to a bundle keyed by their list's
earliest such line, where the Jaccard similarity is verified on the actual words.

Pairs are never shuffled, and one earlier match is enough to remove a line, so a large group of duplicates is never
expanded into all its pairs.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.llm import bundles, line_index
from pricegrove.llm.corpus import broadcast_if_small, documents, materialize_table
from pricegrove.llm.line_index import LineMatcher
from pricegrove.llm.similarity import Jaccard, find_duplicate_sets
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import checkpoint, checkpoint_with_stats
from pricegrove.session import get_shuffle_partitions

_LINE_KEY = ["doc_id", "line_no"]
# Postings are shuffled in buckets, each covering about this many corpus words.
_WORDS_PER_BUCKET = 2_000_000


def remove_repeated_lines(
    rows: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    counter_bits: int = 22,
    list_rows: int = 8192,
    piece_rows: int = 1024,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Returns ``doc_id``, ``n_lines``, ``removed_lines`` (zero-based) and the remaining ``text``. Lines are split on
    line feeds and ordered by document id, then position; the earlier line may itself be removed. Words are split
    on ASCII whitespace, with A-Z lowercased. Lines without words are always kept.

    Word frequencies are counted over all documents in ``2 ** counter_bits`` hashed counters, broadcast at one byte
    each. Lines in a posting list longer than ``list_rows`` skip filtering and go directly to its bundle, and bundles
    are split into pieces of ``piece_rows``. None of these settings affects the result.

    A null text is treated as one empty line. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text.
    """
    spark = rows.sparkSession
    docs = documents(rows, id_column, text_column)
    levels, total_words = _compute_rarity_levels(docs, 1 << counter_bits)
    matcher = LineMatcher(
        Jaccard.at_least(threshold), spark.sparkContext.broadcast(levels), list_rows
    )
    lines = materialize_table(
        docs.mapInArrow(
            partial(line_index.index_lines, matcher), line_index.LINES_SCHEMA
        ),
        "lines",
    )

    first_in_document = F.expr("min(line_no) OVER (PARTITION BY doc_id, digest)")
    duplicate_sets = find_duplicate_sets(lines.select("digest", *_LINE_KEY)).withColumn(
        "first", first_in_document
    )
    exact_duplicates = checkpoint_with_stats(
        duplicate_sets.where("doc_id != original OR line_no != first").select(
            *_LINE_KEY
        )
    )
    num_buckets = max(
        math.ceil(total_words / _WORDS_PER_BUCKET), get_shuffle_partitions(spark)
    )
    candidates = _find_candidate_lines(
        lines.join(broadcast_if_small(exact_duplicates), _LINE_KEY, "anti"),
        matcher,
        num_buckets,
    )
    all_lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    with_text = checkpoint(all_lines.join(broadcast_if_small(candidates), _LINE_KEY))
    removed = exact_duplicates.frame.union(
        _find_duplicate_lines(
            with_text, partial(line_index.verify_tiles, matcher), piece_rows
        )
    )

    removed_by_doc = removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )
    split_docs = docs.join(broadcast_if_small(removed_by_doc), "doc_id", "left").select(
        "doc_id",
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        F.split("text", "\n").alias("lines"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return split_docs.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
        text.alias("text"),
    )


def _compute_rarity_levels(
    docs: DataFrame, num_counters: int
) -> tuple[np.ndarray, int]:
    """Return the rarity level of each counter and the total number of words in the corpus."""
    partial_counts = docs.select("text").mapInArrow(
        partial(line_index.count_words, num_counters), line_index.COUNTS_SCHEMA
    )
    levels = np.zeros(num_counters, np.uint8)
    total_words = 0
    for chunk in (
        partial_counts.groupBy("first")
        .applyInArrow(line_index.level_counts, line_index.LEVELS_SCHEMA)
        .collect()
    ):
        chunk_levels = np.frombuffer(chunk.levels, np.uint8)[:num_counters]
        levels[chunk.first : chunk.first + len(chunk_levels)], total_words = (
            chunk_levels,
            total_words + chunk.words,
        )
    return levels, total_words


def _find_candidate_lines(
    lines: DataFrame, matcher: LineMatcher, num_buckets: int
) -> DataFrame:
    """Return the lines that may have a match, each with the ``bundles`` in which it must be verified."""
    frequent_postings = checkpoint(
        lines.select(*_LINE_KEY, F.explode("frequent").alias("token"))
    )
    list_stats = frequent_postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min(F.struct(*_LINE_KEY)).alias("earliest")
    )
    long_list_postings = checkpoint(
        skew_aware_join(
            frequent_postings,
            list_stats.where(F.col("length") > matcher.list_rows),
            ["token"],
            "inner",
        )
    )
    skipped_tokens = long_list_postings.groupBy(*_LINE_KEY).agg(
        F.collect_list("token").alias("skipped")
    )
    short_list_candidates = (
        lines.drop("digest", "frequent")
        .join(broadcast_if_small(skipped_tokens), _LINE_KEY, "left")
        .mapInArrow(
            partial(line_index.post_lines, matcher, num_buckets),
            line_index.POSTINGS_SCHEMA,
        )
        .repartitionById(get_shuffle_partitions(lines.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(line_index.filter_lists, matcher.similarity),
            line_index.CANDIDATES_SCHEMA,
        )
    )
    candidates = short_list_candidates.union(
        long_list_postings.select(*_LINE_KEY, "earliest.*")
    )
    return candidates.groupBy(*_LINE_KEY).agg(
        F.collect_set(F.xxhash64("earliest_doc", "earliest_line")).alias("bundles")
    )


def _find_duplicate_lines(
    candidates: DataFrame, verify: Callable, piece_rows: int
) -> DataFrame:
    """Return the candidates that match an earlier line. A line may appear more than once."""

    def run_verification(tiles: DataFrame) -> DataFrame:
        partitioned = (
            tiles.select("tile", *_LINE_KEY, "probe", "text")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return checkpoint(partitioned.mapInArrow(verify, "doc_id long, line_no int"))

    entries = candidates.select(
        *_LINE_KEY, "text", F.explode("bundles").alias("bundle")
    )
    num_pieces = F.ceil(bundles.load(piece_rows, F.octet_length("text") / 4))
    large_bundles = checkpoint_with_stats(
        entries.groupBy("bundle").agg(num_pieces.alias("pieces")).where("pieces > 1")
    )
    matched = run_verification(
        bundles.assign_split_tiles(
            skew_aware_join(entries, large_bundles, ["bundle"]), 0
        )
    )
    tracker = bundles.ConvergenceTracker()
    for iteration in count(1) if large_bundles.rows else ():
        resolved_lines = matched.distinct().withColumn("settled", F.lit(True))
        flagged_entries = checkpoint(
            skew_aware_join(entries, large_bundles, ["bundle"], "inner")
            .join(resolved_lines, _LINE_KEY, "left")
            .fillna(False)
        )
        pending_bundles = checkpoint_with_stats(
            flagged_entries.where("NOT settled")
            .groupBy("bundle", "pieces")
            .agg(num_pieces.alias("probe_pieces"))
        )
        members = skew_aware_join(
            flagged_entries, pending_bundles, ["bundle", "pieces"], "inner"
        )
        if not pending_bundles.rows or tracker.is_last_pass(pending_bundles.frame):
            return matched.union(
                run_verification(bundles.across_pieces(members, "NOT settled"))
            )
        matched = matched.union(
            run_verification(
                bundles.assign_split_tiles(
                    members.where("NOT settled"), iteration, "probe_pieces"
                )
            )
        )
    return matched
