"""Detect near-duplicate documents with an inverted-index join on their MinHash signatures.

Each document is indexed by its signature's (coordinate, value) pairs, called tokens here. Two documents are a
candidate pair if they collide on at least T of the m coordinates. Such a pair must co-occur in one of each document's
m - T + 1 shortest posting lists, so only that prefix is merged. The T - 1 longest lists are skipped, and collisions
on them are counted directly for the pairs that pass the prefix filter (Li, Lu and Lu, 2008). Candidates are verified
against the full shingle sets, and the verified edges are grouped into connected components.

To avoid generating n² pairs for n near duplicates, posting lists that start with the same document are grouped into
a *bundle* and merged together. A document is shuffled once to each of its few bundles, and tasks emit only edges
between components, never candidate pairs. A large bundle is first matched within random splits (``pieces``). Splits
are compared with each other last, and only for documents that are not yet in the bundle's largest component.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.llm import bundles, minhash
from pricegrove.llm.components import connected_components, relabel
from pricegrove.llm.corpus import broadcast_if_small, documents, materialize_table
from pricegrove.llm.minhash import NUM_PERMUTATIONS, DocumentMatcher
from pricegrove.llm.similarity import Jaccard, find_duplicate_sets
from pricegrove.operators.joins import skew_aware_join, salted_join
from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats

_PIECE_DOCUMENTS = 512


def find_near_duplicates(
    rows: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (true for the document with that id). Text is split on ASCII whitespace, with A-Z lowercased. Shingles are
    compared by 64-bit hashes. The false negative probability is at most ``miss_probability`` for a pair exactly at
    the threshold, and much lower for more similar pairs.

    A text shorter than ``shingle_words`` has a single shingle containing all its words. Null or blank text has no
    shingles and matches nothing. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    maximum text.
    """
    rule = DocumentMatcher(
        shingle_words,
        Jaccard.at_least(threshold),
        required_collisions(threshold, miss_probability),
    )
    docs = documents(rows, id_column, text_column)
    signatures = materialize_table(
        docs.mapInArrow(
            partial(minhash.sign, shingle_words), minhash.SIGNATURES_SCHEMA
        ),
        "signatures",
    )
    non_empty = signatures.where("n_shingles > 0")
    exact_duplicates = checkpoint_with_stats(
        find_duplicate_sets(non_empty.select("digest", "doc_id"))
        .where("doc_id != original")
        .drop("digest")
    )

    prefixes = _build_prefixes(
        non_empty.join(broadcast_if_small(exact_duplicates), "doc_id", "anti"),
        rule.collisions,
    )
    prefixes_with_sizes = prefixes.join(
        non_empty.select("doc_id", "n_shingles"), "doc_id"
    )
    candidates = docs.join(broadcast_if_small(prefixes_with_sizes), "doc_id")
    components = _cluster_candidates(materialize_table(candidates, "suspects"), rule)

    exact_groups = signatures.join(
        broadcast_if_small(exact_duplicates), "doc_id", "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("component_id")
    )
    return relabel(exact_groups, "component_id", components).withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def required_collisions(threshold: float, miss_probability: float) -> int:
    """Return the highest collision cutoff whose false negative rate at ``threshold`` is within ``miss_probability``."""
    cumulative_probability = 0.0
    for collisions in range(NUM_PERMUTATIONS + 1):
        cumulative_probability += (
            math.comb(NUM_PERMUTATIONS, collisions)
            * threshold**collisions
            * (1 - threshold) ** (NUM_PERMUTATIONS - collisions)
        )
        if cumulative_probability > miss_probability:
            break
    if not collisions:
        raise ValueError(
            f"{NUM_PERMUTATIONS} coordinates cannot find a similarity of {threshold} so reliably."
        )
    return collisions


def _build_prefixes(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Build the ``prefix`` of each document that could have a match, excluding single-document posting lists."""
    postings = signatures.select("doc_id", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("bundle")
    )
    shared_postings = salted_join(
        postings,
        checkpoint(token_stats.where("length > 1")),
        ["token"],
        "inner",
        fact_count="length",
    )
    lists_by_length = F.sort_array(
        F.collect_list(F.struct("length", "token", "bundle"))
    )
    return (
        shared_postings.groupBy("doc_id")
        .agg(lists_by_length.alias("lists"))
        .where(F.size("lists") >= min_collisions)
        .withColumn("lists", F.slice("lists", 1, F.size("lists") - min_collisions + 1))
        .select(
            "doc_id",
            F.col("lists.token").alias("prefix"),
            F.array_distinct("lists.bundle").alias("bundles"),
        )
    )


def _cluster_candidates(candidates: DataFrame, rule: DocumentMatcher) -> Staged:
    """Return the connected ``component`` of each ``node`` that has a verified match."""
    entries = candidates.select("*", F.explode("bundles").alias("bundle")).withColumn(
        "component", F.col("doc_id")
    )
    num_splits = F.ceil(bundles.load(_PIECE_DOCUMENTS, "n_shingles"))
    large_bundles = checkpoint_with_stats(
        entries.groupBy("bundle").agg(num_splits.alias("pieces")).where("pieces > 1")
    )
    edges = _merge_lists(
        bundles.assign_split_tiles(
            skew_aware_join(entries, large_bundles, ["bundle"]), 0
        ),
        rule,
    )
    components = checkpoint_with_stats(connected_components(edges))
    tracker = bundles.ConvergenceTracker()
    for iteration in count(1) if large_bundles.rows else ():
        labelled = relabel(
            skew_aware_join(entries, large_bundles, ["bundle"], "inner"),
            "component",
            components,
        )
        unresolved = checkpoint_with_stats(_find_unresolved_bundles(labelled))
        if not unresolved.rows:
            break
        members = skew_aware_join(labelled, unresolved, ["bundle", "pieces"], "inner")
        is_last_pass = tracker.is_last_pass(unresolved.frame)
        tiles = (
            bundles.across_pieces(members, "component != main")
            if is_last_pass
            else bundles.assign_split_tiles(members, iteration)
        )
        edges = edges.union(_merge_lists(tiles, rule))
        components = checkpoint_with_stats(connected_components(edges))
        if is_last_pass:
            break
    return components


def _find_unresolved_bundles(entries: DataFrame) -> DataFrame:
    """Return bundles that span multiple components, with the largest as ``main`` and the split count for the rest."""
    load = bundles.load(_PIECE_DOCUMENTS, "n_shingles").alias("load")
    return (
        entries.groupBy("bundle", "pieces", "component")
        .agg(load)
        .groupBy("bundle", "pieces")
        .agg(
            F.max_by("component", "load").alias("main"),
            F.ceil(F.sum("load") - F.max("load")).alias("probe_pieces"),
        )
        .where("probe_pieces > 0")
    )


def _merge_lists(tiles: DataFrame, rule: DocumentMatcher) -> DataFrame:
    partitioned = tiles.select(
        "tile", "component", "probe", "prefix", "text"
    ).repartition("tile")
    sorted_tiles = partitioned.sortWithinPartitions("tile", "component")
    return checkpoint(
        sorted_tiles.mapInArrow(partial(minhash.link_tiles, rule), "a long, b long")
    )
