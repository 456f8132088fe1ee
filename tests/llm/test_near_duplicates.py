import random

import pytest

from pricegrove.llm import near_duplicates, queries
from pricegrove.llm.components import connected_components
from pricegrove.llm.near_duplicates import required_collisions, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    mutate_text,
    expected_near_duplicate_groups,
    generate_text,
    find_connected_components,
    table,
    texts_by_id,
)


def assert_matches_brute_force(spark, rows, shingle_size=3, threshold=0.85):
    actual = collect_by_id(
        find_near_duplicates(table(spark, rows), shingle_size, threshold),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = expected_near_duplicate_groups(
        texts_by_id(rows), shingle_size, threshold
    )
    assert actual == {
        doc_id: (n_shingles, root_id, doc_id == root_id)
        for doc_id, (n_shingles, root_id) in expected.items()
    }
    return actual


def test_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (21, make_text("p", 22)),
        (22, make_text("p", 19)),
        (23, make_text("q", 21)),
        (24, make_text("q", 18)),
    ]
    actual = assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows)
    assert [actual[doc_id][1] for doc_id in (1, 2, 3, 5, 22, 24)] == [
        1,
        2,
        3,
        4,
        21,
        24,
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_transitive_chains_and_borderline_clusters_with_chunked_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_PIECE_DOCUMENTS", 8)
    spark.conf.set("spark.pricegrove.sliceRows", "1000")
    words = generate_text(1, 400).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [mutate_text(generate_text(2, 100), i, 1 + i % 4) for i in range(120)] + [
        generate_text(2, 100)
    ] * 30
    random.Random(1).shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 5, 0.8)


def test_links_large_group_without_comparing_all_chunk_pairs(spark, monkeypatch):
    original_merge = near_duplicates._merge_lists
    row_counts = []
    monkeypatch.setattr(near_duplicates, "_PIECE_DOCUMENTS", 32)
    monkeypatch.setattr(
        near_duplicates,
        "_merge_lists",
        lambda tiles_df, rule: row_counts.append(tiles_df.count())
        or original_merge(tiles_df, rule),
    )
    groups_df = find_near_duplicates(
        table(
            spark, [(i, mutate_text(generate_text(3, 200), i, 1)) for i in range(1500)]
        )
    )
    assert set(collect_by_id(groups_df, "component_id").values()) == {0}
    assert sum(row_counts) < 5 * 1500


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_sample_corpus_matches_brute_force(spark, small_dir, sample_texts):
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, small_dir), "n_shingles", "component_id"
    )
    assert actual == expected_near_duplicate_groups(sample_texts, 3, 0.85)


def test_required_collisions_depend_on_false_negative_rate():
    assert (
        required_collisions(0.85, 1e-9)
        < required_collisions(0.85, 1e-3)
        < required_collisions(1.0, 1e-9)
        == 64
    )
    with pytest.raises(ValueError, match="cannot find"):
        required_collisions(0.05, 1e-9)


@pytest.mark.parametrize("slice_rows", [20, 1000])
def test_connected_components_of_chain_star_and_pair(spark, slice_rows):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(500, i) for i in range(100, 140)]
        + [(-5, -7), (-7, -5)]
    )
    spark.conf.set("spark.pricegrove.sliceRows", slice_rows)
    try:
        actual = collect_by_id(
            connected_components(
                spark.createDataFrame(edges, "a long, b long").coalesce(2)
            ),
            "component",
        )
    finally:
        spark.conf.unset("spark.pricegrove.sliceRows")
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
