import hashlib
import random

import pytest

from pricegrove.llm import queries
from pricegrove.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    expected_contamination,
    generate_text,
    table,
    texts_by_id,
)

ITEM_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, rows, items, window=13):
    report = find_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), window
    )
    actual = collect_by_id(
        report, "n_words", "spans", "item_ids", "n_hit", "contaminated"
    )
    expected = expected_contamination(texts_by_id(rows), items, window)
    assert actual.keys() == expected.keys()
    for doc_id, (n_words, spans, item_ids, n_hit, contaminated) in actual.items():
        hit_positions = {position for span in spans for position in range(*span)}
        assert (n_words, hit_positions, item_ids) == expected[doc_id]
        assert (n_hit, contaminated) == (
            len(hit_positions),
            bool(hit_positions) and 20 * len(hit_positions) >= n_words,
        )
    return actual


def test_window_length_and_contamination_threshold_boundaries(spark):
    item_words = [f"q{i}" for i in range(30)]
    rows = [
        (21, " ".join(item_words[5:17])),
        (22, "--".join(item_words[5:18]).upper()),
        (23, " ".join([*item_words[:13], generate_text(1, 247)])),
        (24, " ".join([generate_text(1, 248), *item_words[17:]])),
        (25, " ".join([*item_words[:14], "break", *item_words[15:]])),
    ]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:13])),
        (9, "again again"),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    actual = assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, items + items[:1])
    assert [actual[doc_id][-1] for doc_id, _ in rows] == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert actual[23][2] == ["10", "9"]


@pytest.mark.usefixtures("nothing_is_small")
def test_repetitive_texts_with_benchmark_too_large_to_broadcast(spark):
    rng = random.Random(5)
    rows, items = (
        [
            (i, " ".join(rng.choices("abc", k=rng.randint(4, max_words))))
            for i in range(40)
        ]
        for max_words in (90, 14)
    )
    assert_matches_brute_force(
        spark, rows + [(99, "a " * 50)], items + [(99, "a " * 20)], window=7
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "one")]), (EDGE_CASE_ROWS[:5], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_sample_corpus_matches_brute_force(spark, small_dir, sample_texts):
    expected = expected_contamination(
        sample_texts, queries.read_table(spark, small_dir, "benchmark").collect()
    )
    actual = collect_by_id(
        queries.benchmark_contamination(spark, small_dir),
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
    )
    assert any(hit_positions for _, hit_positions, _ in expected.values())
    assert actual == {
        doc_id: (
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        )
        for doc_id, (n_words, hit_positions, item_ids) in expected.items()
    }
