import random

import pytest

from pricegrove.llm import bundles, queries
from pricegrove.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    mutate_text,
    generate_text,
    meets_jaccard_threshold,
    split_words,
    table,
    texts_by_id,
)


def brute_force_line_dedup(texts, threshold):
    """Return the removed line numbers and the remaining text for each document."""
    seen_word_sets, results = set(), {}
    for doc_id in sorted(texts):
        lines, removed = texts[doc_id].split("\n"), []
        for line_no, words in enumerate(map(frozenset, map(split_words, lines))):
            if any(
                meets_jaccard_threshold(words, other, threshold)
                for other in seen_word_sets
                if 3 * len(other) >= len(words)
            ):
                removed.append(line_no)
            seen_word_sets.add(words)
        results[doc_id] = (
            removed,
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            ),
        )
    return results


def assert_matches_brute_force(spark, rows, threshold=0.8, **options):
    actual = collect_by_id(
        remove_repeated_lines(table(spark, rows), threshold, **options),
        "removed_lines",
        "text",
    )
    assert actual == brute_force_line_dedup(texts_by_id(rows), threshold)
    return actual


def test_edge_case_rows_and_duplicate_of_removed_line(spark):
    rows = [(21, "p q r s\n\n \nS R Q P t\n"), (22, "p q r s t u\np q r\nq r s v")]
    actual = assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows)
    assert (actual[21], actual[22], actual[5]) == (
        ([3], "p q r s\n\n \n"),
        ([0], "p q r\nq r s v"),
        ([0], ""),
    )


def test_lines_of_varying_length_near_similarity_threshold(spark):
    lines = []
    for length in (5, 9, 18, 45, 70, 80, 90, 100, 300, 360, 420, 1700):
        base_line = generate_text(length, length)
        lines += [
            mutate_text(base_line, length + i, max(length // 12 + i - 4, 0))
            for i in range(8)
        ]
        lines += [
            " ".join(base_line.split()[: length * percent // 100])
            for percent in (100, 82, 78, 64, 60)
        ]
    random.Random(2).shuffle(lines)
    assert_matches_brute_force(spark, [(i, "\n".join(lines[i::40])) for i in range(40)])


@pytest.mark.usefixtures("nothing_is_small")
def test_small_vocabulary_with_chunked_posting_lists(spark):
    rng = random.Random(3)
    lines = [
        " ".join(f"w{word}" for word in rng.sample(range(24), rng.randint(1, 14)))
        for _ in range(500)
    ]
    rows = [(i, "\n".join(lines[i::50])) for i in range(50)]
    assert_matches_brute_force(
        spark, rows, 0.6, counter_bits=3, list_rows=60, piece_rows=16
    )


def test_large_group_needs_few_cross_chunk_probes(spark, monkeypatch):
    original_across_pieces = bundles.across_pieces
    probe_counts = []
    monkeypatch.setattr(
        bundles,
        "across_pieces",
        lambda df, condition: probe_counts.append(df.where(condition).count())
        or original_across_pieces(df, condition),
    )
    rows = [(i, mutate_text(generate_text(4, 60), i, 1)) for i in range(2000)]
    deduplicated = collect_by_id(
        remove_repeated_lines(table(spark, rows), piece_rows=10), "text"
    )
    assert [doc_id for doc_id, text in deduplicated.items() if text] == [0]
    assert 0 < sum(probe_counts) < len(rows) / 20


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_sample_corpus_matches_brute_force(spark, small_dir, sample_texts):
    expected = {
        doc_id: (len(removed), text)
        for doc_id, (removed, text) in brute_force_line_dedup(sample_texts, 0.8).items()
    }
    assert (
        collect_by_id(queries.deduplicated_lines(spark, small_dir), "n_removed", "text")
        == expected
    )
