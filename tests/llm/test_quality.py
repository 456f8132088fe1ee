import random

import numpy as np
import pytest

from pricegrove.llm import queries
from pricegrove.llm.quality import LabelingRule, fit_label_model, score_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_quality_counts,
    collect_by_id,
    generate_text,
    table,
    texts_by_id,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "#\n", "\n", " \r\n"]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=i % 25))) for i in range(200)
    ]
    scored_df, _ = score_quality(table(spark, rows))
    assert collect_by_id(scored_df, *COUNT_COLUMNS) == {
        doc_id: expected_quality_counts(text)
        for doc_id, text in texts_by_id(rows).items()
    }
    assert collect_by_id(scored_df, "votes", "base_failed", "kept")[1] == (
        [0] * 9,
        True,
        False,
    )


def test_base_filter_boundary_values(spark):
    unique_words = [f"word{i}" for i in range(75)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    scored_df, _ = score_quality(
        table(spark, list(enumerate(map(" ".join, word_lists))))
    )
    assert collect_by_id(scored_df, "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    # Deliberately corrupt the text to produce low-quality documents.
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    rows = [(i, generate_text(i, 120)) for i in range(150)]
    rows += [(200 + i, corruptions[i % 2](generate_text(i, 120))) for i in range(30)]
    rows += [(150, generate_text(150, 200) + "\nMore.\nMore.\nMore.")]
    actual = collect_by_id(score_quality(table(spark, rows))[0], "kept", "votes")
    assert {doc_id for doc_id, (kept, _) in actual.items() if kept} == set(range(151))
    assert -1 in actual[150][1]


@pytest.mark.parametrize("size", [0, 1, 60])
def test_keeps_all_documents_in_clean_or_empty_corpus(spark, size):
    scored_df, _ = score_quality(
        table(spark, [(i, generate_text(i, 50 + i)) for i in range(size)])
    )
    assert collect_by_id(scored_df, "kept") == dict.fromkeys(range(size), True)


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random((8000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((8000, 5)) < accuracies, 1, -1)
        * (rng.random((8000, 5)) < 0.8)
    )
    rules = [LabelingRule(str(i), "false", "false") for i in range(5)]
    model = fit_label_model(
        spark.createDataFrame([(row,) for row in votes.tolist()], "votes array<int>"),
        rules,
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.03)


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    scored_df = queries.document_quality(spark, medium_dir).where("n_words >= 50")
    labeled_df = scored_df.select("doc_id", "kept").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.15
