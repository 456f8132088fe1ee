from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricegrove.llm.licenses import scan_licenses
from pricegrove.llm.mixing import fit_domain_mixture
from pricegrove.llm.quality import score_quality
from pricegrove.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    expected_quality_counts,
    collect_by_id,
    expected_contamination,
    expected_near_duplicate_groups,
    table,
    texts_by_id,
)

SCHEMA = "doc_id long, text string, lang string"


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, sample_texts, monkeypatch
):
    original_write = corpus_pipeline.write_table
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "write_table",
        lambda *args: stage_outputs.append(original_write(*args)) or stage_outputs[-1],
    )
    token_spans = collect_by_id(
        corpus_pipeline.run(spark, small_dir), "start", "n_tokens"
    )
    assert all(
        df.schema == read_table(spark, small_dir, "documents").schema
        for df in stage_outputs[:-1]
    )
    filtered, deduplicated, decontaminated, mixed = (
        collect_by_id(df, "text") for df in stage_outputs[:-1]
    )

    assert filtered.items() < sample_texts.items() and len(filtered) > 0.7 * len(
        sample_texts
    )
    assert all(expected_quality_counts(text)[0] >= 50 for text in filtered.values())
    assert (
        deduplicated.keys()
        == {
            root_id
            for _, root_id in expected_near_duplicate_groups(filtered, 5, 0.8).values()
        }
        != filtered.keys()
    )
    contamination = expected_contamination(
        deduplicated, read_table(spark, small_dir, "benchmark").collect()
    )
    assert decontaminated.keys() == {
        doc_id
        for doc_id, (n_words, matches, _) in contamination.items()
        if 20 * len(matches) < n_words
    }
    assert mixed.items() < decontaminated.items() and len(mixed) > 0.55 * len(
        decontaminated
    )
    assert token_spans.keys() == mixed.keys()
    ordered_spans = [token_spans[doc_id] for doc_id in sorted(token_spans)]
    assert [start for start, _ in ordered_spans] == [0, *map(sum, ordered_spans[:-1])]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_and_empty_tables(spark, small_dir, name, rows):
    docs_df = table(
        spark,
        [
            (doc_id, text, [None, "en", "de"][i % 3])
            for i, (doc_id, text) in enumerate(rows)
        ],
        SCHEMA,
    )
    docs_df = docs_df.withColumns(
        {"with.dot": F.lit(1), "tags": F.create_map(F.lit("a"), F.lit(1))}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    if name == "token_ids":
        assert result_df.count() == sum(doc_id is not None for doc_id, _ in rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {
            doc_id: text or ""
            for doc_id, text in collect_by_id(result_df, "text").items()
        }.items() <= texts_by_id(rows).items()


def count_mixed_docs_by_language(spark, small_dir, docs_per_language):
    # Synthetic texts: each language has its own 100-word vocabulary.
    languages = [
        lang for lang, n_docs in docs_per_language.items() for _ in range(n_docs)
    ]
    rows = [
        (doc_id, " ".join(f"{lang}{i}" for i in range(100)), lang)
        for doc_id, lang in enumerate(languages)
    ]
    mixed_df = corpus_pipeline.mix_languages(
        spark, table(spark, rows, SCHEMA), small_dir
    )
    return Counter(collect_by_id(mixed_df, "lang").values())


@pytest.mark.parametrize(
    "sizes",
    [{"en": 100}, {"en": 50, "de": 50}, {None: 100}],
    ids=["one", "even", "unlabelled"],
)
def test_mixing_keeps_all_documents_when_corpus_matches_target_weights(
    spark, small_dir, sizes
):
    assert count_mixed_docs_by_language(spark, small_dir, sizes) == sizes


def test_mixing_rebalances_minority_language_to_target_weight(spark, small_dir):
    doc_counts = count_mixed_docs_by_language(spark, small_dir, {"en": 3800, "de": 200})
    assert doc_counts["de"] / doc_counts.total() == pytest.approx(
        5**0.7 / (5**0.7 + 95**0.7), abs=0.005
    )
    assert doc_counts["de"] == 200


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    applied_filters = []

    def make_filter_stage(condition):
        return lambda spark, docs_df, sf_dir: applied_filters.append(
            condition
        ) or docs_df.where(condition)

    def run_pipeline(last_condition):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("first", make_filter_stage("doc_id < 9")),
                ("second", make_filter_stage(last_condition)),
            ],
        )
        return corpus_pipeline.run(spark, small_dir, str(tmp_path))

    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline("isnull(assert_true(doc_id < 0, 'stopped for the test'))")
    assert collect_by_id(run_pipeline("doc_id > 6"), "text").keys() == {7, 8}
    assert applied_filters.count("doc_id < 9") == 1


def test_native_operators_run_no_python_on_executors(spark, small_dir, monkeypatch):
    docs_df = read_table(spark, small_dir, "documents")
    for module in ("pyspark.core.rdd", "pyspark.sql.udf"):
        monkeypatch.setattr(
            f"{module}._wrap_function",
            lambda *_, **__: pytest.fail("Python was sent to executors."),
        )
    mixture = fit_domain_mixture(docs_df, docs_df, "lang")
    for result_df in (
        score_quality(docs_df)[0],
        mixture.rates,
        scan_licenses(docs_df, path_column="source"),
    ):
        assert len(result_df.collect()) == docs_df.count()
