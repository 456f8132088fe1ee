import random
from collections import Counter

import numpy as np
import pytest

from pricegrove.llm import queries
from pricegrove.llm.mixing import sample_mixture, fit_domain_mixture
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, table, texts_by_id

LABELED_SCHEMA = "doc_id long, text string, topic string"


def generate_topic_text(seed, n_words, *topics):
    rng = random.Random(seed)
    return " ".join(
        f"{topics[i % len(topics)]}{rng.randrange(30)}" for i in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(spark):
    topics = ["code", "law", "news"] * 20
    return table(
        spark,
        [
            (i, generate_topic_text(i, 100, topic), topic)
            for i, topic in enumerate(topics)
        ],
        LABELED_SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus(spark):
    topic_mixes = [("news",)] * 6 + [("code",)] * 2 + [("law",), ("law", "news")]
    return table(
        spark,
        [
            (i, generate_topic_text(i, 20 + i % 7 * 10, *topic_mixes[i % 10]))
            for i in range(1000)
        ],
    )


def test_expected_token_totals_meet_targets_with_soft_assignments(corpus, examples):
    mixture = fit_domain_mixture(
        corpus, examples, "topic", weights={"code": 2, "law": 1, "news": 1}
    )
    rows = mixture.rates.collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, share in {"code": 0.5, "law": 0.25, "news": 0.25}.items():
        domain_tokens = np.array([row.n_tokens * row.posterior[domain] for row in rows])
        assert domain_tokens @ [row.rate for row in rows] == pytest.approx(
            share * total_tokens, rel=1e-3
        )
        assert domain_tokens @ [row.copies for row in rows] == pytest.approx(
            share * total_tokens, rel=0.12
        )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(0.1 < row.posterior["law"] < 0.9 for row in rows if row.doc_id % 10 == 9)


def test_clamps_rates_when_targets_are_infeasible(spark, corpus, examples):
    token_counts_df = spark.range(1000).selectExpr("id AS doc_id", "10L AS n_tokens")
    mixture = fit_domain_mixture(
        corpus,
        examples,
        "topic",
        weights={"code": 1},
        max_rate=2.0,
        token_counts=token_counts_df,
    )
    for domain, rate in collect_by_id(mixture.rates, "domain", "rate").values():
        assert rate == pytest.approx(2.0 if domain == "code" else 0.0, abs=1e-3)
    assert (mixture.targets["code"], mixture.expected["code"]) == pytest.approx(
        (10_000, 4000), rel=1e-3
    )


def test_handles_edge_case_rows(spark, examples):
    actual = collect_by_id(
        fit_domain_mixture(table(spark, EDGE_CASE_ROWS), examples, "topic").rates,
        "n_tokens",
        "domain",
        "posterior",
    )
    assert actual.keys() == texts_by_id(EDGE_CASE_ROWS).keys()
    assert actual[1] == (
        0,
        "code",
        pytest.approx(dict.fromkeys(["code", "law", "news"], 1 / 3)),
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words", None), (2, None, None)]])
def test_unlabeled_or_empty_input_uses_single_domain(spark, rows):
    docs_df = table(spark, rows, LABELED_SCHEMA)
    rates_df = fit_domain_mixture(docs_df, docs_df, "topic").rates
    assert collect_by_id(rates_df, "domain", "copies") == {
        doc_id: ("unknown", 1) for doc_id, *_ in rows
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_sampling_replicates_documents_by_copy_count(spark, rows):
    docs_df = table(spark, rows)
    copies = {1: 2, 4: 0, 9: 1, 10: 1, 11: 3, 99: 1}
    sampled_df = sample_mixture(
        docs_df, spark.createDataFrame(list(copies.items()), "doc_id long, copies int")
    )
    expected = Counter(
        {
            (doc_id, text): copies.get(doc_id, 0)
            for doc_id, text in texts_by_id(rows).items()
        }
    )
    assert sampled_df.dtypes == docs_df.dtypes
    assert (
        Counter((row.doc_id, row.text or "") for row in sampled_df.collect())
        == expected
    )


def test_rejects_weights_for_unknown_domains(corpus, examples):
    with pytest.raises(ValueError, match="domains among"):
        fit_domain_mixture(corpus, examples, "topic", weights={"poems": 1})


def test_sample_corpus_preserves_token_total_and_upsamples_minority_languages(
    spark, medium_dir
):
    languages_df = queries.read_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    pdf = (
        queries.language_mixture(spark, medium_dir)
        .join(languages_df, "doc_id")
        .toPandas()
    )
    assert (pdf.domain == pdf.lang).mean() > 0.95
    assert pdf.rate @ pdf.n_tokens == pytest.approx(pdf.n_tokens.sum(), rel=1e-3)
    assert pdf[pdf.domain == "en"].rate.mean() < 1 < pdf[pdf.domain == "es"].rate.mean()
