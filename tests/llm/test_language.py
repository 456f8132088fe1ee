import random
import zlib

import numpy as np
import pytest

from pricegrove.llm import queries
from pricegrove.llm.language import fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, table, texts_by_id

LABELED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic texts are built from frequent words, most of which are shared between related languages.
_NORDIC = "og i det er som en til med for han ikke "
_IBERIAN = "de que a se por para como entre sobre "
WORDS_BY_LANGUAGE = {
    "da": _NORDIC + "af efter blev nu mig",
    "nb": _NORDIC + "av etter ble nå meg",
    "es": _IBERIAN + "el los una muy también",
    "pt": _IBERIAN + "os não uma muito também",
    "el": "και το να της που με την",
}


def generate_labeled_docs(first_id, docs_per_language):
    rng = random.Random(first_id)
    languages = list(WORDS_BY_LANGUAGE) * docs_per_language
    return [
        (
            first_id + i,
            " ".join(rng.choices(WORDS_BY_LANGUAGE[lang].split(), k=25)),
            lang,
        )
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "da"),
        (901, "123", "xx"),
        (902, "hello", None),
        (None, "hello", "en"),
    ]
    return fit_language_model(
        table(spark, generate_labeled_docs(0, 40) + invalid_rows, LABELED_SCHEMA),
        examples_per_language=30,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == [["da", "nb"], ["el"], ["es", "pt"]]
    assert {family: len(weights) for family, weights in model.weights.items()} == {
        -1: 3,
        0: 1,
        1: 0,
        2: 1,
    }
    held_out_rows = generate_labeled_docs(1000, 40)
    mislabeled_df = table(
        spark,
        [(doc_id, text, "el") for doc_id, text, _ in held_out_rows],
        LABELED_SCHEMA,
    )
    predictions = collect_by_id(identify_languages(mislabeled_df, model), "lang_pred")
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, _, lang in held_out_rows])
        > 0.98
    )


def test_handles_edge_case_rows(spark, model):
    rows = EDGE_CASE_ROWS + [(20, "12 + 3 = 15 😀")]
    predictions = collect_by_id(
        identify_languages(table(spark, rows), model), "lang_pred", "score"
    )
    assert predictions.keys() == texts_by_id(rows).keys()
    assert {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0.0)
    } == {1, 2, 3, 20}
    assert all(
        lang in {*WORDS_BY_LANGUAGE, "und"} and 0 <= score <= 1
        for lang, score in predictions.values()
    )
    assert predictions[10] == pytest.approx(predictions[2**63 - 1], abs=1e-5)
    assert identify_languages(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ("und", 0.0)), ([(1, "hej", "sv")], ("sv", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, examples, verdict):
    fitted_model = fit_language_model(table(spark, examples, LABELED_SCHEMA))
    assert collect_by_id(
        identify_languages(table(spark, [(5, "text")]), fitted_model),
        "lang_pred",
        "score",
    ) == {5: verdict}


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = collect_by_id(queries.read_table(spark, medium_dir, "documents"), "lang")
    predictions = collect_by_id(
        queries.document_languages(spark, medium_dir), "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _) in predictions.items()
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, (held_out, lang) in predictions.items()
                if held_out
            ]
        )
        > 0.97
    )
